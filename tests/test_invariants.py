"""Laws that tie the tables together, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from tunetrail.operators import metrics, rankings, series
from tunetrail.plans.listener import plays as load_plays

BY = ("username",)


@pytest.fixture(scope="module")
def plays(spark, data_dir):
    return load_plays(spark, f"{data_dir}/sf0.01").cache()


def test_grouped_tables_sum_to_the_summary(plays):
    summary = {r.username: r for r in metrics.listening_summary(plays, BY).collect()}
    tables = {
        "daily": rankings.daily_plays(plays, BY).withColumnRenamed("num_plays", "n"),
        "daily_artist": rankings.daily_artist_plays(plays, BY).withColumnRenamed("num_plays", "n"),
        "artists": rankings.artist_totals(plays, BY).withColumnRenamed("num_plays", "n"),
        "daily_song": rankings.daily_song_plays(plays, BY).withColumnRenamed("total_num_plays", "n"),
        "songs": rankings.song_totals(plays, BY).withColumnRenamed("total_num_plays", "n"),
        "names": rankings.song_totals_by_name(plays, BY).withColumnRenamed("total_num_plays", "n"),
    }
    for name, table in tables.items():
        sums = table.groupBy(*BY).agg(F.sum("n").alias("n"), F.sum("total_mins_played").alias("m")).collect()
        assert len(sums) == len(summary), name
        for r in sums:
            s = summary[r.username]
            assert r.n == s.total_plays, name
            assert r.m == pytest.approx(s.total_minutes, rel=1e-12), name


def test_running_totals_end_at_the_name_totals(plays):
    running = series.running_song_totals(plays, BY)
    w = Window.partitionBy(*BY, "master_metadata_album_artist_name", "master_metadata_track_name").orderBy(
        F.col("date").desc(), F.col("spotify_track_uri").desc())
    last = running.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *BY, "master_metadata_album_artist_name", "master_metadata_track_name",
        "cumsum_total_mins_played", "cumsum_num_plays")
    names = rankings.song_totals_by_name(plays, BY)
    assert spark_rows(last) == spark_rows(names)


def test_by_listener_equals_separate_runs(plays):
    per_listener = {r.username: r for r in metrics.listening_summary(plays, BY).collect()}
    for user in [r.username for r in plays.select("username").distinct().limit(4).collect()]:
        alone = plays.where(F.col("username").eqNullSafe(F.lit(user)))
        row = metrics.listening_summary(alone).collect()[0]
        assert tuple(row) == tuple(per_listener[user])[1:]
        top_alone = spark_rows(rankings.top_songs(alone, n=10))
        top_all = spark_rows(rankings.top_songs(plays, BY, n=10).where(
            F.col("username").eqNullSafe(F.lit(user))).drop("username"))
        assert top_alone == top_all


def test_bursts_never_fall_as_the_window_grows(plays):
    small = {tuple(r[:3]): (r[3], r[4]) for r in series.hyperfixation_songs(plays, BY, n_days=7).collect()}
    large = {tuple(r[:3]): (r[3], r[4]) for r in series.hyperfixation_songs(plays, BY, n_days=14).collect()}
    assert set(small) <= set(large)
    for key, (m, p) in small.items():
        assert large[key][0] >= m and large[key][1] >= p


def test_sweep_is_monotone_in_the_window(plays):
    rows = series.hyperfixation_sweep(plays, BY).collect()
    peaks = {}
    for r in rows:
        song = (r.username, r.master_metadata_album_artist_name, r.master_metadata_track_name)
        peaks[(song, r.n_days)] = (r.max_cumsum_total_mins_played, r.max_cumsum_num_plays)
    for (song, n), (m, p) in peaks.items():
        if n < 31:
            later = peaks[(song, n + 1)]
            assert later[0] >= m and later[1] >= p
