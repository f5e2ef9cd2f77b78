"""Physical plans: filters and columns reach the scan, no row-at-a-time
Python, per-group top-N cut before the shuffle, date folders pruned."""

import tempfile

import pytest

from rows import raw_frame, raw_row
from tunetrail.operators.cleaning import clean_plays, duplicate_records
from tunetrail.plans import cleaning, listener, platform
from tunetrail.sources.tables import read_audio_history


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_cleaning_filters_and_prunes_at_the_scan(spark, tables):
    plan = plan_of(listener.listener_top_artists(spark, tables))
    assert "PushedFilters: [IsNotNull(spotify_track_uri)" in plan
    assert "ip_addr_decrypted" not in plan and "user_agent_decrypted" not in plan
    assert "episode_name" not in plan


@pytest.mark.parametrize("job", [
    listener.listener_summary_report, listener.listener_top_songs_cumulative,
    listener.listener_hyperfixation_songs, platform.global_song_totals,
    cleaning.chronological_history, listener.listener_wrapped_report,
])
def test_no_row_at_a_time_python(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_listener_top_n_is_cut_before_the_shuffle(spark, tables):
    plan = plan_of(listener.listener_top_songs(spark, tables))
    assert "WindowGroupLimit" in plan


def test_platform_top_n_is_take_ordered(spark, tables):
    plan = plan_of(platform.global_top_artists(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_wrapped_year_read_prunes_date_folders(spark, tables):
    plays = clean_plays(read_audio_history(spark, tables))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plays"
    plays.where("date >= DATE '2023-06-01'").write.partitionBy("date").parquet(path)
    df = cleaning.read_plays_table(spark, path, plays.schema, year=2024)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.count() == plays.where("date BETWEEN DATE '2024-01-01' AND DATE '2024-10-31'").count()


def test_top_song_curves_read_the_plays_once(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(listener.listener_top_songs_cumulative(spark, tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_only_records_that_occur_again_are_grouped_whole(spark):
    rows = [raw_row(username="a", episode_name="x"), raw_row(username="a", episode_show_name="x"),
            raw_row(username="b"), raw_row(username="b"), raw_row(username="c")]
    copies = duplicate_records(raw_frame(spark, rows))
    assert "LeftSemi" in plan_of(copies)
    assert [(r.copies, r.username) for r in copies.collect()] == [(2, "b")]
