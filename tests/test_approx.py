"""Approximate counts stay within their error bounds of the exact counts."""

from pyspark.sql import functions as F

from tunetrail.operators import approx, metrics, rankings
from tunetrail.operators.cleaning import clean_plays
from tunetrail.sources.tables import read_audio_history


def within(pairs):
    errs = [abs(e - x) for e, x in pairs]
    assert all(err <= max(3, 0.15 * x) for err, (_, x) in zip(errs, pairs))
    rel = [abs(e - x) / x for e, x in pairs if x]
    assert sum(rel) / max(len(rel), 1) <= 0.05


def test_unique_counts(spark, data_dir):
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.1"))
    est = {r.username: r for r in approx.approx_unique_counts(plays, ("username",)).collect()}
    exact = {r.username: r for r in metrics.listening_summary(plays, ("username",)).collect()}
    assert est.keys() == exact.keys()
    within([(est[u].approx_unique_songs, exact[u].unique_songs) for u in exact])
    within([(est[u].approx_unique_artists, exact[u].unique_artists) for u in exact])
    within([(est[u].approx_unique_albums, exact[u].unique_albums) for u in exact])


def test_reach_and_daily_listeners(spark, data_dir):
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.1"))
    est = {r[0]: r for r in approx.approx_artist_reach(plays).collect()}
    exact = {r[0]: r for r in rankings.artist_reach(plays).collect()}
    assert est.keys() == exact.keys()
    within([(est[a].approx_listeners, exact[a].listeners) for a in exact])
    assert all(est[a].num_plays == exact[a].num_plays for a in exact)
    daily = {r.date: r for r in approx.approx_daily_listeners(plays).collect()}
    truth = plays.groupBy("date").agg(F.count_distinct("username").alias("n"), F.count(F.lit(1)).alias("p"))
    truth = {r.date: r for r in truth.collect()}
    within([(daily[d].approx_listeners, truth[d].n) for d in truth])
    assert all(daily[d].plays == truth[d].p for d in truth)


def test_heavy_hitters(spark, data_dir):
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.1"))
    k = 100
    counts = {r[0]: r[1] for r in plays.groupBy("spotify_track_uri").count().collect()}
    kth = sorted(counts.values(), reverse=True)[k - 1]
    got = {r.spotify_track_uri: r.est_plays for r in approx.heavy_hitter_songs(plays, k).collect()}
    assert len(got) <= 2 * k
    assert all(got[u] == counts[u] for u in got)
    assert all(u in got for u, c in counts.items() if c > kth)
    assert all(c >= kth for c in got.values())


def test_heavy_hitters_report_every_tie_at_the_cut(spark):
    # Made-up plays: URIs a..e with counts 5, 3, 3, 3, 1.
    counts = {"a": 5, "b": 3, "c": 3, "d": 3, "e": 1}
    rows = [(u,) for u, n in counts.items() for _ in range(n)]
    plays = spark.createDataFrame(rows, "spotify_track_uri string")
    got = {r.spotify_track_uri: r.est_plays for r in approx.heavy_hitter_songs(plays, 2).collect()}
    assert got == {"a": 5, "b": 3, "c": 3, "d": 3}
