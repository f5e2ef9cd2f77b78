"""Streaming jobs survive stops and restarts without losing or doubling rows.

The raw table is split into files that land in two waves; each wave is
processed by a fresh run of the query on the same checkpoint.  The final
tables must equal the batch results over the whole table.
"""

import glob
import os
import shutil
import tempfile

import pytest

from compare import first_difference, spark_rows
from tunetrail.operators import metrics, series
from tunetrail.operators.cleaning import clean_plays
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.tables import read_audio_history, read_export_archives
from tunetrail.schema import RAW_SCHEMA
from tunetrail.streaming import aggregates as agg
from tunetrail.streaming import jobs
from tunetrail.streaming.clean import start_clean_stream
from tunetrail.streaming.ingest import start_archive_ingest
from tunetrail.streaming.sources import archive_rows_stream, raw_records_stream
from tunetrail.functions.columns import minutes
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def landing_files(spark, data_dir):
    """The sf0.01 raw table written as five files, in a fresh folder."""
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_audio_history(spark, f"{data_dir}/sf0.01").repartition(5).write.parquet(f"{stage}/parts")
    return sorted(glob.glob(f"{stage}/parts/part-*.parquet"))


def land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def run_waves(spark, files, start):
    """Land files in two waves, running `start(stream)` to completion after each."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    for wave in (files[:2], files[2:], []):
        land(wave, landing)
        query = start(raw_records_stream(spark, landing, max_files_per_trigger=1), root)
        query.awaitTermination()
    return root


def test_clean_stream_equals_batch(spark, data_dir, landing_files):
    root = run_waves(
        spark, landing_files, lambda s, r: start_clean_stream(s, f"{r}/table", f"{r}/checkpoint")
    )
    got = spark.read.parquet(f"{root}/table")
    expected = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.01"))
    diff = first_difference(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    assert not diff, diff


def test_daily_plays_stream_equals_batch(spark, data_dir, landing_files):
    root = run_waves(
        spark,
        landing_files,
        lambda s, r: agg.start_aggregate_stream(
            s, agg.DAILY_KEYS, agg.play_measures(), f"{r}/log", f"{r}/checkpoint"
        ),
    )
    rows = agg.current_rows(spark, f"{root}/log", agg.DAILY_KEYS)
    got = rows.select("username", "date", minutes("_ms").alias("m"), "num_plays")
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.01"))
    expected = plays.groupBy("username", "date").agg(
        minutes(F.sum("ms_played")).alias("m"), F.count(F.lit(1)).alias("num_plays"))
    diff = first_difference(spark_rows(got), spark_rows(expected))
    assert not diff, diff
    # More than one batch touched the table.
    assert spark.read.parquet(f"{root}/log").select("batch_id").distinct().count() >= 4


def test_summary_and_bursts_streams_equal_batch(spark, data_dir, landing_files):
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.01"))
    root = run_waves(
        spark,
        landing_files,
        lambda s, r: agg.start_aggregate_stream(
            s, agg.FACT_KEYS, agg.fact_measures(), f"{r}/log", f"{r}/checkpoint"
        ),
    )
    facts = agg.current_rows(spark, f"{root}/log", agg.FACT_KEYS)
    diff = first_difference(
        spark_rows(metrics.summary_from_facts(facts, ("username",))),
        spark_rows(metrics.listening_summary(plays, ("username",))),
    )
    assert not diff, diff

    root = run_waves(
        spark,
        landing_files,
        lambda s, r: agg.start_aggregate_stream(
            s, agg.DAILY_SONG_KEYS, agg.song_measures(), f"{r}/log", f"{r}/checkpoint"
        ),
    )
    rows = agg.current_rows(spark, f"{root}/log", agg.DAILY_SONG_KEYS)
    daily = rows.select(
        "username", "date", "spotify_track_uri", "_ms", "total_num_plays",
        F.col("_first.master_metadata_album_artist_name").alias("master_metadata_album_artist_name"),
        F.col("_first.master_metadata_track_name").alias("master_metadata_track_name"),
    )
    diff = first_difference(
        spark_rows(series.hyperfixation_from_daily(daily, ("username",), 7)),
        spark_rows(series.hyperfixation_songs(plays, ("username",), n_days=7)),
    )
    assert not diff, diff


@pytest.mark.parametrize("kind", ["summary", "bursts"])
def test_written_results_equal_batch_after_every_run(spark, data_dir, kind):
    """After each run, the written results equal the batch query over all that has landed."""
    keys, measures, result, batch = {
        "summary": (agg.FACT_KEYS, agg.fact_measures(), lambda f: metrics.summary_from_facts(f, ("username",)),
                    lambda plays: metrics.listening_summary(plays, ("username",))),
        "bursts": (agg.DAILY_SONG_KEYS, agg.song_measures(), jobs.bursts_from_songs,
                   lambda plays: series.hyperfixation_songs(plays, ("username",), n_days=7)),
    }[kind]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_audio_history(spark, f"{data_dir}/sf0.001").repartition(3).write.parquet(f"{root}/parts")
    log, snapshots, results = f"{root}/log", f"{root}/snapshots", f"{root}/results"
    files = sorted(glob.glob(f"{root}/parts/part-*.parquet"))
    for wave in (files[:1], files[1:]):
        land(wave, f"{root}/landing")
        agg.start_aggregate_stream(
            raw_records_stream(spark, f"{root}/landing", max_files_per_trigger=1), keys, measures, log,
            f"{root}/checkpoint", after_batch=agg.results_writer(log, keys, snapshots, result, results),
        ).awaitTermination()
        agg.compact_changelog(spark, log, keys, snapshots)
        expected = batch(clean_plays(spark.read.schema(RAW_SCHEMA).parquet(f"{root}/landing")))
        got = agg.current_results(spark, results).select(*expected.columns)
        diff = first_difference(spark_rows(got), spark_rows(expected))
        assert not diff, diff
    assert got.count() > 0


def test_archive_ingest_stream_equals_batch(spark, data_dir):
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = read_export_archives(spark, f"{data_dir}/sf0.01")
    archives.repartition(3, "archive_path").write.parquet(f"{stage}/parts")
    files = sorted(glob.glob(f"{stage}/parts/part-*.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for wave in (files[:1], files[1:], []):
        land(wave, f"{root}/landing")
        stream = archive_rows_stream(spark, f"{root}/landing", archives.schema, max_files_per_trigger=1)
        start_archive_ingest(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{root}/table")
    expected = ingest_archives(archives)
    diff = first_difference(
        spark_rows(got.select(*expected.columns)), spark_rows(expected)
    )
    assert not diff, diff


def test_archive_files_landing_as_zip_files(spark):
    from test_archives import FOLDER, make_zip, record
    from tunetrail.streaming.sources import archive_files_stream
    import json

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/landing")
    waves = [[("a.zip", [record(1), record(1)]), ("b.zip", [record(2)])], [("c.zip", [record(3)])], []]
    for wave in waves:
        for name, records in wave:
            with open(f"{root}/landing/{name}", "wb") as f:
                f.write(make_zip({f"{FOLDER}/Streaming_History_Audio_2024_0.json": json.dumps(records)}))
        stream = archive_files_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        start_archive_ingest(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    got = sorted(r.ms_played for r in spark.read.parquet(f"{root}/table").collect())
    assert got == [100001, 100001, 100002, 100003]


def test_compacted_changelog_reads_the_same(spark, data_dir, landing_files):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"

    def run():
        stream = raw_records_stream(spark, landing, max_files_per_trigger=1)
        agg.start_aggregate_stream(
            stream, agg.ARTIST_KEYS, agg.play_measures(), f"{root}/log", f"{root}/checkpoint"
        ).awaitTermination()

    land(landing_files[:3], landing)
    run()
    upto = agg.compact_changelog(spark, f"{root}/log", agg.ARTIST_KEYS, f"{root}/snapshots")
    land(landing_files[3:], landing)
    run()
    with_snapshot = agg.current_rows(spark, f"{root}/log", agg.ARTIST_KEYS, f"{root}/snapshots")
    without = agg.current_rows(spark, f"{root}/log", agg.ARTIST_KEYS)
    assert upto >= 2
    assert spark_rows(with_snapshot) == spark_rows(without)
    plays = clean_plays(read_audio_history(spark, f"{data_dir}/sf0.01"))
    expected = plays.groupBy("username", "master_metadata_album_artist_name").agg(
        F.sum("ms_played").alias("_ms"), F.count(F.lit(1)).alias("num_plays"))
    assert spark_rows(with_snapshot) == spark_rows(expected)
