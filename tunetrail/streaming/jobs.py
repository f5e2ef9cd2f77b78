"""Runnable streaming jobs over the tables under a folder.

Each job streams its input table (as a landing folder would be streamed),
processes everything available, stops, and returns the table it
maintains.  Each keeps its progress and its table in `run_dir`, a new folder
unless one is given.  Run again with the same `run_dir`, a job resumes and
only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes, year_text
from tunetrail.operators.cleaning import clean_plays
from tunetrail.operators.metrics import summary_from_facts
from tunetrail.operators.series import hyperfixation_from_daily
from tunetrail.plans.workspace import new_run_dir
from tunetrail.schema import ARTIST, RAW_COLUMNS, RAW_SCHEMA, TRACK, URI, USERNAME
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.tables import AUDIO_HISTORY, EXPORT_ARCHIVES, table_path
from tunetrail.streaming import aggregates as agg
from tunetrail.streaming.clean import start_clean_stream
from tunetrail.streaming.ingest import start_archive_ingest
from tunetrail.streaming.sources import archive_rows_stream, raw_records_stream, single_file_glob

BURST_DAYS = 7


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_records_stream(spark, single_file_glob(table_path(tables_dir, AUDIO_HISTORY)))


def _maintain(spark: SparkSession, tables_dir: str, run_dir: str | None, job: str, keys, measures) -> DataFrame:
    """Run the aggregate stream over what has landed, then compact its changelog.

    The snapshot is the maintained table as of the last batch; later runs
    on the same folders read it plus the batches after it.
    """
    run = run_dir or new_run_dir(spark, job)
    query = agg.start_aggregate_stream(
        _raw(spark, tables_dir), keys, measures, f"{run}/changelog", f"{run}/checkpoint"
    )
    query.awaitTermination()
    agg.compact_changelog(spark, f"{run}/changelog", keys, f"{run}/snapshots")
    return agg.current_rows(spark, f"{run}/changelog", keys, f"{run}/snapshots")


def _maintain_results(spark: SparkSession, tables_dir: str, run_dir: str | None, job: str, keys, measures, result) -> DataFrame:
    """Like `_maintain`, for results per listener that each batch writes anew for the listeners it changed."""
    run = run_dir or new_run_dir(spark, job)
    log, snapshots, results = f"{run}/changelog", f"{run}/snapshots", f"{run}/results"
    query = agg.start_aggregate_stream(
        _raw(spark, tables_dir), keys, measures, log, f"{run}/checkpoint",
        after_batch=agg.results_writer(log, keys, snapshots, result, results),
    )
    query.awaitTermination()
    agg.compact_changelog(spark, log, keys, snapshots)
    return agg.current_results(spark, results)


def stream_clean_listening_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean raw records as a stream into the cleaned plays table."""
    run = run_dir or new_run_dir(spark, "stream_clean_listening_history")
    query = start_clean_stream(_raw(spark, tables_dir), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    schema = clean_plays(spark.createDataFrame([], RAW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{run}/table")


def stream_listener_daily_plays(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep each listener's daily minutes and plays current."""
    rows = _maintain(spark, tables_dir, run_dir, "stream_listener_daily_plays", agg.DAILY_KEYS, agg.play_measures())
    return rows.select(
        USERNAME,
        "date",
        minutes("_ms").alias("total_mins_played"),
        "num_plays",
        year_text("date").alias("year"),
    )


def stream_listener_artist_totals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep every listener's per-artist minutes and plays current."""
    rows = _maintain(spark, tables_dir, run_dir, "stream_listener_artist_totals", agg.ARTIST_KEYS, agg.play_measures())
    return rows.select(USERNAME, ARTIST, minutes("_ms").alias("total_mins_played"), "num_plays")


def stream_global_song_totals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep platform-wide per-URI minutes, plays and first-seen names current."""
    rows = _maintain(spark, tables_dir, run_dir, "stream_global_song_totals", agg.SONG_KEYS, agg.song_measures())
    return rows.select(
        URI,
        minutes("_ms").alias("total_mins_played"),
        "total_num_plays",
        F.col(f"_first.{ARTIST}").alias(ARTIST),
        F.col(f"_first.{TRACK}").alias(TRACK),
    )


def stream_listener_summary(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep each listener's all-time summary current, distinct counts exact.

    The stream maintains play facts per (listener, date, URI, artist,
    album); each batch writes the summaries of its listeners from those facts.
    """
    return _maintain_results(
        spark, tables_dir, run_dir, "stream_listener_summary", agg.FACT_KEYS, agg.fact_measures(),
        lambda facts: summary_from_facts(facts, (USERNAME,)),
    )


def bursts_from_songs(rows: DataFrame) -> DataFrame:
    """Burst peaks per listener and song from the maintained daily song rows."""
    daily = rows.select(
        USERNAME,
        "date",
        URI,
        "_ms",
        "total_num_plays",
        F.col(f"_first.{ARTIST}").alias(ARTIST),
        F.col(f"_first.{TRACK}").alias(TRACK),
    )
    return hyperfixation_from_daily(daily, (USERNAME,), BURST_DAYS)


def stream_listener_hyperfixation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep each listener's seven-day burst peaks per song current.

    The stream maintains daily song rows with first-seen names (a late play
    with an earlier logged time can rename a day's row); each batch writes the
    bursts of its listeners from them, which replace all their earlier ones.
    """
    return _maintain_results(
        spark, tables_dir, run_dir, "stream_listener_hyperfixation", agg.DAILY_SONG_KEYS, agg.song_measures(),
        bursts_from_songs,
    )


def incremental_archive_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest export archives as a stream into the raw history table."""
    run = run_dir or new_run_dir(spark, "incremental_archive_ingest")
    path = table_path(tables_dir, EXPORT_ARCHIVES)
    schema = spark.read.parquet(path).schema
    stream = archive_rows_stream(spark, single_file_glob(path), schema)
    query = start_archive_ingest(stream, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    out_schema = ingest_archives(spark.createDataFrame([], schema)).select(
        "archive_path", "member_name", *RAW_COLUMNS, "mins_played"
    ).schema
    return spark.read.schema(out_schema).parquet(f"{run}/table")
