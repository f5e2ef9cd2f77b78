"""Cleaning jobs over the raw `audio_history` table.

`clean_listening_history` materialises the cleaned plays table that every
analysis reads, partitioned by date so year-range filters prune files.
`rejected_history_rows` writes the quarantine beside it.  The remaining
jobs audit what cleaning does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunetrail.operators.cleaning import (
    chronological_positions,
    clean_plays,
    cleaning_summary as _cleaning_summary,
    duplicate_records,
    offline_repair_audit as _offline_repair_audit,
    rejected_records,
)
from tunetrail.functions.columns import wrapped_range
from tunetrail.plans.sql import CLEAN_PLAYS_SQL
from tunetrail.plans.workspace import new_run_dir
from tunetrail.schema import RAW_COLUMNS, USERNAME
from tunetrail.sources.tables import read_audio_history

WRAPPED_YEAR = 2024


def write_partitioned_by_date(df: DataFrame, path: str) -> None:
    """Write a plays table partitioned by `date`.

    Rows are range-partitioned on (date, logged time) first, so each task
    writes a contiguous run of dates: few files per date, and a busy date
    is split across tasks instead of landing in one.
    """
    (
        df.repartitionByRange("date", "raw_ts")
        .write.mode("errorifexists")
        .partitionBy("date")
        .parquet(path)
    )


def read_plays_table(
    spark: SparkSession, path: str, schema: T.StructType, year: int | None = None
) -> DataFrame:
    """Read a table written by `write_partitioned_by_date`, in `schema` order.

    With `year`, only the wrapped range's date folders are listed and read:
    the filter on the partition column prunes whole folders.
    """
    table = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return table if year is None else table.where(wrapped_range(year))


def clean_listening_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw records, write the cleaned plays table, return the plays.

    The table is written partitioned by date under the shared folder and read
    back, so using the result does not clean the raw records again.
    """
    plays = clean_plays(read_audio_history(spark, tables_dir))
    path = new_run_dir(spark, "clean_listening_history")
    write_partitioned_by_date(plays, path)
    return read_plays_table(spark, path, plays.schema)


CLEAN_LISTENING_HISTORY_SQL = CLEAN_PLAYS_SQL + "SELECT * FROM clean"


def rejected_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records cleaning drops, with the first rule they fail.

    The quarantine table is written partitioned by reason, beside the
    cleaned plays of the same run.
    """
    raw = read_audio_history(spark, tables_dir)
    rejected = rejected_records(raw)
    run = new_run_dir(spark, "rejected_history_rows")
    clean_plays(raw).write.parquet(f"{run}/plays")
    path = f"{run}/rejected"
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


REJECTED_HISTORY_ROWS_SQL = (
    CLEAN_PLAYS_SQL
    + """
SELECT
  CASE
    WHEN spotify_track_uri IS NULL THEN 'no_track_uri'
    WHEN NOT COALESCE(ms_played > 60000 OR (ms_played > 12000 AND reason_end = 'trackdone'), FALSE)
      THEN 'not_played'
    ELSE 'missing_field'
  END AS reason,
  """
    + ", ".join(RAW_COLUMNS)
    + """
FROM repaired
WHERE NOT (
  spotify_track_uri IS NOT NULL
  AND COALESCE(ms_played > 60000 OR (ms_played > 12000 AND reason_end = 'trackdone'), FALSE)
  AND rts IS NOT NULL
  AND master_metadata_track_name IS NOT NULL
  AND master_metadata_album_artist_name IS NOT NULL
  AND master_metadata_album_album_name IS NOT NULL
)
"""
)


def offline_repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Music records whose play time the offline repair changes or voids."""
    return _offline_repair_audit(read_audio_history(spark, tables_dir))


OFFLINE_REPAIR_AUDIT_SQL = (
    CLEAN_PLAYS_SQL
    + """
SELECT username, spotify_track_uri, ts AS raw_ts, offline, offline_timestamp, unit,
  rts AS repaired_ts,
  CAST(floor(date_diff('microsecond', rts, ts) / 1000000) AS BIGINT) AS lag_seconds
FROM repaired
WHERE spotify_track_uri IS NOT NULL AND ts IS DISTINCT FROM rts
"""
)


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: raw records split by cleaning outcome."""
    return _cleaning_summary(read_audio_history(spark, tables_dir), (USERNAME,))


CLEANING_SUMMARY_SQL = (
    CLEAN_PLAYS_SQL
    + """,
tagged AS (
  SELECT username, spotify_episode_uri, ts, rts,
    CASE
      WHEN spotify_track_uri IS NULL THEN 'no_track_uri'
      WHEN NOT COALESCE(ms_played > 60000 OR (ms_played > 12000 AND reason_end = 'trackdone'), FALSE)
        THEN 'not_played'
      WHEN rts IS NULL OR master_metadata_track_name IS NULL
        OR master_metadata_album_artist_name IS NULL OR master_metadata_album_album_name IS NULL
        OR ms_played IS NULL THEN 'missing_field'
    END AS reason
  FROM repaired
)
SELECT username,
  COUNT(*) AS raw_records,
  CAST(SUM(CASE WHEN spotify_episode_uri IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS podcast_records,
  CAST(SUM(CASE WHEN reason = 'no_track_uri' THEN 1 ELSE 0 END) AS BIGINT) AS no_track_uri,
  CAST(SUM(CASE WHEN reason = 'not_played' THEN 1 ELSE 0 END) AS BIGINT) AS not_played,
  CAST(SUM(CASE WHEN reason = 'missing_field' THEN 1 ELSE 0 END) AS BIGINT) AS missing_field,
  CAST(SUM(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept_plays,
  CAST(SUM(CASE WHEN reason IS NULL AND ts IS DISTINCT FROM rts THEN 1 ELSE 0 END) AS BIGINT)
    AS repaired_plays
FROM tagged
GROUP BY username
"""
)


def duplicate_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records occurring more than once, with their copy count."""
    return duplicate_records(read_audio_history(spark, tables_dir))


DUPLICATE_RAW_RECORDS_SQL = (
    "SELECT COUNT(*) AS copies, "
    + ", ".join(RAW_COLUMNS)
    + " FROM audio_history GROUP BY ALL HAVING COUNT(*) > 1"
)


def chronological_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its position in the listener's logged-time order."""
    return chronological_positions(read_audio_history(spark, tables_dir), (USERNAME,))


CHRONOLOGICAL_HISTORY_SQL = (
    "SELECT CAST(RANK() OVER (PARTITION BY username ORDER BY ts ASC NULLS FIRST) AS BIGINT)"
    " AS position, "
    + ", ".join(RAW_COLUMNS)
    + ", ms_played / 60000 AS mins_played FROM audio_history"
)


def wrapped_year_plays(spark: SparkSession, tables_dir: str, year: int = WRAPPED_YEAR) -> DataFrame:
    """The cleaned plays of one wrapped year (1 January - 31 October)."""
    return clean_plays(read_audio_history(spark, tables_dir)).where(wrapped_range(year))


WRAPPED_YEAR_PLAYS_SQL = (
    CLEAN_PLAYS_SQL
    + f"SELECT * FROM clean WHERE date BETWEEN DATE '{WRAPPED_YEAR}-01-01' AND DATE '{WRAPPED_YEAR}-10-31'"
)

