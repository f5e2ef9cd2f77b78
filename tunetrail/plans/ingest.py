"""Ingest jobs: export archives and unpacked members into raw history.

Each job writes the raw (or cleaned) history table it produces under the
session's shared folder and returns that written table, so downstream work
reads materialised Parquet rather than re-opening archives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators.cleaning import clean_plays
from tunetrail.plans.sql import CLEAN_PLAYS_SQL
from tunetrail.plans.workspace import new_run_dir
from tunetrail.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_FIELDS
from tunetrail.sources.archives import ingest_archives, member_inventory
from tunetrail.sources.members import ingest_members
from tunetrail.sources.tables import (
    read_audio_history,
    read_export_archives,
    read_history_members,
)
from tunetrail.sources.unified import unified_history

RAW_OUT = [*RAW_COLUMNS, "mins_played"]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as Parquet at a new `path` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every export archive into raw records and write them."""
    raw = ingest_archives(read_export_archives(spark, tables_dir), carry=("archive_path",))
    raw = raw.select("archive_path", "member_name", *RAW_OUT)
    return write_table(raw, new_run_dir(spark, "ingest_export_archives"))


def ingest_unpacked_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse unpacked export members into raw records and write them."""
    raw = ingest_members(read_history_members(spark, tables_dir))
    raw = raw.select("member_path", "account_id", *RAW_OUT)
    return write_table(raw, new_run_dir(spark, "ingest_unpacked_members"))


def _json_struct_type() -> str:
    names = {"StringType()": "VARCHAR", "LongType()": "BIGINT", "BooleanType()": "BOOLEAN"}
    parts = []
    for name, dtype in RAW_FIELDS:
        t = "VARCHAR" if name == "ts" else names[repr(dtype)]
        parts.append(f'"{name}": "{t}"')
    return "[{" + ", ".join(parts) + "}]"


INGEST_UNPACKED_MEMBERS_SQL = (
    "WITH chosen AS (SELECT member_path, account_id, unnest(from_json(body, '"
    + _json_struct_type()
    + "')) AS r FROM history_members WHERE regexp_matches(member_path, "
    + "'Spotify Extended Streaming History/Streaming_History_Audio_[^/]*\\.json$'))\n"
    + "SELECT member_path, account_id, CAST(regexp_replace(r.ts, 'Z$', '') AS TIMESTAMP) AS ts, "
    + ", ".join(f"r.{c} AS {c}" for c in RAW_COLUMNS[1:])
    + ", r.ms_played / 60000 AS mins_played FROM chosen"
)


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every archive, whether it is read, and its records."""
    return member_inventory(read_export_archives(spark, tables_dir))


def unified_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of all three sources, newest export per account only."""
    return unified_history(
        read_audio_history(spark, tables_dir),
        read_export_archives(spark, tables_dir),
        read_history_members(spark, tables_dir),
    )


def clean_exports_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives to cleaned plays in one job, keeping each play's archive.

    Rows of an account are not put into a folder of their own, as there may
    be millions of accounts.
    """
    raw = ingest_archives(read_export_archives(spark, tables_dir), carry=("archive_path", "account_id"))
    plays = clean_plays(raw, keep=("archive_path", "account_id"))
    return write_table(plays, new_run_dir(spark, "clean_exports_end_to_end"))


def clean_unified_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the unified raw history into one plays table tagged by source."""
    plays = clean_plays(unified_raw_history(spark, tables_dir), keep=("source",))
    plays = plays.select(*CLEAN_COLUMNS, "source")
    return write_table(plays, new_run_dir(spark, "clean_unified_history"), ("source",))


# The audio_history part of the unified history, cleaned; a check on the
# table branch of `clean_unified_history`.
CLEAN_TABLE_BRANCH_SQL = CLEAN_PLAYS_SQL + "SELECT *, 'audio_history' AS source FROM clean"
