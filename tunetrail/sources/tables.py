"""Readers for the listening-history tables stored as Parquet.

Each reader takes the folder holding the tables and applies the declared
schema, so a file with extra or reordered columns still yields the same
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunetrail.schema import RAW_COLUMNS, RAW_SCHEMA

AUDIO_HISTORY = "audio_history"
EXPORT_ARCHIVES = "export_archives"
HISTORY_MEMBERS = "history_members"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_audio_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw playback records with the declared 21-field schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, AUDIO_HISTORY)).select(
        *RAW_COLUMNS
    )


def read_export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export archives as received: archive_path, account_id, exported_at, content."""
    return spark.read.parquet(table_path(tables_dir, EXPORT_ARCHIVES)).select(
        "archive_path", "account_id", "exported_at", "content"
    )


def read_history_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpacked export members: member_path, account_id, exported_at, body."""
    return spark.read.parquet(table_path(tables_dir, HISTORY_MEMBERS)).select(
        "member_path", "account_id", "exported_at", "body"
    )
