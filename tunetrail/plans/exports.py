"""Jobs at the door for export archives: quarantine, reconciliation, merged histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import exports
from tunetrail.plans.ingest import RAW_OUT, write_table
from tunetrail.plans.workspace import new_run_dir
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.quarantine import LOADED, judge_archives
from tunetrail.sources.tables import read_export_archives


def quarantine_damaged_exports(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load sound archives into the raw history and set all others aside, with a verdict on each.

    Writes under `run_dir`, or a new folder: `verdicts` (the result), `raw_history` (the
    records of loaded archives) and `quarantine` (every other archive with its
    content and verdict).  Verdicts are written first, so both tables follow the same ones.
    """
    run = run_dir or new_run_dir(spark, "quarantine_damaged_exports")
    archives = read_export_archives(spark, tables_dir)
    verdicts = write_table(judge_archives(archives), f"{run}/verdicts")
    refused = verdicts.where(verdicts.status != LOADED)  # few, so the contents of archives need not move for the joins
    sound = archives.join(refused, "archive_path", "left_anti")
    write_table(ingest_archives(sound).select("archive_path", "member_name", *RAW_OUT), f"{run}/raw_history")
    aside = archives.join(refused.drop("account_id"), "archive_path")
    write_table(aside.select(*archives.columns, "status", "audio_members", "bad_members"), f"{run}/quarantine")
    return verdicts


def reconcile_account_exports(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """How many records each newer export keeps, adds and loses against the account's one before it.

    The comparison is written under `run_dir`, or a new folder, by outcome: the part
    `outcome=lost` holds every lost record with both archive paths.
    """
    run = run_dir or new_run_dir(spark, "reconcile_account_exports")
    archives = exports.beside_each_other(read_export_archives(spark, tables_dir))
    around = ("account_id", "archive_path", "previous_archive_path", "next_archive_path")
    compared = exports.compare_exports(ingest_archives(archives, carry=around))
    return exports.count_outcomes(write_table(compared, f"{run}/compared", ("outcome",)), archives)


def complete_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history per account from all its exports, written as a raw history table."""
    records = ingest_archives(read_export_archives(spark, tables_dir), carry=("account_id", "archive_path", "exported_at"))
    return write_table(exports.merge_exports(records), new_run_dir(spark, "complete_account_history"))
