"""Account-level upserts from export archives, and the nightly dashboard job.

A later export of an account contains everything the earlier one did, so
the cleaned plays table keeps, per account, only the plays of the newest
export applied so far.  The table is partitioned by a hash of the account
and is only ever appended to: applying a newer export of an account adds its
plays and one marker row that records the export (time and path).  Readers take, per account, the
version with the newest marker, so the switch to a new export is one
committed write: before it commits readers see the old version, after it
the new one, never a mix.  Other accounts' rows are never written, an
older export applied later loses to the marker already there, and no data
is deleted (superseded versions can be vacuumed separately).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.operators import metrics, rankings, series, trend
from tunetrail.operators.cleaning import clean_plays
from tunetrail.plans.workspace import new_run_dir
from tunetrail.schema import CLEAN_COLUMNS, USERNAME
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.tables import read_audio_history, read_export_archives
from tunetrail.sources.unified import newest_archives

#: Folders of the accounts' table; accounts are dealt over them by hash.
ACCOUNT_BUCKETS = 64

ACCOUNT_COLUMNS = ["archive_path", "account_id", *CLEAN_COLUMNS]


def _table(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current_versions(table: DataFrame) -> DataFrame:
    """Per account, the newest applied export as `_cur` (time, path)."""
    return (
        table.where(F.col("_marker"))
        .groupBy("account_id")
        .agg(F.max(F.struct(F.col("_exported_at"), F.col("archive_path"))).alias("_cur"))
    )


def apply_archives(spark: SparkSession, archives: DataFrame, table_path: str) -> None:
    """Upsert the plays of `archives` into the account-partitioned table.

    For each account, the newest incoming archive (greatest export time,
    then greatest path) becomes the account's plays when it is newer than
    the export applied before; otherwise the account is left as it is.
    """
    meta = archives.select("archive_path", "account_id", "exported_at")
    winners = meta.groupBy("account_id").agg(
        F.max(F.struct("exported_at", "archive_path")).alias("_in")
    )
    table = _table(spark, table_path)
    if table is not None:
        winners = winners.join(_current_versions(table), "account_id", "left").where(
            F.col("_cur").isNull() | (F.col("_in") > F.col("_cur"))
        )
        # Fix the decision before appending to the table it was read from.
        winners = winners.select("account_id", "_in").checkpoint()
    chosen = archives.join(
        winners.select(F.col("_in.archive_path").alias("archive_path")), "archive_path", "left_semi"
    )
    raw = ingest_archives(chosen, carry=("archive_path", "account_id", "exported_at"))
    plays = clean_plays(raw, keep=("archive_path", "account_id", "exported_at")).select(
        *ACCOUNT_COLUMNS,
        F.col("exported_at").alias("_exported_at"),
        F.lit(False).alias("_marker"),
    )
    markers = winners.select(
        F.col("_in.archive_path").alias("archive_path"),
        "account_id",
        F.col("_in.exported_at").alias("_exported_at"),
        F.lit(True).alias("_marker"),
    )
    (
        plays.unionByName(markers, allowMissingColumns=True)
        .withColumn("_bucket", F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_BUCKETS)))
        .repartition("_bucket", "account_id")
        .write.mode("append")
        .partitionBy("_bucket")
        .parquet(table_path)
    )


def read_account_plays(spark: SparkSession, table_path: str) -> DataFrame:
    """Each account's plays of its newest applied export, markers removed."""
    table = spark.read.parquet(table_path)
    current = _current_versions(table).select(
        "account_id", F.col("_cur.archive_path").alias("archive_path")
    )
    rows = table.where(~F.col("_marker"))
    return rows.join(current, ["account_id", "archive_path"], "left_semi").select(*ACCOUNT_COLUMNS)


def refresh_account_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply every export archive to the accounts' plays table in `run_dir`, or to a new one."""
    path = run_dir or new_run_dir(spark, "refresh_account_history")
    apply_archives(spark, read_export_archives(spark, tables_dir), path)
    return read_account_plays(spark, path)


def account_summary_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the dashboard summary of its newest export archive."""
    chosen = newest_archives(read_export_archives(spark, tables_dir))
    raw = ingest_archives(chosen, carry=("account_id",))
    plays = clean_plays(raw, keep=("account_id",))
    return metrics.listening_summary(plays, ("account_id",))


# Tables the nightly dashboard job writes, per listener.
DASHBOARD_TABLES = (
    "summary",
    "wrapped_summary",
    "available_years",
    "top_artists",
    "top_songs_cumulative",
    "hyperfixation_songs",
    "daily_minutes_trend",
)


def dashboard_tables(plays: DataFrame, by=(USERNAME,)) -> dict[str, DataFrame]:
    """Every per-listener dashboard table, from one cleaned plays table."""
    return {
        "summary": metrics.listening_summary(plays, by),
        "wrapped_summary": metrics.wrapped_summary(plays, by),
        "available_years": metrics.available_years(plays, by),
        "top_artists": rankings.top_artists(plays, by, n=20),
        "top_songs_cumulative": series.top_songs_cumulative(plays, by, n=10),
        "hyperfixation_songs": series.hyperfixation_songs(plays, by, n_days=7),
        "daily_minutes_trend": trend.daily_minutes_trend(plays, by),
    }


def dashboard_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly job: clean once, then write every per-listener dashboard table.

    The cleaned plays are written first and read back, so the table jobs
    share one materialised input instead of re-cleaning the raw table each
    time.  The table jobs are independent and are submitted together from a
    thread pool, so small ones do not wait behind large ones.  Returns one
    row per written table with its path and rows.
    """
    run = new_run_dir(spark, "dashboard_tables_refresh")
    clean_plays(read_audio_history(spark, tables_dir)).write.parquet(f"{run}/plays")
    plays = spark.read.parquet(f"{run}/plays")
    tables = dashboard_tables(plays)

    def write(name: str) -> str:
        path = f"{run}/{name}"
        tables[name].write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        paths = dict(zip(tables, pool.map(write, tables)))
    written = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in paths.items()
    ]
    out = written[0]
    for more in written[1:]:
        out = out.unionByName(more)
    return out
