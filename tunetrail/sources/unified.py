"""One raw history from the table, the archives and the unpacked members.

A later export of an account holds the earlier one's records plus newer
ones, so only each account's newest export is read.  The choice of newest
export is made on metadata alone (path, account, export time); archive
contents and member bodies are only read for the chosen exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes
from tunetrail.schema import RAW_COLUMNS
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.members import ingest_members

SOURCE_TABLE = "audio_history"
SOURCE_ARCHIVES = "export_archives"
SOURCE_MEMBERS = "history_members"


def newest_archives(archives: DataFrame) -> DataFrame:
    """Each account's newest archive: greatest export time, then greatest path."""
    newest = (
        archives.groupBy("account_id")
        .agg(F.max(F.struct("exported_at", "archive_path")).alias("_n"))
        .select(F.col("_n.archive_path").alias("archive_path"))
    )
    return archives.join(newest, "archive_path", "left_semi")


def newest_members(members: DataFrame) -> DataFrame:
    """All members of each account's newest export (greatest export time)."""
    newest = members.groupBy("account_id").agg(F.max("exported_at").alias("exported_at"))
    return members.join(newest, ["account_id", "exported_at"], "left_semi")


def unified_history(audio: DataFrame, archives: DataFrame, members: DataFrame) -> DataFrame:
    """UNION ALL of raw records from all three sources, tagged by `source`.

    Columns: `source`, the 21 raw fields and `mins_played`.  No
    de-duplication across sources.
    """
    cols = [*RAW_COLUMNS, "mins_played"]
    from_table = audio.select(
        F.lit(SOURCE_TABLE).alias("source"),
        *RAW_COLUMNS,
        minutes("ms_played").alias("mins_played"),
    )
    from_archives = ingest_archives(newest_archives(archives)).select(
        F.lit(SOURCE_ARCHIVES).alias("source"), *cols
    )
    from_members = ingest_members(newest_members(members)).select(
        F.lit(SOURCE_MEMBERS).alias("source"), *cols
    )
    return from_table.unionByName(from_archives).unionByName(from_members)
