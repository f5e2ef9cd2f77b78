"""Compare and merge the successive exports of an account.

Newer exports lack the address and agent fields, so two records are the same if
all other raw fields are equal; null equals null, and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes
from tunetrail.schema import MS, RAW_COLUMNS

#: Raw fields that newer exports do not fill.
DROPPED_FIELDS = ["ip_addr_decrypted", "user_agent_decrypted"]
SAME_FIELDS = [c for c in RAW_COLUMNS if c not in DROPPED_FIELDS]

KEPT, NEW, LOST = "kept", "new", "lost"


def beside_each_other(archives: DataFrame) -> DataFrame:
    """Add previous_archive_path and next_archive_path to `archives`; those of accounts with one export are left out.

    An account's archives are ordered by export time, ties by path.  The order is
    made from these columns alone; archive contents wait for the join.
    """
    order = Window.partitionBy("account_id").orderBy("exported_at", "archive_path")
    path = F.col("archive_path")
    around = archives.select(
        "archive_path", F.lag(path).over(order).alias("previous_archive_path"), F.lead(path).over(order).alias("next_archive_path")
    )
    return archives.join(around.where("previous_archive_path is not null or next_archive_path is not null"), "archive_path")


def compare_exports(records: DataFrame) -> DataFrame:
    """Every distinct record of each two successive exports of an account, with its outcome.

    `records` has the raw fields and account_id, archive_path and what
    `beside_each_other` adds.  The outcome is `kept` for a record in both
    archives, `new` for one only in the later, `lost` for one only in the
    earlier.  Only lost records keep their fields; for the others they are null,
    as an archive that stays still holds them.  Where copies of a lost record
    differ in address or agent, the greatest pair of them is kept.

    Each record goes to the comparisons of its archive with the one before and
    with the one after, and copies combine before the shuffle.
    """
    pair = lambda later, earlier, is_later: F.struct(
        F.col(later).alias("archive_path"), F.col(earlier).alias("previous_archive_path"), F.lit(is_later).alias("later")
    )
    pairs = F.array(pair("archive_path", "previous_archive_path", True), pair("next_archive_path", "archive_path", False))
    whole = F.filter(pairs, lambda p: p["archive_path"].isNotNull() & p["previous_archive_path"].isNotNull())
    keys = ["account_id", "archive_path", "previous_archive_path"]
    found = (
        records.select("account_id", *RAW_COLUMNS, F.inline(whole))
        .groupBy(*keys, *SAME_FIELDS)
        .agg(F.max("later").alias("_later"), F.min("later").alias("_only_later"), F.max(F.struct(*DROPPED_FIELDS)).alias("_dropped"))
    )
    outcome = F.when(~F.col("_later"), LOST).when(F.col("_only_later"), NEW).otherwise(KEPT)
    field = lambda c: F.col(f"_dropped.{c}") if c in DROPPED_FIELDS else F.col(c)
    return found.withColumn("outcome", outcome).select(
        *keys, "outcome", *(F.when(F.col("outcome") == LOST, field(c)).alias(c) for c in RAW_COLUMNS)
    )


def count_outcomes(compared: DataFrame, archives: DataFrame) -> DataFrame:
    """Kept, new and lost records of each archive that has a previous one, also where neither holds any.

    `compared` is the result of `compare_exports`, `archives` that of `beside_each_other`.
    """
    count = lambda outcome: F.count(F.when(F.col("outcome") == outcome, 1)).alias(f"{outcome}_records")
    counts = compared.groupBy("archive_path").agg(*map(count, (KEPT, NEW, LOST)))
    zero = lambda outcome: F.coalesce(f"{outcome}_records", F.lit(0).cast("long")).alias(f"{outcome}_records")
    later = archives.where("previous_archive_path is not null").select("account_id", "archive_path", "previous_archive_path")
    return later.join(counts, "archive_path", "left").select(
        "account_id", "archive_path", "previous_archive_path", *map(zero, (KEPT, NEW, LOST))
    )


def merge_exports(records: DataFrame) -> DataFrame:
    """All records of each account's exports together, shared ones once.

    `records` has account_id, archive_path, exported_at and the raw fields.  A record
    stands in the result as often as in the one archive that holds it most often,
    so exports that share it don't add up while repeats inside one export stay.
    `newest_archive_path` is the newest archive that holds it (greatest export
    time, then path).
    """
    copies = records.groupBy("account_id", "archive_path", "exported_at", *SAME_FIELDS).agg(F.count("*").alias("_n"))
    merged = copies.groupBy("account_id", *SAME_FIELDS).agg(
        F.max("_n").alias("_n"), F.max(F.struct("exported_at", "archive_path")).alias("_newest")
    )
    return merged.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))).select(
        "account_id", F.col("_newest.archive_path").alias("newest_archive_path"), *SAME_FIELDS,
        minutes(MS).alias("mins_played"),
    )
