"""Incrementally maintained aggregates over a stream of raw records.

Each job runs a stateful streaming aggregation in update mode: every
micro-batch emits the keys it changed with their new totals.  A
`foreachBatch` writer stores those rows under `batch_id=N` of a changelog
table, one folder per attempt, so a batch replayed after a failure is
harmless and nothing is overwritten.  The current table is the newest row per key
(`current_rows`), an aggregate that combines map-side; `compact_changelog`
writes it as a snapshot so later reads skip the batches it covers.

State is kept for every key without a watermark because late offline
plays must still count; the state holds one row per result key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetrail.functions.columns import first_seen
from tunetrail.operators.cleaning import clean_plays
from tunetrail.schema import ALBUM, ARTIST, MS, TRACK, URI, USERNAME


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's changed rows.

    Each attempt at a batch writes its own folder `batch_id=N/attempt=<id>`.
    A failed attempt never commits its files, and a replayed batch yields
    the same rows (same input offsets, same restored state), so readers may
    take any committed attempt; nothing is ever overwritten.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        changes.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")

    return write


def start_aggregate_stream(
    raw_stream: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    changelog_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Clean a raw stream, aggregate it by `keys` and keep a changelog.

    `after_batch` runs once a batch's changes are written, before the batch counts as done.
    """
    log = changelog_writer(changelog_path)

    def write(changes: DataFrame, batch_id: int) -> None:
        log(changes, batch_id)
        if after_batch:
            after_batch(changes.sparkSession, batch_id)

    agg = clean_plays(raw_stream).groupBy(*keys).agg(*measures)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def results_writer(
    changelog_path: str,
    keys: Sequence[str],
    snapshot_path: str,
    result: Callable[[DataFrame], DataFrame],
    results_path: str,
) -> Callable[[SparkSession, int], None]:
    """Function for `after_batch` that keeps a table of results per listener written.

    `result` computes them from the current rows.  Only listeners that the batch
    changed are computed again.  Their rows go to a folder of the batch and attempt;
    a listener without any result left gets one row with a false `_found`.
    """

    def write(spark: SparkSession, batch_id: int) -> None:
        log = spark.read.parquet(changelog_path)
        changed = log.where(F.col("batch_id") == batch_id).select(F.col(USERNAME).alias("_changed")).distinct()
        same = F.col(USERNAME).eqNullSafe(F.col("_changed"))
        rows = current_rows(spark, changelog_path, keys, snapshot_path).join(changed, same, "left_semi")
        found = result(rows).withColumn("_found", F.lit(True))
        whole = changed.join(found, same, "left").select(
            F.col("_changed").alias(USERNAME),
            *[c for c in found.columns if c not in (USERNAME, "_found")],
            F.coalesce("_found", F.lit(False)).alias("_found"),
        )
        changelog_writer(results_path)(whole, batch_id)

    return write


def current_results(spark: SparkSession, results_path: str) -> DataFrame:
    """Every listener's results as of the newest batch that changed them."""
    rows = spark.read.parquet(results_path).withColumn("_version", F.struct("batch_id", "attempt"))
    newest = rows.groupBy(F.col(USERNAME).alias("_name")).agg(F.max("_version").alias("_newest"))
    current = F.col(USERNAME).eqNullSafe(F.col("_name")) & (F.col("_version") == F.col("_newest"))
    return rows.where("_found").join(newest, current, "left_semi").drop("_version", "_found", "batch_id", "attempt")


def current_rows(
    spark: SparkSession,
    changelog_path: str,
    keys: Sequence[str],
    snapshot_path: str | None = None,
) -> DataFrame:
    """The newest version of every key.

    Without snapshots every changelog batch is read.  With `snapshot_path`
    holding compacted tables (`compact_changelog`), only the newest snapshot
    and the batches after it are read: the batch filter prunes the older
    batch folders.
    """
    log = spark.read.parquet(changelog_path)
    upto = _newest_snapshot(spark, snapshot_path)
    if upto is not None:
        snap = spark.read.parquet(f"{snapshot_path}/upto={upto}").withColumn(
            "batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)
        )
        log = snap.unionByName(log.where(F.col("batch_id") > upto).drop("attempt"))
    values = [c for c in log.columns if c not in (*keys, "batch_id", "attempt")]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def _newest_snapshot(spark: SparkSession, snapshot_path: str | None) -> int | None:
    if not snapshot_path:
        return None
    try:
        snaps = spark.read.parquet(snapshot_path)
    except AnalysisException:
        return None
    return snaps.agg(F.max("upto")).first()[0]


def compact_changelog(
    spark: SparkSession, changelog_path: str, keys: Sequence[str], snapshot_path: str
) -> int:
    """Write the current rows as a snapshot covering every batch so far.

    The snapshot goes to `upto=<newest batch>` under `snapshot_path`, a
    folder of its own, so a failed compaction leaves earlier snapshots and
    the changelog untouched; readers switch to it once it is complete.
    Returns the newest batch the snapshot covers.
    """
    upto = spark.read.parquet(changelog_path).agg(F.max("batch_id")).first()[0]
    rows = current_rows(spark, changelog_path, keys, snapshot_path)
    # Without new batches the snapshot is there already.
    rows.write.mode("ignore").parquet(f"{snapshot_path}/upto={upto}")
    return int(upto)


# Keys and measures of the maintained tables.  Measures are functions so
# that importing this module needs no running Spark session.

DAILY_KEYS = (USERNAME, "date")
ARTIST_KEYS = (USERNAME, ARTIST)
SONG_KEYS = (URI,)
# Daily song rows per listener: the input of burst detection.
DAILY_SONG_KEYS = (USERNAME, "date", URI)
# Play facts per listener: enough for exact sums and distinct counts.
FACT_KEYS = (USERNAME, "date", URI, ARTIST, ALBUM)


def play_measures() -> list[Column]:
    """Exact milliseconds and plays."""
    return [F.sum(MS).alias("_ms"), F.count(F.lit(1)).alias("num_plays")]


def song_measures() -> list[Column]:
    """Exact milliseconds, plays and first-seen names."""
    return [
        F.sum(MS).alias("_ms"),
        F.count(F.lit(1)).alias("total_num_plays"),
        first_seen(ARTIST, TRACK).alias("_first"),
    ]


def fact_measures() -> list[Column]:
    """Exact milliseconds and plays of play facts."""
    return [F.sum(MS).alias("_ms"), F.count(F.lit(1)).alias("_plays")]
