"""From raw playback records to the table of qualifying music plays.

Cleaning is one shuffle-free chain of projections and filters, so it runs in
the same stage as the scan.  Raw records are never de-duplicated: a record
ingested twice counts twice, as it does in the export itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import (
    wall_micros,
    minutes,
    played,
    repair_unit,
    repaired_ts,
)
from tunetrail.schema import (
    ALBUM,
    ARTIST,
    CLEAN_COLUMNS,
    MS,
    RAW_COLUMNS,
    TRACK,
    URI,
    USERNAME,
)

REASON_NO_URI = "no_track_uri"
REASON_NOT_PLAYED = "not_played"
REASON_MISSING = "missing_field"


def _required_present(repaired: Column) -> Column:
    return (
        repaired.isNotNull()
        & F.col(TRACK).isNotNull()
        & F.col(ARTIST).isNotNull()
        & F.col(ALBUM).isNotNull()
        & F.col(MS).isNotNull()
    )


def rejection_reason() -> Column:
    """First cleaning rule a raw record fails, or null when it is kept.

    Order: no track URI (podcasts, local files), not played long enough,
    then a required field (repaired time, track, artist, album) missing.
    """
    return (
        F.when(F.col(URI).isNull(), F.lit(REASON_NO_URI))
        .when(F.coalesce(played(), F.lit(False)) == F.lit(False), F.lit(REASON_NOT_PLAYED))
        .when(~_required_present(repaired_ts()), F.lit(REASON_MISSING))
    )


def clean_plays(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the qualifying music plays of raw records.

    A record qualifies when it has a track URI, played more than one minute
    (or more than 0.2 minutes and ended with the track), and after the
    offline repair has a time, track, artist and album.  Empty strings are
    names like any other.  `date` is the UTC calendar date of the repaired
    time; `raw_ts` keeps the logged time; `keep` names extra raw columns to
    carry through (for example an archive path).
    """
    rep = repaired_ts()
    cols = [
        rep.cast("date").alias("date"),
        rep.alias("ts"),
        F.col(URI),
        F.col(ARTIST),
        F.col(ALBUM),
        F.col(TRACK),
        minutes(MS).alias("mins_played"),
        F.col("reason_start"),
        F.col("reason_end"),
        F.col("shuffle"),
        F.col("skipped"),
        F.lit(True).alias("played"),
        F.col("offline"),
        F.col("incognito_mode"),
        F.col("platform"),
        F.col(MS),
        F.col("ts").alias("raw_ts"),
        F.col(USERNAME),
    ]
    extra = [F.col(c) for c in keep]
    return (
        raw.where(F.col(URI).isNotNull() & played() & _required_present(rep))
        .select(*extra, *cols)
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Raw records that cleaning drops, each tagged with the first rule failed.

    Together with `clean_plays` this partitions the raw table: every record
    lands in exactly one of the two.
    """
    return (
        raw.select(rejection_reason().alias("reason"), *[F.col(c) for c in RAW_COLUMNS])
        .where(F.col("reason").isNotNull())
    )


def offline_repair_audit(raw: DataFrame) -> DataFrame:
    """Music records whose play time the offline repair changes or voids.

    A record is listed when the repaired time differs from the logged one,
    treating null as a value.  `lag_seconds` is how much later the record
    was logged than played.
    """
    rep = repaired_ts()
    out = raw.where(F.col(URI).isNotNull()).select(
        F.col(USERNAME),
        F.col(URI),
        F.col("ts").alias("raw_ts"),
        F.col("offline"),
        F.col("offline_timestamp"),
        repair_unit().alias("unit"),
        rep.alias("repaired_ts"),
    )
    # Whole seconds, rounded down, so a lag of -0.5 s reads as -1.
    micro_lag = wall_micros(F.col("raw_ts")) - wall_micros(F.col("repaired_ts"))
    lag = F.floor(micro_lag / F.lit(1_000_000)).cast("bigint")
    return out.where(~F.col("raw_ts").eqNullSafe(F.col("repaired_ts"))).withColumn(
        "lag_seconds", lag
    )


def cleaning_summary(raw: DataFrame, by: Sequence[str] = (USERNAME,)) -> DataFrame:
    """How raw records split by cleaning outcome, per group.

    Counts podcasts, each rejection reason, kept plays and kept plays whose
    time was repaired.  One aggregate, partially combined on the map side.
    """
    reason = rejection_reason()
    rep = repaired_ts()

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (
        raw.select(
            *[F.col(c) for c in by],
            reason.alias("_reason"),
            F.col("spotify_episode_uri").isNotNull().alias("_podcast"),
            (~F.col("ts").eqNullSafe(rep)).alias("_repaired"),
        )
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("raw_records"),
            count_if(F.col("_podcast")).alias("podcast_records"),
            count_if(F.col("_reason") == REASON_NO_URI).alias(REASON_NO_URI),
            count_if(F.col("_reason") == REASON_NOT_PLAYED).alias(REASON_NOT_PLAYED),
            count_if(F.col("_reason") == REASON_MISSING).alias(REASON_MISSING),
            count_if(F.col("_reason").isNull()).alias("kept_plays"),
            count_if(F.col("_reason").isNull() & F.col("_repaired")).alias("repaired_plays"),
        )
    )


def duplicate_records(raw: DataFrame, columns: Sequence[str] = tuple(RAW_COLUMNS)) -> DataFrame:
    """Distinct raw records that occur more than once, with their copy count.

    Grouping treats null as equal to null, so records with the same nulls
    are copies.  Hashes of the records are dealt out and counted first, so that
    tasks hold whole records only where a hash occurs again.
    """
    hashed = raw.select(*columns, F.xxhash64(*columns).alias("_hash"))
    again = hashed.select("_hash").repartition("_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("copies", *columns)
    )


# Width of the time buckets used to number a listener's records.  The
# position of a record is a prefix count; counting per (listener, hour)
# first keeps every window bounded by one listener-hour of records, even for
# a shared account that holds a large share of all rows.
_BUCKET_MICROS = 3_600_000_000


def chronological_positions(
    raw: DataFrame, by: Sequence[str] = (USERNAME,), bucket_micros: int = _BUCKET_MICROS
) -> DataFrame:
    """Number each group's records in logged-time order.

    position = 1 + number of the group's records with a strictly earlier
    `ts` (null first); equal times share a position.  Computed as a prefix
    sum over time buckets (`bucket_micros` wide, an hour by default; a small
    per-listener table) plus a rank inside each bucket, so no window ever
    holds a whole listener's history.
    """
    if isinstance(bucket_micros, bool) or not isinstance(bucket_micros, int) or bucket_micros < 1:
        raise ValueError(f"bucket_micros must be a positive int, got {bucket_micros!r}")
    # Records without a time are all first; any number of buckets before all others holds them.
    untimed = F.lit(-(2**62)) + F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(1024))
    bucket = F.coalesce(F.floor(wall_micros(F.col("ts")) / F.lit(bucket_micros)).cast("bigint"), untimed)
    # Keys without nulls, so the join and the rank below share one shuffle of the records.
    groups = {f"_group{i}": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for i, c in enumerate(by)}
    with_bucket = raw.withColumns({**groups, "_bucket": bucket})
    keys = [*groups, "_bucket"]
    counts = with_bucket.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w_prefix = (
        Window.partitionBy(*groups)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *keys, F.coalesce(F.sum("_n").over(w_prefix), F.lit(0)).alias("_before")
    )
    joined = with_bucket.join(offsets, keys)
    w_rank = Window.partitionBy(*keys).orderBy("ts")
    place = F.when(F.col("ts").isNull(), 1).otherwise(F.col("_before") + F.rank().over(w_rank))
    return joined.select(
        place.cast("bigint").alias("position"),
        *[F.col(c) for c in RAW_COLUMNS],
        minutes(MS).alias("mins_played"),
    )


__all__ = [
    "CLEAN_COLUMNS",
    "chronological_positions",
    "clean_plays",
    "cleaning_summary",
    "duplicate_records",
    "offline_repair_audit",
    "rejected_records",
    "rejection_reason",
]
