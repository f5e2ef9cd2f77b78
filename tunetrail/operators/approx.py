"""Approximate distinct counts and heavy hitters for cheap refreshes.

Distinct counts use HyperLogLog++ sketches (`approx_count_distinct`), which
merge map-side: memory per group is a few kilobytes whatever the number of
plays, and no exchange carries more than one sketch per group and
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.schema import ALBUM, ARTIST, URI, USERNAME

# Relative standard deviation of the HyperLogLog++ sketches.  2% keeps the
# mean relative error well under 5%; small sets are counted almost exactly.
DEFAULT_RSD = 0.02


def approx_unique_counts(plays: DataFrame, by: Sequence[str] = (USERNAME,), rsd: float = DEFAULT_RSD) -> DataFrame:
    """Approximate distinct songs, artists and albums per group."""
    album = F.concat_ws("\u0000", F.col(ARTIST), F.col(ALBUM))
    return plays.groupBy(*by).agg(
        F.approx_count_distinct(URI, rsd).alias("approx_unique_songs"),
        F.approx_count_distinct(ARTIST, rsd).alias("approx_unique_artists"),
        F.approx_count_distinct(album, rsd).alias("approx_unique_albums"),
    )


def approx_artist_reach(plays: DataFrame, listener: str = USERNAME, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per artist: approximate distinct non-null listeners and exact plays."""
    return plays.groupBy(ARTIST).agg(
        F.approx_count_distinct(listener, rsd).alias("approx_listeners"),
        F.count(F.lit(1)).alias("num_plays"),
    )


def approx_daily_listeners(plays: DataFrame, listener: str = USERNAME, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per date: approximate distinct non-null listeners and exact plays."""
    return plays.groupBy("date").agg(
        F.approx_count_distinct(listener, rsd).alias("approx_listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def heavy_hitter_songs(plays: DataFrame, k: int = 100) -> DataFrame:
    """Most-played track URIs with their play counts.

    Counts are combined map-side, so each partition ships one row per URI
    it saw, and the final top-k is a take-ordered that keeps at most `k`
    rows per partition.  Every URI tied with the k-th count is reported as
    well (at most `k` more rows are allowed for ties), so the set does not
    depend on tie order.  Counts are exact, well within any additive error
    bound.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive int, got {k!r}")
    counts = plays.groupBy(URI).agg(F.count(F.lit(1)).alias("est_plays"))
    order = [F.col("est_plays").desc(), F.col(URI).asc()]
    # At most 2k candidates reach one task; the k-th count is read off them.
    top = counts.orderBy(*order).limit(2 * k)
    ranked = top.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    kth = F.min(F.when(F.col("_rn") <= k, F.col("est_plays"))).over(Window.partitionBy())
    return ranked.withColumn("_kth", kth).where(F.col("est_plays") >= F.col("_kth")).select(
        URI, "est_plays"
    )
