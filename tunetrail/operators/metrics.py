"""Whole-history listening metrics: totals, averages and distinct counts.

Every function takes the cleaned plays and a tuple `by` of grouping columns:
`by=()` gives one platform-wide row, `by=("username",)` one row per
listener.  All metrics of a group come out of a single aggregate, so one
shuffle serves the whole dashboard summary.
"""

from __future__ import annotations

from calendar import isleap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import days_in_year, minutes, wrapped_range
from tunetrail.schema import ALBUM, ARTIST, MS, URI

SUMMARY_COLUMNS = [
    "total_minutes",
    "total_hours",
    "total_listening_days",
    "total_plays",
    "active_days",
    "days_covered",
    "avg_minutes_per_day",
    "avg_minutes_per_play",
    "avg_plays_per_day",
    "unique_songs",
    "unique_artists",
    "unique_albums",
]


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _finish(df: DataFrame, by: Sequence[str], days_covered: Column, head: Sequence[str] = ()) -> DataFrame:
    total = minutes(F.coalesce(F.col("_ms"), F.lit(0)))
    return df.select(
        *[F.col(c) for c in by],
        *[F.col(c) for c in head],
        total.alias("total_minutes"),
        (total / 60).alias("total_hours"),
        (total / 60 / 24).alias("total_listening_days"),
        F.col("_plays").alias("total_plays"),
        F.col("_days").alias("active_days"),
        days_covered.alias("days_covered"),
        _ratio(total, days_covered).alias("avg_minutes_per_day"),
        _ratio(total, F.col("_plays")).alias("avg_minutes_per_play"),
        _ratio(F.col("_plays"), days_covered).alias("avg_plays_per_day"),
        F.col("_songs").alias("unique_songs"),
        F.col("_artists").alias("unique_artists"),
        F.col("_albums").alias("unique_albums"),
    )


def listening_summary(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Totals, averages and distinct counts of each group's plays.

    days_covered spans first to last play date inclusive.  With `year`, only
    plays of that year's wrapped range (1 January to 31 October) count, and
    days_covered is the length of the calendar year.
    Empty input with `by=()` gives one row of zeros with null ratios.
    """
    if year is not None:
        plays = plays.where(wrapped_range(year))
    agg = plays.groupBy(*by).agg(
        F.sum(MS).alias("_ms"),
        F.count(F.lit(1)).alias("_plays"),
        F.count_distinct("date").alias("_days"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.count_distinct(URI).alias("_songs"),
        F.count_distinct(ARTIST).alias("_artists"),
        F.count_distinct(ARTIST, ALBUM).alias("_albums"),
    )
    covered = F.datediff(F.col("_last"), F.col("_first")) + 1
    if year is not None:
        covered = F.lit(366 if isleap(year) else 365)
    return _finish(agg, by, covered.cast("bigint"))


def summary_from_facts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary of `listening_summary` from pre-aggregated play facts.

    `facts` holds one row per (group, date, URI, artist, album) with exact
    `_ms` and `_plays`; sums, distinct counts and date bounds over it equal
    those over the plays themselves.
    """
    agg = facts.groupBy(*by).agg(
        F.sum("_ms").alias("_ms"),
        F.sum("_plays").alias("_plays"),
        F.count_distinct("date").alias("_days"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.count_distinct(URI).alias("_songs"),
        F.count_distinct(ARTIST).alias("_artists"),
        F.count_distinct(ARTIST, ALBUM).alias("_albums"),
    )
    covered = (F.datediff(F.col("_last"), F.col("_first")) + 1).cast("bigint")
    return _finish(agg, by, covered)


def wrapped_summary(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summary per group and calendar year over that year's wrapped range.

    One row for every year a group has any play in, including years with
    only November or December plays (their totals are zero).  days_covered
    is the length of the calendar year whatever the data, so per-day
    averages divide by 365 or 366 although the range has 304 or 305 days.
    One aggregate with range-conditional measures; no join.
    """
    in_range = F.month("date") <= 10

    def when_in(c: str) -> Column:
        return F.when(in_range, F.col(c))

    agg = (
        plays.withColumn("year", F.year("date"))
        .groupBy(*by, "year")
        .agg(
            F.sum(when_in(MS)).alias("_ms"),
            F.count(when_in(MS)).alias("_plays"),
            F.count_distinct(when_in("date")).alias("_days"),
            F.count_distinct(when_in(URI)).alias("_songs"),
            F.count_distinct(when_in(ARTIST)).alias("_artists"),
            F.count_distinct(when_in(ARTIST), F.col(ALBUM)).alias("_albums"),
        )
    )
    return _finish(agg, by, days_in_year(F.col("year")), head=["year"])


def available_years(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calendar years holding a play, with each group's first and last year."""
    years = plays.select(*by, F.year("ts").alias("year")).distinct()
    w = Window.partitionBy(*by)
    return years.select(
        *by,
        "year",
        F.min("year").over(w).alias("first_year"),
        F.max("year").over(w).alias("last_year"),
    )
