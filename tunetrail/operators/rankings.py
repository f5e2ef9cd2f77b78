"""Grouped tables and rankings over cleaned plays.

A song has two identities: its track URI, and its name (artist, track),
which merges re-releases.  Per-URI tables carry "first-seen" names: the
names on the group's play with the smallest logged time.  By-name tables
are built from the per-day, per-URI table so a URI that changes name
within a day is counted once under its first-seen name.

Minutes are kept as integer milliseconds through every sum and converted
once at the end, so totals do not depend on row order.  Rankings break ties
on the grouping keys in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes, wall_micros, wrapped_range, year_text
from tunetrail.schema import ARTIST, MS, TRACK, URI, USERNAME


def in_year(plays: DataFrame, year: int | None) -> DataFrame:
    """All plays, or those of one year's wrapped range (1 Jan - 31 Oct)."""
    return plays if year is None else plays.where(wrapped_range(year))


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """First `n` rows of each `by` group in `order`, with a 1-based `rank`.

    With groups, `row_number() <= n` lets Spark keep only the top rows of
    each group on the map side before the shuffle.  Without groups it is a
    take-ordered, which never gathers more than `n` rows per partition.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive int, got {n!r}")
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# -- daily and artist tables ------------------------------------------------


def daily_plays(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Minutes and plays per group and date, with the year as text."""
    return (
        in_year(plays, year)
        .groupBy(*by, "date")
        .agg(F.sum(MS).alias("_ms"), F.count(F.lit(1)).alias("num_plays"))
        .select(
            *by,
            "date",
            minutes("_ms").alias("total_mins_played"),
            "num_plays",
            year_text("date").alias("year"),
        )
    )


def daily_artist_plays(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Minutes and plays per group, date and exact artist name."""
    return (
        in_year(plays, year)
        .groupBy(*by, "date", ARTIST)
        .agg(F.sum(MS).alias("_ms"), F.count(F.lit(1)).alias("num_plays"))
        .select(*by, "date", ARTIST, minutes("_ms").alias("total_mins_played"), "num_plays")
    )


def artist_ms(plays: DataFrame, by: Sequence[str], year: int | None) -> DataFrame:
    """Per group and artist: exact `_ms` and plays."""
    return (
        in_year(plays, year)
        .groupBy(*by, ARTIST)
        .agg(F.sum(MS).alias("_ms"), F.count(F.lit(1)).alias("num_plays"))
    )


def artist_totals(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Minutes and plays of every artist of each group."""
    return artist_ms(plays, by, year).select(
        *by, ARTIST, minutes("_ms").alias("total_mins_played"), "num_plays"
    )


def top_artists(
    plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n: int = 20
) -> DataFrame:
    """Top `n` artists of each group by exact minutes, ties by name."""
    ranked = top_n(
        artist_ms(plays, by, year), by, [F.col("_ms").desc(), F.col(ARTIST).asc()], n
    )
    return ranked.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        ARTIST,
        minutes("_ms").alias("total_mins_played"),
        "num_plays",
    )


def artist_reach(plays: DataFrame, listener: str = USERNAME) -> DataFrame:
    """Per artist: distinct non-null listeners, minutes and plays."""
    return (
        plays.groupBy(ARTIST)
        .agg(
            F.count_distinct(listener).alias("listeners"),
            F.sum(MS).alias("_ms"),
            F.count(F.lit(1)).alias("num_plays"),
        )
        .select(ARTIST, "listeners", minutes("_ms").alias("total_mins_played"), "num_plays")
    )


# -- song tables -------------------------------------------------------------


def name_facts(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (`keys`, artist, track): exact `_ms`, plays `_n` and earliest `_t`.

    `_t` is the earliest logged time as a zone-free microsecond count, a
    null time counting as earliest.  All measures are fixed-width, so this
    is a hash aggregate that combines map-side.
    """
    logged = F.coalesce(
        wall_micros(F.col("raw_ts")),
        F.lit(_EARLIEST),
    )
    return plays.groupBy(*keys, ARTIST, TRACK).agg(
        F.sum(MS).alias("_ms"),
        F.count(F.lit(1)).alias("_n"),
        F.min(logged).alias("_t"),
    )


def first_seen_rows(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per `keys`: exact `_ms`, plays and the names with the smallest
    (time, artist, track), from `name_facts` rows at a finer grain."""
    return (
        facts.groupBy(*keys)
        .agg(
            F.sum("_ms").alias("_ms"),
            F.sum("_n").alias("total_num_plays"),
            F.min(F.struct("_t", ARTIST, TRACK)).alias("_first"),
        )
        .select(
            *keys,
            "_ms",
            "total_num_plays",
            F.col(f"_first.{ARTIST}").alias(ARTIST),
            F.col(f"_first.{TRACK}").alias(TRACK),
        )
    )


def _by_name_then_uri(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per `keys` (ending in the URI): exact `_ms`, plays and first-seen names.

    Two steps keep the heavy work in hash aggregates: `name_facts` over the
    plays, then the struct minimum over that much smaller table.  A struct
    minimum straight over the plays would need a sort-based aggregate of
    every play.
    """
    return first_seen_rows(name_facts(plays, keys), keys)


# Stands for a null logged time, which counts as the earliest.
_EARLIEST = -(2**63)


def daily_song_ms(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Per group, date and URI: exact `_ms`, plays and first-seen names."""
    return _by_name_then_uri(in_year(plays, year), [*by, "date", URI])


def daily_song_plays(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Minutes and plays per group, date and URI, with first-seen names."""
    d = daily_song_ms(plays, by, year)
    return d.select(
        *by,
        "date",
        URI,
        minutes("_ms").alias("total_mins_played"),
        "total_num_plays",
        ARTIST,
        TRACK,
    )


def song_totals(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """All-time minutes and plays per group and URI, with first-seen names."""
    return _by_name_then_uri(in_year(plays, year), [*by, URI]).select(
        *by,
        URI,
        minutes("_ms").alias("total_mins_played"),
        "total_num_plays",
        ARTIST,
        TRACK,
    )


def song_name_ms(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Per group and song name: exact `_ms` and plays, summed over daily URI rows."""
    return names_from_daily(daily_song_ms(plays, by, year), by)


def names_from_daily(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum a `daily_song_ms` table per group and song name."""
    return daily.groupBy(*by, ARTIST, TRACK).agg(
        F.sum("_ms").alias("_ms"), F.sum("total_num_plays").alias("total_num_plays")
    )


def song_totals_by_name(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """All-time minutes and plays per group and song name (URIs merged)."""
    return song_name_ms(plays, by, year).select(
        *by, ARTIST, TRACK, minutes("_ms").alias("total_mins_played"), "total_num_plays"
    )


def song_order() -> list[Column]:
    """Song ranking order: plays descending, then artist and track ascending."""
    return [F.col("total_num_plays").desc(), F.col(ARTIST).asc(), F.col(TRACK).asc()]


def top_songs_ms(
    plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n: int = 10
) -> DataFrame:
    """Top `n` song names of each group by plays, with `rank` and exact `_ms`."""
    return top_n(song_name_ms(plays, by, year), by, song_order(), n)


def top_songs(plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n: int = 10) -> DataFrame:
    """Top `n` song names of each group by plays, ties by artist then track."""
    return top_songs_ms(plays, by, year, n).select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        ARTIST,
        TRACK,
        minutes("_ms").alias("total_mins_played"),
        "total_num_plays",
    )


def uri_name_variants(plays: DataFrame) -> DataFrame:
    """Track URIs seen under two or more (artist, track) names, with plays per name."""
    per_name = plays.groupBy(URI, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("plays"))
    return (
        per_name.groupBy(URI)
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.sort_array(F.collect_list(F.struct(ARTIST, TRACK, "plays"))).alias("names"),
        )
        .where(F.col("name_count") >= 2)
    )


def song_name_reissues(plays: DataFrame) -> DataFrame:
    """Song names (artist, track) carried by two or more track URIs."""
    pairs = plays.select(ARTIST, TRACK, URI).distinct()
    return (
        pairs.groupBy(ARTIST, TRACK)
        .agg(
            F.count(F.lit(1)).alias("uri_count"),
            F.sort_array(F.collect_list(URI)).alias("uris"),
        )
        .where(F.col("uri_count") >= 2)
    )
