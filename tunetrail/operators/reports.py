"""Year-in-review report rows, one per listener."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes, wrapped_range
from tunetrail.operators.rankings import (
    first_seen_rows,
    name_facts,
    names_from_daily,
    song_order,
    top_n,
)
from tunetrail.schema import ARTIST, TRACK, URI, USERNAME


def _nested_top(ranked: DataFrame, by: Sequence[str], fields: list, name: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct(F.col("rank"), *fields)))
    return ranked.groupBy(*by).agg(
        F.transform(entries, lambda e: e.dropFields("rank")).alias(name)
    )


def wrapped_report(
    plays: DataFrame,
    year: int,
    by: Sequence[str] = (USERNAME,),
    n_artists: int = 5,
    n_songs: int = 5,
) -> DataFrame:
    """Headline totals plus top artists (minutes) and top songs (plays).

    Over one year's wrapped range.  The top lists are cut per listener on
    the map side (row_number <= n), so the arrays gathered per listener hold
    at most n entries.
    """
    # The headline, the artist ranking and the song ranking all start from
    # the same map-side pre-aggregation per (listener, date, URI, artist,
    # track), so each shuffles combined facts rather than single plays.
    facts = name_facts(plays.where(wrapped_range(year)), [*by, "date", URI])
    head = facts.groupBy(*by).agg(
        minutes(F.sum("_ms")).alias("total_minutes"),
        F.sum("_n").alias("total_plays"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct(URI).alias("unique_songs"),
        F.count_distinct(ARTIST).alias("unique_artists"),
    )
    per_artist = facts.groupBy(*by, ARTIST).agg(
        F.sum("_ms").alias("_ms"), F.sum("_n").alias("num_plays")
    )
    artists = top_n(per_artist, by, [F.col("_ms").desc(), F.col(ARTIST).asc()], n_artists)
    artists = _nested_top(
        artists,
        by,
        [F.col(ARTIST), minutes("_ms").alias("total_mins_played"), F.col("num_plays")],
        "top_artists",
    )
    daily = first_seen_rows(facts, [*by, "date", URI])
    songs = top_n(names_from_daily(daily, by), by, song_order(), n_songs)
    songs = _nested_top(
        songs,
        by,
        [
            F.col(ARTIST),
            F.col(TRACK),
            minutes("_ms").alias("total_mins_played"),
            F.col("total_num_plays"),
        ],
        "top_songs",
    )
    out = head
    for other in (artists, songs):
        keyed = other.select(*[F.col(c).alias(f"_k_{c}") for c in by], *[c for c in other.columns if c not in by])
        cond = [out[c].eqNullSafe(keyed[f"_k_{c}"]) for c in by]
        out = out.join(keyed, cond, "left").drop(*[f"_k_{c}" for c in by])
    return out.select(
        *by,
        "total_minutes",
        "total_plays",
        "active_days",
        "unique_songs",
        "unique_artists",
        "top_artists",
        "top_songs",
    )


__all__ = ["wrapped_report"]
