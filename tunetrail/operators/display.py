"""Display order of the dashboard tables.

Analyses return unordered DataFrames: a global sort is a full extra
shuffle, and a consumer that pages or charts a table sorts only what it
shows.  `in_display_order` applies the order each table is shown in, with
ties broken on the remaining keys so the order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.schema import ARTIST, TRACK, URI

# Sort keys per table, as (column, descending) pairs.
DISPLAY_ORDERS: dict[str, list[tuple[str, bool]]] = {
    "daily_plays": [("date", False)],
    "daily_artist_plays": [("date", False), (ARTIST, False)],
    "artist_totals": [("total_mins_played", True), (ARTIST, False)],
    "daily_song_plays": [("date", False), (ARTIST, False), (TRACK, False), (URI, False)],
    "song_totals": [("total_num_plays", True), (URI, False)],
    "song_totals_by_name": [("total_num_plays", True), (ARTIST, False), (TRACK, False)],
    "hyperfixation_songs": [("max_cumsum_total_mins_played", True), (ARTIST, False), (TRACK, False)],
    "top_artists": [("rank", False)],
    "top_songs": [("rank", False)],
    "top_songs_cumulative": [("song_rank", False), ("date", False), (URI, False)],
}


def display_order(table: str, by: Sequence[str] = ()) -> list[Column]:
    """Sort columns for `table`, groups first."""
    keys = [F.col(c).asc() for c in by]
    for name, desc in DISPLAY_ORDERS[table]:
        keys.append(F.col(name).desc() if desc else F.col(name).asc())
    return keys


def in_display_order(df: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """`df` sorted as the dashboard shows `table`."""
    return df.orderBy(*display_order(table, by))
