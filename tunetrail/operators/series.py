"""Song time series: running totals, top-song curves and listening bursts.

All windows partition by (group, artist, track) over the per-day, per-URI
table, so a window never holds more than one song's days.  Two URIs sharing
a name on one date stay two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes
from tunetrail.operators.rankings import daily_song_ms, names_from_daily, song_order, top_n
from tunetrail.schema import ARTIST, TRACK, URI

# Largest window the dashboard offers for bursts, in days.
MAX_BURST_DAYS = 31


def _check_days(n_days: int) -> None:
    if isinstance(n_days, bool) or not isinstance(n_days, int) or n_days < 1:
        raise ValueError(f"n_days must be a positive int, got {n_days!r}")


def _song_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by, ARTIST, TRACK)


def _public(df: DataFrame, by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *by,
        "date",
        URI,
        minutes("_ms").alias("total_mins_played"),
        "total_num_plays",
        ARTIST,
        TRACK,
        minutes("_cum_ms").alias("cumsum_total_mins_played"),
        F.col("_cum_plays").alias("cumsum_num_plays"),
        *extra,
    )


def _running(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    w = (
        _song_window(by)
        .orderBy("date", URI)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("_cum_ms", F.sum("_ms").over(w)).withColumn(
        "_cum_plays", F.sum("total_num_plays").over(w)
    )


def running_song_totals(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Running minutes and plays of every song, in (date, URI) order.

    A ROWS frame, so same-date rows of one name get distinct running totals.
    """
    return _public(_running(daily_song_ms(plays, by, year), by), by)


def top_songs_cumulative(
    plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n: int = 10
) -> DataFrame:
    """Cumulative-play curves of each group's top `n` songs by name.

    The daily rows are cut to the top songs (a join on the small ranking)
    before the running sums, so the window only sorts those songs' days.
    With no groups the ranking has exactly `n` rows and is broadcast.
    """
    daily = daily_song_ms(plays, by, year)
    # `_ms` as a last sort key never changes the order (names are unique
    # per group) but keeps the ranking's pre-aggregation identical to the
    # daily rows', so Spark reads and shuffles the plays once for both.
    order = [*song_order(), F.col("_ms").asc()]
    top = top_n(names_from_daily(daily, by), by, order, n).select(
        *[F.col(c).alias(f"_k_{c}") for c in by],
        F.col(ARTIST).alias("_k_artist"),
        F.col(TRACK).alias("_k_track"),
        F.col("rank").cast("int").alias("song_rank"),
    )
    if not by:
        top = F.broadcast(top)
    cond = [daily[c].eqNullSafe(top[f"_k_{c}"]) for c in by]
    cond += [daily[ARTIST] == top["_k_artist"], daily[TRACK] == top["_k_track"]]
    chosen = daily.join(top, cond, "inner").drop(
        *[f"_k_{c}" for c in by], "_k_artist", "_k_track"
    )
    song_name = F.concat(F.col(ARTIST), F.lit(" - "), F.col(TRACK))
    return _public(_running(chosen, by), by, [song_name.alias("song_name"), "song_rank"])


def _rolling(daily: DataFrame, by: Sequence[str], n_days: int) -> DataFrame:
    w = (
        _song_window(by)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(n_days - 1), Window.currentRow)
    )
    return daily.withColumn("_cum_ms", F.sum("_ms").over(w)).withColumn(
        "_cum_plays", F.sum("total_num_plays").over(w)
    )


def rolling_song_totals(
    plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n_days: int = 7
) -> DataFrame:
    """Minutes and plays of each song in the trailing `n_days` calendar days.

    The frame is a RANGE over the day number, so missing days count as
    empty and rows of the same date include each other.
    """
    _check_days(n_days)
    return _public(_rolling(daily_song_ms(plays, by, year), by, n_days), by)


def hyperfixation_songs(
    plays: DataFrame, by: Sequence[str] = (), year: int | None = None, n_days: int = 7
) -> DataFrame:
    """Peak `n_days` window minutes and plays per song; bursts of > 2 plays.

    The two peaks are independent and may come from different windows.
    The window and the peak aggregate share one hash partitioning on
    (group, artist, track), so the whole job needs one shuffle after the
    daily aggregate.
    """
    _check_days(n_days)
    return hyperfixation_from_daily(daily_song_ms(plays, by, year), by, n_days)


def hyperfixation_from_daily(daily: DataFrame, by: Sequence[str] = (), n_days: int = 7) -> DataFrame:
    """Burst peaks from a per-day, per-URI table (`daily_song_ms` columns).

    Lets incrementally maintained daily tables feed the same computation.
    """
    _check_days(n_days)
    rolled = _rolling(daily, by, n_days)
    return (
        rolled.groupBy(*by, ARTIST, TRACK)
        .agg(F.max("_cum_ms").alias("_peak_ms"), F.max("_cum_plays").alias("max_cumsum_num_plays"))
        .where((F.col("max_cumsum_num_plays") > 2) & (F.col("_peak_ms") > 0))
        .select(
            *by,
            ARTIST,
            TRACK,
            minutes("_peak_ms").alias("max_cumsum_total_mins_played"),
            "max_cumsum_num_plays",
        )
    )


def hyperfixation_sweep(
    plays: DataFrame,
    by: Sequence[str] = (),
    year: int | None = None,
    max_days: int = MAX_BURST_DAYS,
) -> DataFrame:
    """Burst peaks for every window length from 1 to `max_days` days.

    All lengths are computed in one pass: one sort per song, `max_days`
    RANGE frames over it, one aggregate of all peaks, then an unpivot.
    """
    _check_days(max_days)
    daily = daily_song_ms(plays, by, year)
    order = _song_window(by).orderBy(F.unix_date("date"))
    frames = []
    for n in range(1, max_days + 1):
        w = order.rangeBetween(-(n - 1), Window.currentRow)
        frames.append(F.sum("_ms").over(w).alias(f"_m{n}"))
        frames.append(F.sum("total_num_plays").over(w).alias(f"_p{n}"))
    rolled = daily.select(*by, ARTIST, TRACK, *frames)
    peaks = rolled.groupBy(*by, ARTIST, TRACK).agg(
        *[F.max(f"_m{n}").alias(f"_m{n}") for n in range(1, max_days + 1)],
        *[F.max(f"_p{n}").alias(f"_p{n}") for n in range(1, max_days + 1)],
    )
    stacked = peaks.select(
        *by,
        ARTIST,
        TRACK,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("n_days"),
                        F.col(f"_m{n}").alias("_peak_ms"),
                        F.col(f"_p{n}").alias("max_cumsum_num_plays"),
                    )
                    for n in range(1, max_days + 1)
                ]
            )
        ).alias("_s"),
    )
    return (
        stacked.where((F.col("_s.max_cumsum_num_plays") > 2) & (F.col("_s._peak_ms") > 0))
        .select(
            F.col("_s.n_days").cast("int").alias("n_days"),
            *by,
            ARTIST,
            TRACK,
            minutes(F.col("_s._peak_ms")).alias("max_cumsum_total_mins_played"),
            F.col("_s.max_cumsum_num_plays").alias("max_cumsum_num_plays"),
        )
    )
