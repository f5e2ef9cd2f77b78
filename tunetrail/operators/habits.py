"""When and how listeners listen: sessions, hours, skips, discovery, retention, fans.

A listener is a username, and all records without one are one listener, except
where listeners are counted or compared: there only named ones take part.  Months
and chart weeks follow the logged time `raw_ts`, because devices without a set
clock date their offline plays to 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes, total_minutes, wall_micros
from tunetrail.operators.rankings import artist_ms, top_n
from tunetrail.schema import ARTIST, MS, TRACK, URI, USERNAME


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def hour_profile(plays: DataFrame) -> DataFrame:
    """Minutes and plays per listener, weekday (1 = Monday) and hour in which plays stopped, in UTC."""
    return (
        plays.groupBy(USERNAME, (F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"))
        .agg(total_minutes().alias("total_mins_played"), F.count("*").alias("num_plays"))
    )


def skip_rates(plays: DataFrame) -> DataFrame:
    """Per listener and artist, the share of plays marked skipped, among plays where that is known."""
    known = plays.where("skipped is not null").groupBy(USERNAME, ARTIST)
    counted = known.agg(F.count("*").alias("known_plays"), F.count_if("skipped").alias("skipped_plays"))
    return counted.withColumn("skip_rate", F.col("skipped_plays") / F.col("known_plays"))


def listening_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each listener's plays where more than `gap_minutes` lie between one `ts` and the next.

    One row per session with its first and last time, plays, minutes, and distinct
    songs (URIs) and artists.  Only `ts` counts, not how long a play lasted; a gap of
    exactly `gap_minutes` does not split.

    The plays are first split within each hour of a listener, and then a table of
    these hours tells where a session runs on from one into the next.  So an account
    that many people share is spread over its hours.
    """
    if isinstance(gap_minutes, bool) or not isinstance(gap_minutes, int) or gap_minutes < 0:
        raise ValueError(f"gap_minutes must be an int of 0 or more, got {gap_minutes!r}")
    gap = gap_minutes * 60_000_000
    hour = ["_who", "_hour"]
    timed = plays.select(
        USERNAME, "ts", MS, URI, ARTIST,
        F.coalesce(F.concat(F.lit("="), USERNAME), F.lit("")).alias("_who"), wall_micros(F.col("ts")).alias("_at"),
    ).withColumn("_hour", F.floor(F.col("_at") / 3_600_000_000).cast("long"))
    times = timed.groupBy(*hour, "_at").agg(F.count("*").alias("_n"))  # equal times are one
    in_hour = Window.partitionBy(*hour).orderBy("_at")
    begins = F.col("_at") - F.lag("_at").over(in_hour) > gap
    split = times.withColumn("_begin", F.when(begins, F.col("_at")))
    hours = split.groupBy(*hour).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_begin").alias("_begin"))
    by_hour = Window.partitionBy("_who").orderBy("_hour")
    own = F.coalesce(F.col("_first") - F.lag("_last").over(by_hour) > gap, F.lit(True))
    # The session open at an hour's end began at its last split, else at its first play, else in an earlier hour.
    hours = hours.withColumn("_own", F.when(own, F.col("_first"))).withColumn("_open", F.coalesce("_begin", "_own"))
    earlier = F.last("_open", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.select(*hour, F.coalesce("_own", earlier).alias("_carried"))
    local = F.last("_begin", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (
        split.withColumn("_local", local).join(carried, hour)
        .select(*hour, "_at", F.coalesce("_local", "_carried").alias("_start"))
    )
    sessions = timed.join(starts, [*hour, "_at"]).groupBy(USERNAME, "_start")
    return sessions.agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("num_plays"),
        total_minutes().alias("total_mins_played"),
        F.count_distinct(URI).alias("unique_songs"), F.count_distinct(ARTIST).alias("unique_artists"),
    ).drop("_start")


def artist_discovery(plays: DataFrame) -> DataFrame:
    """Per listener and month, the artists heard, those heard for the first time, and the minutes of both.

    Plays without a logged time are left out.
    """
    monthly = (
        plays.where("raw_ts is not null").groupBy(USERNAME, ARTIST, _month("raw_ts").alias("month")).agg(F.sum(MS).alias("_ms"))
    )
    first = F.min("month").over(Window.partitionBy(USERNAME, ARTIST)) == F.col("month")
    return monthly.withColumn("_new", first).groupBy(USERNAME, "month").agg(
        F.count("*").alias("artists"), F.count_if("_new").alias("new_artists"),
        total_minutes("_ms").alias("total_mins_played"),
        minutes(F.sum(F.when(F.col("_new"), F.col("_ms")).otherwise(0))).alias("new_artist_mins_played"),
    )


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Of the listeners whose first month is the same, how many listen in each later month.

    A month in which nobody of a cohort listens has no row.
    """
    months = plays.where(F.col(USERNAME).isNotNull() & F.col("raw_ts").isNotNull()).select(USERNAME, _month("raw_ts").alias("month"))
    cohort = F.min("month").over(Window.partitionBy(USERNAME)).alias("cohort_month")
    placed = months.distinct().select("month", cohort)
    since = F.months_between("month", "cohort_month").cast("int")
    active = placed.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_listeners"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_listeners"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_listeners"), "active_listeners").withColumn(
        "retention", F.col("active_listeners") / F.col("cohort_listeners")
    )


_RANK_MS = 10_000


def fan_ranks(plays: DataFrame, year: int) -> DataFrame:
    """Where each listener stands among an artist's listeners of a wrapped year, by minutes.

    Equal listeners share a rank, and the ranks after them are skipped.  Ranks are
    counted from the distinct totals of an artist: first over bins of ten seconds,
    then within each bin.  So no task sorts all listeners of a popular artist.
    """
    totals = artist_ms(plays.where(F.col(USERNAME).isNotNull()), (USERNAME,), year).drop("num_plays")
    bin_ = F.floor(F.col("_ms") / _RANK_MS).alias("_bin")
    level = totals.groupBy(ARTIST, bin_, "_ms").agg(F.count("*").alias("_n"))
    bins = level.groupBy(ARTIST, "_bin").agg(F.sum("_n").alias("_n"))
    above = lambda *keys, by: (
        Window.partitionBy(*keys).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = lambda w: F.coalesce(F.sum("_n").over(w), F.lit(0))
    everyone = F.sum("_n").over(Window.partitionBy(ARTIST)).alias("artist_listeners")
    bins = bins.select(ARTIST, "_bin", sums(above(ARTIST, by="_bin")).alias("_above"), everyone)
    ranks = level.join(bins, [ARTIST, "_bin"]).select(
        ARTIST, "_ms", "artist_listeners", (F.col("_above") + sums(above(ARTIST, "_bin", by="_ms")) + 1).alias("fan_rank")
    )
    return totals.join(ranks, [ARTIST, "_ms"]).select(
        USERNAME, ARTIST, minutes("_ms").alias("total_mins_played"), "fan_rank", "artist_listeners",
        (F.col("fan_rank") / F.col("artist_listeners")).alias("top_share"),
    )


def weekly_charts(plays: DataFrame, n: int = 10) -> DataFrame:
    """The `n` most played song names of every country and week, with their chart history.

    `plays` also has conn_country; plays of unknown country or logged time are left
    out.  `previous_rank` is the song's rank one calendar week earlier, `peak_rank`
    its best and `weeks_on_chart` its number of charts in the country so far.
    """
    placed = plays.where("conn_country != 'ZZ' and raw_ts is not null")
    week = F.trunc(F.col("raw_ts").cast("date"), "week").alias("week")
    counted = placed.groupBy("conn_country", week, ARTIST, TRACK).agg(F.count("*").alias("num_plays"))
    chart = top_n(counted, ["conn_country", "week"], [F.desc("num_plays"), F.asc(ARTIST), F.asc(TRACK)], n)
    weeks = Window.partitionBy("conn_country", ARTIST, TRACK).orderBy("week")
    rank = F.col("rank").cast("int")
    return chart.select(
        "conn_country", "week", rank.alias("rank"), ARTIST, TRACK, "num_plays",
        F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag(rank).over(weeks)).alias("previous_rank"),
        F.min(rank).over(weeks).alias("peak_rank"), F.row_number().over(weeks).cast("long").alias("weeks_on_chart"),
    )
