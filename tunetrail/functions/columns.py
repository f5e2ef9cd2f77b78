"""Column expressions shared by the cleaning and analysis operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Times are zone-less (TIMESTAMP_NTZ) UTC
wall-clock values; none of these expressions consults the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetrail.schema import MS

# Device epochs below this are seconds, at or above it milliseconds.
MILLIS_THRESHOLD = 10_000_000_000
# `offline_timestamp = 1` is a sentinel meaning "no device time".
OFFLINE_SENTINEL = 1
# Representable range of a timestamp (years 1 to 9999), in epoch seconds and
# epoch milliseconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
MIN_EPOCH_MILLIS = MIN_EPOCH_SECONDS * 1000
MAX_EPOCH_MILLIS = MAX_EPOCH_SECONDS * 1000 + 999

# Play thresholds in milliseconds: a play counts when it lasted more than one
# minute, or more than 0.2 minutes and ended because the track finished.
LONG_PLAY_MS = 60_000
SHORT_PLAY_MS = 12_000
TRACK_DONE = "trackdone"

MS_PER_MINUTE = 60_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def repair_unit(offline: str = "offline", device_ts: str = "offline_timestamp") -> Column:
    """Which unit the offline repair reads the device epoch in.

    'seconds' or 'milliseconds' when the repair replaces the logged time,
    null when the logged time is kept (online play, sentinel) or the device
    time is missing.  A null `offline` counts as offline.
    """
    off = F.col(offline)
    dev = F.col(device_ts)
    keep = (~off) | (dev == OFFLINE_SENTINEL)
    return (
        F.when(keep, F.lit(None).cast("string"))
        .when(dev < MILLIS_THRESHOLD, F.lit("seconds"))
        .when(dev >= MILLIS_THRESHOLD, F.lit("milliseconds"))
    )


def repaired_ts(
    ts: str = "ts", offline: str = "offline", device_ts: str = "offline_timestamp"
) -> Column:
    """Play time with the offline repair applied.

    Offline plays are logged when the device syncs, so their `ts` can be
    weeks late; the device's own epoch is the better play time.  Rules, first
    match wins: online play or sentinel 1 keeps `ts`; otherwise a device epoch
    below 1e10 is seconds, else milliseconds; a null device epoch, or one
    outside years 1-9999, gives null (and the play is later dropped).
    """
    off = F.col(offline)
    dev = F.col(device_ts)
    keep = (~off) | (dev == OFFLINE_SENTINEL)
    return (
        F.when(keep, F.col(ts))
        .when(
            (dev < MILLIS_THRESHOLD) & (dev >= MIN_EPOCH_SECONDS),
            F.timestamp_add("SECOND", dev, epoch_ntz()),
        )
        .when(
            (dev >= MILLIS_THRESHOLD) & (dev <= MAX_EPOCH_MILLIS),
            F.timestamp_add("MILLISECOND", dev, epoch_ntz()),
        )
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def played(ms: str = MS, reason_end: str = "reason_end") -> Column:
    """True when a record counts as a play; null inputs give null (not played)."""
    m = F.col(ms)
    return (m > LONG_PLAY_MS) | ((m > SHORT_PLAY_MS) & (F.col(reason_end) == TRACK_DONE))


def minutes(ms: Column | str) -> Column:
    """Milliseconds to minutes, as double."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c / F.lit(MS_PER_MINUTE)


def total_minutes(ms: str = MS) -> Column:
    """Exact minutes of a group: integer milliseconds summed, divided once."""
    return minutes(F.sum(ms))


def wrapped_range(year: int, date_col: str = "date") -> Column:
    """The 'wrapped' part of a year: 1 January to 31 October inclusive."""
    if isinstance(year, bool) or not isinstance(year, int):
        raise TypeError(f"year must be an int, got {type(year).__name__}")
    return F.col(date_col).between(
        F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 10, 31))
    )


def days_in_year(year: Column) -> Column:
    """365 or 366, from an integer year column."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))).cast("bigint")


def first_seen(*cols: str, order: str = "raw_ts") -> Column:
    """Smallest struct (order, *cols): the values carried by the earliest record.

    A null `order` sorts first; ties fall to the smallest values in binary
    order.  Being an ordinary `min`, it combines map-side and is exact under
    any row order, unlike `first()`.
    """
    return F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols]))


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, as its clock shows it.

    Spark's own difference of timestamps goes through the session zone and is
    off for times that its clock skips.
    """
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    minutes_of_day = (F.hour(ts) * 60 + F.minute(ts)).cast("bigint")
    return F.unix_date(ts.cast("date")) * F.lit(86_400_000_000) + minutes_of_day * 60_000_000 + second


def year_text(date: str) -> Column:
    """The year of a date as four digits."""
    return F.lpad(F.year(date).cast("string"), 4, "0")
