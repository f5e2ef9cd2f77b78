"""Small raw tables built inside tests."""

from __future__ import annotations

import datetime as dt

from tunetrail.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_row(**fields) -> tuple:
    """One raw record with the given fields and nulls elsewhere."""
    unknown = set(fields) - set(RAW_COLUMNS)
    if unknown:
        raise KeyError(unknown)
    return tuple(fields.get(c) for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
