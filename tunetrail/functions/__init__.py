"""Reusable column expressions."""

from tunetrail.functions.columns import (
    days_in_year,
    epoch_ntz,
    first_seen,
    minutes,
    played,
    repair_unit,
    repaired_ts,
    total_minutes,
    wrapped_range,
)

__all__ = [
    "days_in_year",
    "epoch_ntz",
    "first_seen",
    "minutes",
    "played",
    "repair_unit",
    "repaired_ts",
    "total_minutes",
    "wrapped_range",
]
