"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from typing import Any

import duckdb

TABLES = ("audio_history", "export_archives", "history_members")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of a folder as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def canon(value: Any) -> Any:
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def canon_rows(rows: list) -> list:
    """Rows in canonical form, sorted so order does not matter."""
    out = [tuple(canon(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return canon_rows(df.collect())


def duck_rows(con, sql: str) -> list:
    return canon_rows(con.execute(sql).fetchall())


def first_difference(got: list, expected: list) -> str:
    """A short description of where two canonical row lists differ."""
    if len(got) != len(expected):
        extra = [r for r in got if r not in set(expected)][:3]
        missing = [r for r in expected if r not in set(got)][:3]
        return f"{len(got)} rows vs {len(expected)}; extra {extra}; missing {missing}"
    for a, b in zip(got, expected):
        if a != b:
            return f"got {a}\nexpected {b}"
    return ""
