"""Approximate counts for cheap refreshes over very long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import approx
from tunetrail.plans.listener import plays
from tunetrail.schema import USERNAME

TOP_K = 100


def approx_listener_unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, approximate distinct songs, artists and albums."""
    return approx.approx_unique_counts(plays(spark, tables_dir), (USERNAME,))


def approx_artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist, approximate distinct listeners with exact plays."""
    return approx.approx_artist_reach(plays(spark, tables_dir))


def approx_global_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-played track URIs with their play counts."""
    return approx.heavy_hitter_songs(plays(spark, tables_dir), TOP_K)


def approx_global_unique_listeners_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, approximate distinct listeners with exact plays."""
    return approx.approx_daily_listeners(plays(spark, tables_dir))
