"""Platform-wide tables: every listener's plays taken as one group.

These are the listener tables with no grouping key, plus tables that only
make sense across listeners (artist reach, URI name variants, reissues).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import metrics, rankings, series, trend
from tunetrail.plans import sql
from tunetrail.plans.listener import BURST_DAYS, TOP_ARTISTS, TOP_SONGS, WRAPPED_YEAR, plays

ALL = ()


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: totals, averages and distinct counts over all plays."""
    return metrics.listening_summary(plays(spark, tables_dir), ALL)


GLOBAL_SUMMARY_SQL = sql.summary_sql(ALL)


def global_wrapped_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the platform-wide summary over 1 January - 31 October."""
    return metrics.wrapped_summary(plays(spark, tables_dir), ALL)


GLOBAL_WRAPPED_SUMMARY_SQL = sql.summary_sql(ALL, wrapped=True)


def global_available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years holding any play, with the first and last."""
    return metrics.available_years(plays(spark, tables_dir), ALL)


GLOBAL_AVAILABLE_YEARS_SQL = sql.available_years_sql(ALL)


def global_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays per day."""
    return rankings.daily_plays(plays(spark, tables_dir), ALL)


GLOBAL_DAILY_PLAYS_SQL = sql.daily_plays_sql(ALL)


def global_daily_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays per day and artist."""
    return rankings.daily_artist_plays(plays(spark, tables_dir), ALL)


GLOBAL_DAILY_ARTIST_PLAYS_SQL = sql.daily_artist_plays_sql(ALL)


def global_artist_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays of every artist."""
    return rankings.artist_totals(plays(spark, tables_dir), ALL)


GLOBAL_ARTIST_TOTALS_SQL = sql.artist_totals_sql(ALL)


def global_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide top artists of all time by minutes."""
    return rankings.top_artists(plays(spark, tables_dir), ALL, n=TOP_ARTISTS)


GLOBAL_TOP_ARTISTS_SQL = sql.top_artists_sql(ALL, TOP_ARTISTS)


def global_wrapped_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide top artists of the wrapped year by minutes."""
    return rankings.top_artists(plays(spark, tables_dir), ALL, year=WRAPPED_YEAR, n=TOP_ARTISTS)


GLOBAL_WRAPPED_TOP_ARTISTS_SQL = sql.top_artists_sql(ALL, TOP_ARTISTS, WRAPPED_YEAR)


def artist_listener_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: distinct listeners, minutes and plays."""
    return rankings.artist_reach(plays(spark, tables_dir))


ARTIST_LISTENER_REACH_SQL = (
    sql.CLEAN_PLAYS_SQL
    + """
SELECT master_metadata_album_artist_name, COUNT(DISTINCT username) AS listeners,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played, COUNT(*) AS num_plays
FROM clean GROUP BY ALL
"""
)


def global_daily_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays per day and URI with first-seen names."""
    return rankings.daily_song_plays(plays(spark, tables_dir), ALL)


GLOBAL_DAILY_SONG_PLAYS_SQL = sql.daily_song_plays_sql(ALL)


def global_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays per URI with first-seen names."""
    return rankings.song_totals(plays(spark, tables_dir), ALL)


GLOBAL_SONG_TOTALS_SQL = sql.song_totals_sql(ALL)


def global_song_totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide minutes and plays per song name."""
    return rankings.song_totals_by_name(plays(spark, tables_dir), ALL)


GLOBAL_SONG_TOTALS_BY_NAME_SQL = sql.song_totals_by_name_sql(ALL)


def global_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide top songs by name by plays."""
    return rankings.top_songs(plays(spark, tables_dir), ALL, n=TOP_SONGS)


GLOBAL_TOP_SONGS_SQL = sql.top_songs_sql(ALL, TOP_SONGS)


def global_top_songs_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative-play curves of the platform-wide top songs."""
    return series.top_songs_cumulative(plays(spark, tables_dir), ALL, n=TOP_SONGS)


GLOBAL_TOP_SONGS_CUMULATIVE_SQL = sql.top_songs_cumulative_sql(ALL, TOP_SONGS)


def global_hyperfixation_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide seven-day bursts per song."""
    return series.hyperfixation_songs(plays(spark, tables_dir), ALL, n_days=BURST_DAYS)


GLOBAL_HYPERFIXATION_SONGS_SQL = sql.hyperfixation_sql(ALL, BURST_DAYS)


def global_daily_minutes_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide daily minutes with a LOWESS trend per year."""
    return trend.daily_minutes_trend(plays(spark, tables_dir), ALL)


def uri_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track URIs seen under more than one name, with plays per name."""
    return rankings.uri_name_variants(plays(spark, tables_dir))


URI_NAME_VARIANTS_SQL = (
    sql.CLEAN_PLAYS_SQL
    + """
SELECT spotify_track_uri, COUNT(*) AS name_count,
  list({'master_metadata_album_artist_name': master_metadata_album_artist_name,
        'master_metadata_track_name': master_metadata_track_name, 'plays': plays}
       ORDER BY master_metadata_album_artist_name, master_metadata_track_name) AS names
FROM (
  SELECT spotify_track_uri, master_metadata_album_artist_name, master_metadata_track_name,
    COUNT(*) AS plays
  FROM clean GROUP BY ALL
)
GROUP BY spotify_track_uri HAVING COUNT(*) >= 2
"""
)


def song_name_reissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song names carried by more than one track URI."""
    return rankings.song_name_reissues(plays(spark, tables_dir))


SONG_NAME_REISSUES_SQL = (
    sql.CLEAN_PLAYS_SQL
    + """
SELECT master_metadata_album_artist_name, master_metadata_track_name,
  COUNT(*) AS uri_count, list(spotify_track_uri ORDER BY spotify_track_uri) AS uris
FROM (SELECT DISTINCT master_metadata_album_artist_name, master_metadata_track_name,
        spotify_track_uri FROM clean)
GROUP BY ALL HAVING COUNT(*) >= 2
"""
)
