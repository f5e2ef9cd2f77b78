"""Per-listener dashboard tables, for every listener at once.

A listener is a `username`; records without one form a single listener.
Each job reads the raw `audio_history` table under `tables_dir`, cleans it
and computes one table.  The matching `*_SQL` constants state each result in
DuckDB SQL over the same table, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import metrics, rankings, reports, series, trend
from tunetrail.operators.cleaning import clean_plays
from tunetrail.plans import sql
from tunetrail.schema import USERNAME
from tunetrail.sources.tables import read_audio_history

BY = (USERNAME,)
# Dashboard defaults: top artists shown, top songs charted, burst window in
# days, the year the wrapped views use, and report list lengths.
TOP_ARTISTS = 20
TOP_SONGS = 10
BURST_DAYS = 7
WRAPPED_YEAR = 2024
REPORT_TOP = 5


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned plays of the raw table under `tables_dir`."""
    return clean_plays(read_audio_history(spark, tables_dir))


def listener_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals, averages and distinct counts per listener."""
    return metrics.listening_summary(plays(spark, tables_dir), BY)


LISTENER_SUMMARY_REPORT_SQL = sql.summary_sql(BY)


def listener_wrapped_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and year, the summary over 1 January - 31 October."""
    return metrics.wrapped_summary(plays(spark, tables_dir), BY)


LISTENER_WRAPPED_SUMMARY_SQL = sql.summary_sql(BY, wrapped=True)


def listener_available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, the years holding plays, with first and last year."""
    return metrics.available_years(plays(spark, tables_dir), BY)


LISTENER_AVAILABLE_YEARS_SQL = sql.available_years_sql(BY)


def listener_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and plays per listener and day."""
    return rankings.daily_plays(plays(spark, tables_dir), BY)


LISTENER_DAILY_PLAYS_SQL = sql.daily_plays_sql(BY)


def listener_daily_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and plays per listener, day and artist."""
    return rankings.daily_artist_plays(plays(spark, tables_dir), BY)


LISTENER_DAILY_ARTIST_PLAYS_SQL = sql.daily_artist_plays_sql(BY)


def listener_artist_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and plays of every artist per listener."""
    return rankings.artist_totals(plays(spark, tables_dir), BY)


LISTENER_ARTIST_TOTALS_SQL = sql.artist_totals_sql(BY)


def listener_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top artists of all time by minutes."""
    return rankings.top_artists(plays(spark, tables_dir), BY, n=TOP_ARTISTS)


LISTENER_TOP_ARTISTS_SQL = sql.top_artists_sql(BY, TOP_ARTISTS)


def listener_wrapped_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top artists of the wrapped year by minutes."""
    return rankings.top_artists(plays(spark, tables_dir), BY, year=WRAPPED_YEAR, n=TOP_ARTISTS)


LISTENER_WRAPPED_TOP_ARTISTS_SQL = sql.top_artists_sql(BY, TOP_ARTISTS, WRAPPED_YEAR)


def listener_daily_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and plays per listener, day and URI with first-seen names."""
    return rankings.daily_song_plays(plays(spark, tables_dir), BY)


LISTENER_DAILY_SONG_PLAYS_SQL = sql.daily_song_plays_sql(BY)


def listener_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time minutes and plays per listener and URI with first-seen names."""
    return rankings.song_totals(plays(spark, tables_dir), BY)


LISTENER_SONG_TOTALS_SQL = sql.song_totals_sql(BY)


def listener_song_totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time minutes and plays per listener and song name."""
    return rankings.song_totals_by_name(plays(spark, tables_dir), BY)


LISTENER_SONG_TOTALS_BY_NAME_SQL = sql.song_totals_by_name_sql(BY)


def listener_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top songs by name by plays."""
    return rankings.top_songs(plays(spark, tables_dir), BY, n=TOP_SONGS)


LISTENER_TOP_SONGS_SQL = sql.top_songs_sql(BY, TOP_SONGS)


def listener_running_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minutes and plays of every song of every listener."""
    return series.running_song_totals(plays(spark, tables_dir), BY)


LISTENER_RUNNING_SONG_TOTALS_SQL = sql.running_song_totals_sql(BY)


def listener_top_songs_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative-play curves of each listener's top songs."""
    return series.top_songs_cumulative(plays(spark, tables_dir), BY, n=TOP_SONGS)


LISTENER_TOP_SONGS_CUMULATIVE_SQL = sql.top_songs_cumulative_sql(BY, TOP_SONGS)


def listener_wrapped_top_songs_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative curves of each listener's top songs of the wrapped year."""
    return series.top_songs_cumulative(plays(spark, tables_dir), BY, year=WRAPPED_YEAR, n=TOP_SONGS)


LISTENER_WRAPPED_TOP_SONGS_CUMULATIVE_SQL = sql.top_songs_cumulative_sql(BY, TOP_SONGS, WRAPPED_YEAR)


def listener_rolling_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day minutes and plays of each song on each day played."""
    return series.rolling_song_totals(plays(spark, tables_dir), BY, n_days=BURST_DAYS)


LISTENER_ROLLING_SONG_TOTALS_SQL = sql.rolling_song_totals_sql(BY, BURST_DAYS)


def listener_hyperfixation_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's seven-day listening bursts per song."""
    return series.hyperfixation_songs(plays(spark, tables_dir), BY, n_days=BURST_DAYS)


LISTENER_HYPERFIXATION_SONGS_SQL = sql.hyperfixation_sql(BY, BURST_DAYS)


def listener_wrapped_hyperfixation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's seven-day bursts within the wrapped year."""
    return series.hyperfixation_songs(plays(spark, tables_dir), BY, year=WRAPPED_YEAR, n_days=BURST_DAYS)


LISTENER_WRAPPED_HYPERFIXATION_SQL = sql.hyperfixation_sql(BY, BURST_DAYS, WRAPPED_YEAR)


def hyperfixation_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst peaks of every listener's songs for windows of 1 to 31 days."""
    return series.hyperfixation_sweep(plays(spark, tables_dir), BY)


HYPERFIXATION_WINDOW_SWEEP_SQL = sql.hyperfixation_sweep_sql(BY, series.MAX_BURST_DAYS)


def listener_daily_minutes_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minutes with a robust LOWESS trend per listener and year."""
    return trend.daily_minutes_trend(plays(spark, tables_dir), BY)


def listener_wrapped_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-in-review row per listener: totals, top five artists and songs."""
    return reports.wrapped_report(
        plays(spark, tables_dir), WRAPPED_YEAR, BY, n_artists=REPORT_TOP, n_songs=REPORT_TOP
    )


LISTENER_WRAPPED_REPORT_SQL = sql.wrapped_report_sql(BY, WRAPPED_YEAR, REPORT_TOP)
