"""Jobs on listening habits over the raw `audio_history` table, with DuckDB SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import habits, recommend
from tunetrail.operators.cleaning import clean_plays
from tunetrail.operators.songs import canonical_songs as songs_of
from tunetrail.plans.listener import WRAPPED_YEAR, plays
from tunetrail.plans.sql import CLEAN_PLAYS_SQL
from tunetrail.plans.workspace import new_run_dir, written
from tunetrail.sources.tables import read_audio_history

SESSION_GAP_MINUTES = 30
CHART_LENGTH = 10


def canonical_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song of every track URI, with re-releases and renamed tracks resolved."""
    return songs_of(plays(spark, tables_dir))


def listener_artist_recommendations(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ten new artists for every listener.

    How many held-out artists such lists recover, beside lists of the most-played ones, is written to
    `quality` under `run_dir`, or a new folder.
    """
    run = run_dir or new_run_dir(spark, "listener_artist_recommendations")
    counts = written(recommend.play_counts(plays(spark, tables_dir)), "recommendations")
    recommend.recommendation_quality(counts).write.parquet(f"{run}/quality")
    return recommend.recommend_artists(counts)


def listener_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and plays per listener, weekday and hour."""
    return habits.hour_profile(plays(spark, tables_dir))


LISTENER_HOUR_OF_DAY_PROFILE_SQL = CLEAN_PLAYS_SQL + """
SELECT username, isodow(ts) AS weekday, hour(ts) AS hour,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played, COUNT(*) AS num_plays
FROM clean GROUP BY ALL
"""


def listener_skip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of skipped plays per listener and artist."""
    return habits.skip_rates(plays(spark, tables_dir))


LISTENER_SKIP_RATE_SQL = CLEAN_PLAYS_SQL + """
SELECT username, master_metadata_album_artist_name, COUNT(*) AS known_plays,
  COUNT(*) FILTER (skipped) AS skipped_plays, COUNT(*) FILTER (skipped) / COUNT(*) AS skip_rate
FROM clean WHERE skipped IS NOT NULL GROUP BY ALL
"""


def listener_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's sessions, ended by half an hour without a play."""
    return habits.listening_sessions(plays(spark, tables_dir), SESSION_GAP_MINUTES)


LISTENER_SESSIONS_SQL = CLEAN_PLAYS_SQL + f""",
begun AS (
  SELECT *, COALESCE(ts > LAG(ts) OVER w + INTERVAL {SESSION_GAP_MINUTES} MINUTE, TRUE) AS begins
  FROM clean WINDOW w AS (PARTITION BY username ORDER BY ts)
),
numbered AS (
  SELECT *, COUNT(*) FILTER (begins) OVER (PARTITION BY username ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session
  FROM begun
)
SELECT username, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS num_plays,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played,
  COUNT(DISTINCT spotify_track_uri) AS unique_songs,
  COUNT(DISTINCT master_metadata_album_artist_name) AS unique_artists
FROM numbered GROUP BY username, session
"""


def listener_artist_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New artists of every listener and month."""
    return habits.artist_discovery(plays(spark, tables_dir))


LISTENER_ARTIST_DISCOVERY_SQL = CLEAN_PLAYS_SQL + """,
monthly AS (
  SELECT username, master_metadata_album_artist_name AS artist,
    CAST(date_trunc('month', raw_ts) AS DATE) AS month, SUM(ms_played) AS ms
  FROM clean WHERE raw_ts IS NOT NULL GROUP BY ALL
),
placed AS (SELECT *, month = MIN(month) OVER (PARTITION BY username, artist) AS new FROM monthly)
SELECT username, month, COUNT(*) AS artists, COUNT(*) FILTER (new) AS new_artists,
  CAST(SUM(ms) AS DOUBLE) / 60000 AS total_mins_played,
  CAST(COALESCE(SUM(ms) FILTER (new), 0) AS DOUBLE) / 60000 AS new_artist_mins_played
FROM placed GROUP BY ALL
"""


def listener_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listeners of each first month still listen in later ones."""
    return habits.retention_cohorts(plays(spark, tables_dir))


LISTENER_RETENTION_COHORTS_SQL = CLEAN_PLAYS_SQL + """,
months AS (
  SELECT DISTINCT username, CAST(date_trunc('month', raw_ts) AS DATE) AS month
  FROM clean WHERE username IS NOT NULL AND raw_ts IS NOT NULL
),
firsts AS (SELECT username, MIN(month) AS cohort_month FROM months GROUP BY username),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_listeners FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
  ANY_VALUE(cohort_listeners) AS cohort_listeners, COUNT(*) AS active_listeners,
  COUNT(*) / ANY_VALUE(cohort_listeners) AS retention
FROM months JOIN firsts USING (username) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def listener_wrapped_fan_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's place among the fans of each artist in the wrapped year."""
    return habits.fan_ranks(plays(spark, tables_dir), WRAPPED_YEAR)


LISTENER_WRAPPED_FAN_RANKS_SQL = CLEAN_PLAYS_SQL + f""",
totals AS (
  SELECT username, master_metadata_album_artist_name, SUM(ms_played) AS ms FROM clean
  WHERE username IS NOT NULL AND date BETWEEN DATE '{WRAPPED_YEAR}-01-01' AND DATE '{WRAPPED_YEAR}-10-31' GROUP BY ALL
),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY master_metadata_album_artist_name ORDER BY ms DESC) AS fan_rank,
    COUNT(*) OVER (PARTITION BY master_metadata_album_artist_name) AS artist_listeners
  FROM totals
)
SELECT username, master_metadata_album_artist_name, CAST(ms AS DOUBLE) / 60000 AS total_mins_played,
  fan_rank, artist_listeners, fan_rank / artist_listeners AS top_share
FROM ranked
"""


def country_weekly_song_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten songs of every country and week."""
    placed = clean_plays(read_audio_history(spark, tables_dir), keep=("conn_country",))
    return habits.weekly_charts(placed, CHART_LENGTH)


COUNTRY_WEEKLY_SONG_CHARTS_SQL = CLEAN_PLAYS_SQL.replace("    username\n", "    username,\n    conn_country\n") + f""",
counted AS (
  SELECT conn_country, CAST(date_trunc('week', raw_ts) AS DATE) AS week,
    master_metadata_album_artist_name, master_metadata_track_name, COUNT(*) AS num_plays
  FROM clean WHERE conn_country != 'ZZ' AND raw_ts IS NOT NULL GROUP BY ALL
),
chart AS (
  SELECT *, CAST(ROW_NUMBER() OVER (
    PARTITION BY conn_country, week
    ORDER BY num_plays DESC, master_metadata_album_artist_name, master_metadata_track_name) AS INTEGER) AS rank
  FROM counted QUALIFY rank <= {CHART_LENGTH}
)
SELECT c.conn_country, c.week, c.rank, c.master_metadata_album_artist_name, c.master_metadata_track_name, c.num_plays,
  MAX(o.rank) FILTER (o.week = c.week - 7) AS previous_rank, MIN(o.rank) AS peak_rank, COUNT(*) AS weeks_on_chart
FROM chart c JOIN chart o USING (conn_country, master_metadata_album_artist_name, master_metadata_track_name)
WHERE o.week <= c.week GROUP BY ALL
"""
