"""Single steps of the load, clean and analyse chain, each as its own job.

The full jobs in `cleaning`, `listener` and `platform` compose these steps;
exposing each step separately lets a user inspect what one rule does to the
whole table (for example how many records the offline repair moves), and
lets every metric of the summary be read on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions.columns import minutes, played, repaired_ts
from tunetrail.operators import rankings, series
from tunetrail.operators.cleaning import clean_plays as _clean_plays
from tunetrail.plans import sql
from tunetrail.plans.listener import TOP_SONGS, plays
from tunetrail.plans.platform import global_summary
from tunetrail.schema import ALBUM, ARTIST, MS, RAW_COLUMNS, TRACK, URI
from tunetrail.sources.archives import archive_members, ingest_archives
from tunetrail.sources.members import ingest_members
from tunetrail.sources.tables import (
    read_audio_history,
    read_export_archives,
    read_history_members,
)

_RAW_SELECT = ", ".join(c for c in RAW_COLUMNS if c != "ts")


# -- sources -----------------------------------------------------------------


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audio-history members of every archive, as (archive, member, text)."""
    return archive_members(read_export_archives(spark, tables_dir)).select(
        "archive_path", "member_name", F.col("body").alias("json")
    )


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records parsed from the archives' members with the declared schema."""
    return ingest_archives(read_export_archives(spark, tables_dir))


def history_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UNION ALL of the records of every archive and every unpacked member."""
    cols = [*RAW_COLUMNS, "mins_played"]
    archived = ingest_archives(read_export_archives(spark, tables_dir)).select(
        F.col("archive_path").alias("origin"), *cols
    )
    unpacked = ingest_members(read_history_members(spark, tables_dir)).select(
        F.col("member_path").alias("origin"), *cols
    )
    return archived.unionByName(unpacked)


# -- cleaning steps ----------------------------------------------------------


def minutes_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with `mins_played` = ms_played / 60000."""
    raw = read_audio_history(spark, tables_dir)
    return raw.withColumn("mins_played", minutes(MS))


MINUTES_PLAYED_SQL = "SELECT *, ms_played / 60000 AS mins_played FROM audio_history"


def music_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with a track URI (podcast episodes removed)."""
    return read_audio_history(spark, tables_dir).where(F.col(URI).isNotNull())


MUSIC_ONLY_SQL = "SELECT * FROM audio_history WHERE spotify_track_uri IS NOT NULL"


def offline_ts_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Music records with `ts` replaced by the repaired play time."""
    raw = read_audio_history(spark, tables_dir).where(F.col(URI).isNotNull())
    return raw.withColumn("ts", repaired_ts())


OFFLINE_TS_REPAIR_SQL = (
    sql.CLEAN_PLAYS_SQL
    + "SELECT rts AS ts, "
    + _RAW_SELECT
    + " FROM repaired WHERE spotify_track_uri IS NOT NULL"
)


def qualified_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired music records that were played long enough to count."""
    raw = read_audio_history(spark, tables_dir).where(F.col(URI).isNotNull())
    return raw.withColumn("ts", repaired_ts()).where(played())


QUALIFIED_PLAYS_SQL = (
    sql.CLEAN_PLAYS_SQL
    + "SELECT rts AS ts, "
    + _RAW_SELECT
    + " FROM repaired WHERE spotify_track_uri IS NOT NULL"
    + " AND (ms_played > 60000 OR (ms_played > 12000 AND reason_end = 'trackdone'))"
)


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired music records with time, minutes, track, artist and album present."""
    raw = read_audio_history(spark, tables_dir).where(F.col(URI).isNotNull())
    return raw.withColumn("ts", repaired_ts()).dropna(how="any", subset=["ts", MS, TRACK, ARTIST, ALBUM])


REQUIRED_FIELDS_SQL = (
    sql.CLEAN_PLAYS_SQL
    + "SELECT rts AS ts, "
    + _RAW_SELECT
    + " FROM repaired WHERE spotify_track_uri IS NOT NULL AND rts IS NOT NULL"
    + " AND ms_played IS NOT NULL AND master_metadata_track_name IS NOT NULL"
    + " AND master_metadata_album_artist_name IS NOT NULL"
    + " AND master_metadata_album_album_name IS NOT NULL"
)


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned plays, computed lazily (no table written)."""
    return _clean_plays(read_audio_history(spark, tables_dir))


CLEAN_PLAYS_SQL = sql.CLEAN_PLAYS_SQL + "SELECT * FROM clean"


# -- summary metrics, each read on its own -----------------------------------


def _metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return global_summary(spark, tables_dir).select(name)


def _metric_sql(name: str) -> str:
    return f"SELECT {name} FROM (" + sql.summary_sql(()) + ")"


def total_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes played over all plays."""
    return _metric(spark, tables_dir, "total_minutes")


def total_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours played over all plays."""
    return _metric(spark, tables_dir, "total_hours")


def total_listening_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of listening time (hours / 24) over all plays."""
    return _metric(spark, tables_dir, "total_listening_days")


def total_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of plays, repeats counted."""
    return _metric(spark, tables_dir, "total_plays")


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates with a play."""
    return _metric(spark, tables_dir, "active_days")


def days_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the first to the last play date, inclusive."""
    return _metric(spark, tables_dir, "days_covered")


def avg_minutes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per covered day."""
    return _metric(spark, tables_dir, "avg_minutes_per_day")


def avg_minutes_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per play."""
    return _metric(spark, tables_dir, "avg_minutes_per_play")


def avg_plays_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per covered day."""
    return _metric(spark, tables_dir, "avg_plays_per_day")


def unique_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track URIs played."""
    return _metric(spark, tables_dir, "unique_songs")


def unique_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artist names played."""
    return _metric(spark, tables_dir, "unique_artists")


def unique_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (artist, album) pairs played."""
    return _metric(spark, tables_dir, "unique_albums")


TOTAL_MINUTES_SQL = _metric_sql("total_minutes")
TOTAL_HOURS_SQL = _metric_sql("total_hours")
TOTAL_LISTENING_DAYS_SQL = _metric_sql("total_listening_days")
TOTAL_PLAYS_SQL = _metric_sql("total_plays")
ACTIVE_DAYS_SQL = _metric_sql("active_days")
DAYS_COVERED_SQL = _metric_sql("days_covered")
AVG_MINUTES_PER_DAY_SQL = _metric_sql("avg_minutes_per_day")
AVG_MINUTES_PER_PLAY_SQL = _metric_sql("avg_minutes_per_play")
AVG_PLAYS_PER_DAY_SQL = _metric_sql("avg_plays_per_day")
UNIQUE_SONGS_SQL = _metric_sql("unique_songs")
UNIQUE_ARTISTS_SQL = _metric_sql("unique_artists")
UNIQUE_ALBUMS_SQL = _metric_sql("unique_albums")


# -- song series steps (platform-wide) ---------------------------------------


def top_song_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily URI rows of the top songs by name (a semi-join on the ranking).

    The ranking holds exactly `TOP_SONGS` rows, so it is broadcast.  Both
    sides come from one daily table; `_ms` as a last sort key never changes
    the order but keeps the two sides' aggregates identical, so the plays
    are read once.
    """
    daily = rankings.daily_song_ms(plays(spark, tables_dir))
    order = [*rankings.song_order(), F.col("_ms").asc()]
    top = rankings.top_n(rankings.names_from_daily(daily), (), order, TOP_SONGS).select(ARTIST, TRACK)
    chosen = daily.join(F.broadcast(top), [ARTIST, TRACK], "left_semi")
    return chosen.select(
        "date", URI, minutes("_ms").alias("total_mins_played"), "total_num_plays", ARTIST, TRACK
    )


TOP_SONG_DAYS_SQL = (
    sql.top_songs_cumulative_sql((), TOP_SONGS).split("\nSELECT date, spotify_track_uri")[0]
    + """
SELECT date, spotify_track_uri, CAST(ms AS DOUBLE) / 60000 AS total_mins_played, total_num_plays,
  master_metadata_album_artist_name, master_metadata_track_name
FROM chosen
"""
)


def running_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minutes and plays of every song, platform-wide."""
    return series.running_song_totals(plays(spark, tables_dir))


RUNNING_SONG_TOTALS_SQL = sql.running_song_totals_sql(())


def rolling_song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day minutes and plays of every song, platform-wide."""
    return series.rolling_song_totals(plays(spark, tables_dir), n_days=7)


ROLLING_SONG_TOTALS_SQL = sql.rolling_song_totals_sql((), 7)
