"""Declared schemas of the raw and cleaned listening-history tables.

The raw schema is fixed and never inferred: export files are JSON, and an
inferred schema would change with whatever fields a given export happens to
carry.  Every reader in this package parses against these definitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names used throughout the package.
TS = "ts"
USERNAME = "username"
URI = "spotify_track_uri"
ARTIST = "master_metadata_album_artist_name"
ALBUM = "master_metadata_album_album_name"
TRACK = "master_metadata_track_name"
MS = "ms_played"

# The 21 fields of one playback record of an extended streaming-history
# export, in export order, with their types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("ts", T.TimestampNTZType()),
    ("username", T.StringType()),
    ("platform", T.StringType()),
    ("ms_played", T.LongType()),
    ("conn_country", T.StringType()),
    ("ip_addr_decrypted", T.StringType()),
    ("user_agent_decrypted", T.StringType()),
    ("master_metadata_track_name", T.StringType()),
    ("master_metadata_album_artist_name", T.StringType()),
    ("master_metadata_album_album_name", T.StringType()),
    ("spotify_track_uri", T.StringType()),
    ("episode_name", T.StringType()),
    ("episode_show_name", T.StringType()),
    ("spotify_episode_uri", T.StringType()),
    ("reason_start", T.StringType()),
    ("reason_end", T.StringType()),
    ("shuffle", T.BooleanType()),
    ("skipped", T.BooleanType()),
    ("offline", T.BooleanType()),
    ("offline_timestamp", T.LongType()),
    ("incognito_mode", T.BooleanType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# JSON exports carry `ts` as ISO-8601 text ending in `Z`.  It is parsed as a
# string and converted explicitly so the result never depends on the session
# time zone.
RAW_JSON_RECORD = T.StructType(
    [
        T.StructField(n, T.StringType() if n == TS else t, True)
        for n, t in RAW_FIELDS
    ]
)

# Cleaned play columns, in order: the dashboard's 15 columns, then exact
# milliseconds, the logged (unrepaired) time and the listener.
CLEAN_COLUMNS: list[str] = [
    "date",
    "ts",
    URI,
    ARTIST,
    ALBUM,
    TRACK,
    "mins_played",
    "reason_start",
    "reason_end",
    "shuffle",
    "skipped",
    "played",
    "offline",
    "incognito_mode",
    "platform",
    MS,
    "raw_ts",
    USERNAME,
]
