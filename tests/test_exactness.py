"""Malformed exports, skipped clock hours, early years and resumed jobs."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tunetrail.functions.columns import wall_micros, year_text
from tunetrail.operators.cleaning import chronological_positions, offline_repair_audit
from tunetrail.operators.metrics import listening_summary
from tunetrail.operators.rankings import song_totals
from tunetrail.operators.cleaning import clean_plays
from tunetrail.schema import RAW_SCHEMA
from tunetrail.sources.archives import parse_members
from tunetrail.sources.tables import AUDIO_HISTORY, table_path
from tunetrail.streaming.jobs import stream_listener_daily_plays

RECORD = '{"ts":"2024-03-01T12:00:00Z","ms_played":5}'


def parsed(spark, body):
    return parse_members(spark.createDataFrame([(body,)], "body string")).count()


# Member texts made up for the test, most of them corrupted on purpose.
@pytest.mark.parametrize("body", ["[{0}][{0}]", "[{0}] trailing", "[{0}]]", "[{0}]}}", "{0}", "[{0}", "", '[{{"ts":"yesterday"}}]'])
def test_malformed_members_fail(spark, body):
    with pytest.raises(Exception, match="(?i)history|malformed|json"):
        parse_members(spark.createDataFrame([(body.format(RECORD),)], "body string")).collect()


def test_sound_members_are_read(spark):
    assert [parsed(spark, b) for b in ("[]", f" [{RECORD}]\n", f"[{RECORD}, {RECORD}]", '[{"ts":null}]')] == [0, 1, 2, 1]


def records(spark, *times, **more):
    row = dict(username="u", offline=False, ms_played=200_000, master_metadata_album_artist_name="a", master_metadata_album_album_name="b", spotify_track_uri="spotify:track:x") | more
    names = RAW_SCHEMA.fieldNames()
    rows = [tuple((row | dict(ts=t, master_metadata_track_name=str(t)))[n] if n in row or n in ("ts", "master_metadata_track_name") else None for n in names) for t in times]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_that_a_clock_skips(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        early, late = datetime(2024, 3, 10, 2, 50), datetime(2024, 3, 10, 3, 10)
        raw = records(spark, late, early, None)
        assert song_totals(clean_plays(records(spark, late, early))).first().master_metadata_track_name == str(early)
        assert [r.position for r in chronological_positions(raw, bucket_micros=60_000_000).orderBy("position").collect()] == [1, 2, 3]
        played = int(datetime(2024, 3, 10, 1, 0).timestamp() - datetime(1970, 1, 1).timestamp())
        shifted = records(spark, datetime(2024, 3, 10, 3, 30), offline=True, offline_timestamp=played)
        assert offline_repair_audit(shifted).first().lag_seconds == 9000
        micros = spark.range(1).select(wall_micros(F.lit("1969-12-31 23:59:59.5").cast("timestamp_ntz"))).first()[0]
        assert micros == -500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_year_text_and_year_length(spark):
    assert spark.sql("select date'0385-02-01' d").select(year_text("d")).first()[0] == "0385"
    plays = clean_plays(records(spark, datetime(2024, 2, 1), datetime(2024, 2, 3)))
    assert listening_summary(plays, year=2024).first().days_covered == 366
    assert listening_summary(plays).first().days_covered == 3


def test_stream_resumes_in_its_folder(spark, data_dir):
    tables, run = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = stream_listener_daily_plays(spark, tables, run).agg(F.sum("num_plays")).first()[0]
    assert once > 0 and os.path.exists(table_path(tables, AUDIO_HISTORY))
    assert stream_listener_daily_plays(spark, tables, run).agg(F.sum("num_plays")).first()[0] == once
