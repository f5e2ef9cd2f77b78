"""Export archives: member selection, parsing, failure on malformed members,
and a brute-force check against Python's own zipfile and json readers."""

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from compare import canon_rows, first_difference
from tunetrail.schema import RAW_COLUMNS
from tunetrail.sources.archives import ingest_archives, member_inventory
from tunetrail.sources.members import ingest_members
from tunetrail.sources.tables import read_export_archives

FOLDER = "Spotify Extended Streaming History"
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def record(i, **extra):
    # Made-up playback record.
    base = {"ts": f"2024-11-01T01:3{i}:00Z", "username": "listener", "ms_played": 100000 + i,
            "spotify_track_uri": f"spotify:track:{i}", "offline": False, "shuffle": True}
    base.update(extra)
    return base


def make_zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in members.items():
            z.writestr(name, body)
    return buf.getvalue()


def sample_archive() -> bytes:
    first, second = record(1), record(2)
    no_user = record(3, unknown_key=7)
    del no_user["username"]
    return make_zip({
        f"{FOLDER}/Streaming_History_Audio_2023_0.json": json.dumps([first, second], indent=2),
        f"{FOLDER}/Streaming_History_Audio_2024_1.json": json.dumps([first, no_user]),
        f"{FOLDER}/Streaming_History_Audio_2024_2.json": "[]",
        f"{FOLDER}/Streaming_History_Video_2024.json": json.dumps([record(4)]),
        f"{FOLDER}/Streaming_History_Audio_2024_3.JSON": json.dumps([record(5)]),
        "Streaming_History_Audio_2024_4.json": json.dumps([record(6)]),
        f"__MACOSX/{FOLDER}/._Streaming_History_Audio_2024_5.json": "junk",
        f"{FOLDER}/ReadMe.pdf": b"%PDF-1.4 made-up bytes",
    })


def archives_frame(spark, blobs):
    rows = [(f"a{i}.zip", i, dt.datetime(2024, 1, 1 + i), b) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_selected_members_parse_to_four_rows(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = ingest_archives(archives_frame(spark, [sample_archive()])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert len(rows) == 4
    assert sorted(r.ms_played for r in rows) == [100001, 100001, 100002, 100003]
    assert {r.member_name for r in rows} == {
        f"{FOLDER}/Streaming_History_Audio_2023_0.json", f"{FOLDER}/Streaming_History_Audio_2024_1.json"}
    assert {r.ts for r in rows} == {dt.datetime(2024, 11, 1, 1, 31), dt.datetime(2024, 11, 1, 1, 32),
                                    dt.datetime(2024, 11, 1, 1, 33)}
    assert [r.username for r in rows if r.ms_played == 100003] == [None]
    assert all(r.mins_played == r.ms_played / 60000 for r in rows)


def test_inventory_lists_every_member(spark):
    inv = {r.member_name: r for r in member_inventory(archives_frame(spark, [sample_archive()])).collect()}
    assert len(inv) == 8
    assert inv[f"{FOLDER}/Streaming_History_Audio_2023_0.json"].records == 2
    assert inv[f"{FOLDER}/Streaming_History_Audio_2024_2.json"].records == 0
    assert inv[f"{FOLDER}/Streaming_History_Audio_2024_2.json"].selected
    assert not inv[f"{FOLDER}/Streaming_History_Audio_2024_3.JSON"].selected
    assert inv[f"{FOLDER}/ReadMe.pdf"].records is None
    assert inv[f"{FOLDER}/ReadMe.pdf"].uncompressed_bytes == len(b"%PDF-1.4 made-up bytes")


def test_archive_without_audio_members_gives_no_rows(spark):
    blob = make_zip({f"{FOLDER}/ReadMe.pdf": b"x"})
    assert ingest_archives(archives_frame(spark, [blob])).count() == 0


# Deliberately corrupted member texts, made up for the test.
MALFORMED = [
    '[{"ts": "2024-01-01T00:00:00Z", "ms_played": 5',
    '{"ms_played": 5}',
    "nonsense",
    "",
    "null",
    "[{'ms_played': 5}]",
    '[{"ms_played": NaN}]',
    '[{"ms_played": 5}] and more',
    '[{"ms_played": 5}],"r":[]',
    '[{"ms_played": 5}],"x":1',
    '[{"ms_played": 5}],[]',
    '[{"ms_played": 5}]],"r":[[]',
    '[]] and more [',
]


@pytest.mark.parametrize("body", MALFORMED)
def test_malformed_member_fails_the_job(spark, body):
    blob = make_zip({f"{FOLDER}/Streaming_History_Audio_2024_0.json": body})
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_archives(archives_frame(spark, [blob])).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        member_inventory(archives_frame(spark, [blob])).collect()


@pytest.mark.parametrize("body", MALFORMED)
def test_malformed_unpacked_member_fails_the_job(spark, body):
    rows = [(f"u/{FOLDER}/Streaming_History_Audio_2020_0.json", 1, body)]
    members = spark.createDataFrame(rows, "member_path string, account_id long, body string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_members(members).collect()


def test_white_space_around_the_array_is_sound(spark):
    blob = make_zip({f"{FOLDER}/Streaming_History_Audio_2024_0.json": "\n [" + json.dumps(record(1)) + " ] \n"})
    assert [r.ms_played for r in ingest_archives(archives_frame(spark, [blob])).collect()] == [100001]


def brute_force(blob: bytes, path: str) -> list:
    out = []
    with zipfile.ZipFile(io.BytesIO(blob)) as z:
        for name in z.namelist():
            if name.startswith(f"{FOLDER}/Streaming_History_Audio_") and name.endswith(".json"):
                for rec in json.loads(z.read(name).decode("utf-8")):
                    values = []
                    for c in RAW_COLUMNS:
                        v = rec.get(c)
                        if c == "ts" and v is not None:
                            v = dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
                        values.append(v)
                    ms = rec.get("ms_played")
                    out.append((path, name, *values, None if ms is None else ms / 60000))
    return out


def test_table_archives_match_python_reader(spark, data_dir):
    archives = read_export_archives(spark, f"{data_dir}/sf0.01")
    expected = []
    for r in archives.select("archive_path", "content").collect():
        expected.extend(brute_force(bytes(r.content), r.archive_path))
    got = ingest_archives(archives).collect()
    diff = first_difference(canon_rows(got), canon_rows(expected))
    assert not diff, diff


def test_unpacked_member_rule(spark):
    rows = [
        (f"u/{FOLDER}/Streaming_History_Audio_2020_0.json", 1, json.dumps([record(1)])),
        (f"u/{FOLDER}/Streaming_History_Video_2020.json", 1, json.dumps([record(2)])),
        (f"u/{FOLDER}/Streaming_History_Audio_2020_1.JSON", 1, json.dumps([record(3)])),
        (f"u/{FOLDER}/sub/Streaming_History_Audio_2020_2.json", 1, json.dumps([record(4)])),
        (f"u/{FOLDER}/Streaming_History_Audio_2020_3.json", 1, "[]"),
    ]
    df = spark.createDataFrame(rows, "member_path string, account_id long, body string")
    got = ingest_members(df).collect()
    assert [r.ms_played for r in got] == [100001]


def test_inventory_matches_python_reader(spark, data_dir):
    archives = read_export_archives(spark, f"{data_dir}/sf0.01")
    expected = []
    for r in archives.select("archive_path", "content").collect():
        with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as z:
            for info in z.infolist():
                selected = info.filename.startswith(f"{FOLDER}/Streaming_History_Audio_") and info.filename.endswith(".json")
                records = len(json.loads(z.read(info))) if selected else None
                expected.append((r.archive_path, info.filename, selected, records, info.file_size))
    got = member_inventory(archives).collect()
    diff = first_difference(canon_rows(got), canon_rows(expected))
    assert not diff, diff


def test_archive_files_read_from_a_folder(spark):
    import os
    import tempfile

    from tunetrail.sources.archives import read_archive_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/acct=1")
    with open(f"{folder}/acct=1/export.zip", "wb") as f:
        f.write(sample_archive())
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not an archive")
    rows = ingest_archives(read_archive_files(spark, folder)).collect()
    assert len(rows) == 4
    assert {r.archive_path.rsplit("/", 1)[-1] for r in rows} == {"export.zip"}
