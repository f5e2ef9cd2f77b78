"""Account upserts: any application order ends with each account's newest export."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import first_difference, spark_rows
from test_archives import ARCHIVE_SCHEMA, FOLDER, make_zip, record
from tunetrail.operators.cleaning import clean_plays
from tunetrail.plans.refresh import ACCOUNT_COLUMNS, apply_archives, read_account_plays
from tunetrail.sources.archives import ingest_archives
from tunetrail.sources.tables import read_export_archives
from tunetrail.sources.unified import newest_archives


def expected_plays(archives):
    raw = ingest_archives(newest_archives(archives), carry=("archive_path", "account_id"))
    return clean_plays(raw, keep=("archive_path", "account_id")).select(*ACCOUNT_COLUMNS)


def test_newest_export_wins_in_any_order(spark, data_dir):
    archives = read_export_archives(spark, f"{data_dir}/sf0.01")
    paths = [r.archive_path for r in archives.orderBy(F.col("exported_at").desc()).collect()]
    expected = spark_rows(expected_plays(archives))
    for order in (paths, list(reversed(paths))):
        table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plays"
        for p in order:
            apply_archives(spark, archives.where(F.col("archive_path") == p), table)
        got = spark_rows(read_account_plays(spark, table))
        assert not first_difference(got, expected), first_difference(got, expected)


def test_empty_newer_export_is_not_undone_by_an_older_one(spark):
    # Made-up exports of two accounts.
    old = make_zip({f"{FOLDER}/Streaming_History_Audio_2020_0.json":
                    '[{"ts": "2020-01-01T00:00:00Z", "ms_played": 90000, "spotify_track_uri": "t",'
                    ' "master_metadata_album_artist_name": "A", "master_metadata_album_album_name": "B",'
                    ' "master_metadata_track_name": "T", "offline": false}]'})
    new = make_zip({f"{FOLDER}/Streaming_History_Audio_2021_0.json": "[]"})
    other = make_zip({f"{FOLDER}/Streaming_History_Audio_2021_0.json": f"[{__import__('json').dumps(record(1, master_metadata_album_artist_name='A', master_metadata_album_album_name='B', master_metadata_track_name='T'))}]"})
    rows = [("old.zip", 1, dt.datetime(2020, 6, 1), old), ("new.zip", 1, dt.datetime(2021, 6, 1), new),
            ("other.zip", 2, dt.datetime(2021, 6, 1), other)]
    frame = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plays"
    apply_archives(spark, frame.where("archive_path = 'other.zip'"), table)
    apply_archives(spark, frame.where("archive_path = 'new.zip'"), table)
    apply_archives(spark, frame.where("archive_path = 'old.zip'"), table)
    got = read_account_plays(spark, table).collect()
    assert [(r.account_id, r.archive_path) for r in got] == [(2, "other.zip")]
