"""Damaged, successive and merged export archives.  All records and archives are made up for the tests."""

import datetime as dt
import json
from collections import Counter

from compare import canon_rows, first_difference, spark_rows
from test_archives import ARCHIVE_SCHEMA, FOLDER, make_zip, record
from tunetrail.operators.exports import SAME_FIELDS
from tunetrail.plans import exports, ingest
from tunetrail.schema import RAW_COLUMNS
from tunetrail.sources.archives import ingest_archives

NAME = FOLDER + "/Streaming_History_Audio_2024_{}.json"


def audio(*bodies) -> bytes:
    return make_zip({NAME.format(i): b if isinstance(b, (str, bytes)) else json.dumps(b) for i, b in enumerate(bodies)})


def landed(spark, scratch, name, archives) -> str:
    """A folder whose table of archives holds (path, account, day, content)."""
    rows = [(path, account, dt.datetime(2024, 1, day), content) for path, account, day, content in archives]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(f"{scratch}/{name}/export_archives.parquet")
    return f"{scratch}/{name}"


def broken_crc() -> bytes:
    """An archive whose second member was changed after packing."""
    content = bytearray(audio([record(1)], [record(2)]))
    at = content.index(NAME.format(1).encode()) + len(NAME.format(1)) + 4
    content[at] ^= 0xFF
    return bytes(content)


def test_one_bad_upload_does_not_stop_the_others(spark, scratch):
    sound = audio([record(1), record(1), record(2)], "[]")
    bad_values = ['[{"ms_played": 1.5}]', '[{"ms_played": "5"}]', '[{"shuffle": "yes"}]', '[{"ts": "yesterday"}]', '[{"ts": 5}]',
                  "[null]", "[5]", '{"ts": null}', "[] []", "[", b"[\"\xff\"]", '[{"offline_timestamp": 99999999999999999999}]']
    cases = {
        "sound": (sound, "loaded", 2, 3, []),
        "nulls": (audio('[{"ts": null, "ms_played": null, "extra": {"a": 1}}, {}]'), "loaded", 1, 2, []),
        "not_zip": (b"no archive", "unreadable", 0, 0, []),
        "empty": (b"", "unreadable", 0, 0, []),
        "cut": (sound[: len(sound) // 2], "unreadable", 0, 0, []),
        "video": (make_zip({f"{FOLDER}/Streaming_History_Video_0.json": "nonsense"}), "no_history", 0, 0, []),
        "crc": (broken_crc(), "damaged", 2, 0, [NAME.format(1)]),
        "values": (audio([record(1)], *bad_values), "damaged", 13, 0, sorted(NAME.format(i) for i in range(1, 13))),
    }
    tables = landed(spark, scratch, "doors", [(name, i, 1, case[0]) for i, (name, case) in enumerate(cases.items())])
    verdicts = exports.quarantine_damaged_exports(spark, tables, f"{scratch}/doors_run")
    assert {r.archive_path: tuple(r)[2:] for r in verdicts.collect()} == {k: v[1:] for k, v in cases.items()}
    history = spark.read.parquet(f"{scratch}/doors_run/raw_history")
    assert Counter(r.archive_path for r in history.collect()) == {"sound": 3, "nulls": 2}
    aside = {r.archive_path: bytes(r.content) for r in spark.read.parquet(f"{scratch}/doors_run/quarantine").collect()}
    assert aside == {k: v[0] for k, v in cases.items() if v[1] != "loaded"}


def test_sound_archives_load_as_in_the_plain_job(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    verdicts = exports.quarantine_damaged_exports(spark, tables, f"{scratch}/sound_run").collect()
    plain = spark_rows(ingest.ingest_export_archives(spark, tables))
    assert {r.status for r in verdicts} == {"loaded"} and sum(r.records for r in verdicts) == len(plain)
    assert not first_difference(spark_rows(spark.read.parquet(f"{scratch}/sound_run/raw_history")), plain)


def test_successive_exports_are_compared_by_what_both_can_hold(spark, scratch):
    older = [record(1, ip_addr_decrypted="192.0.2.1"), record(1, ip_addr_decrypted="192.0.2.2"), record(2), record(3, username=None)]
    newer = [record(2), record(3, username=None), record(4), record(4), record(5)]
    tables = landed(spark, scratch, "successive", [
        ("a2", 1, 2, audio(newer[:2], newer[2:])), ("a1", 1, 1, audio(older)), ("b", 1, 2, audio([])), ("c", 1, 3, audio([record(5)])),
        ("only", 2, 1, audio([record(1)])),
    ])
    got = exports.reconcile_account_exports(spark, tables, f"{scratch}/successive_run")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "a2", "a1", 2, 2, 1), (1, "b", "a2", 0, 0, 4), (1, "c", "b", 0, 1, 0)]
    lost = spark.read.parquet(f"{scratch}/successive_run/compared/outcome=lost").where("archive_path = 'a2'").collect()
    assert [(r.ms_played, r.previous_archive_path, r.ip_addr_decrypted) for r in lost] == [(100001, "a1", "192.0.2.2")]


def test_comparison_matches_sets_of_records(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.1"
    archives = ingest.read_export_archives(spark, tables)
    held = {}
    for row in ingest_archives(archives).select("archive_path", *SAME_FIELDS).collect():
        held.setdefault(row[0], set()).add(tuple(row)[1:])
    accounts = {}
    for row in archives.select("account_id", "exported_at", "archive_path").collect():
        accounts.setdefault(row[0], []).append(tuple(row)[1:])
    expected = []
    for account, rows in accounts.items():
        rows.sort()
        for (_, old), (_, new) in zip(rows, rows[1:]):
            a, b = held.get(old, set()), held.get(new, set())
            expected.append((account, new, old, len(a & b), len(b - a), len(a - b)))
    got = exports.reconcile_account_exports(spark, tables, f"{scratch}/compare_run").collect()
    assert expected and not first_difference(canon_rows(got), canon_rows(expected))


def test_merged_history_keeps_lost_records_and_counts_shared_ones_once(spark, scratch):
    first, second = [record(1), record(1), record(2)], [record(2, ip_addr_decrypted="192.0.2.1"), record(2), record(3)]
    tables = landed(spark, scratch, "merged", [
        ("a1", 1, 1, audio(first[:1], first[1:])), ("a2", 1, 2, audio(second)), ("a2_again", 1, 2, audio(second)), ("b", 2, 1, audio(first))])
    got = exports.complete_account_history(spark, tables)
    counts = Counter((r.account_id, r.newest_archive_path, r.ms_played) for r in got.collect())
    assert counts == {(1, "a1", 100001): 2, (1, "a2_again", 100002): 2, (1, "a2_again", 100003): 1,
                      (2, "b", 100001): 2, (2, "b", 100002): 1}
    assert got.columns == ["account_id", "newest_archive_path", *(c for c in RAW_COLUMNS if c in SAME_FIELDS), "mins_played"]
