"""Cleaning rules on hand-built records: play thresholds, required fields and
the offline time repair, under two session time zones."""

import datetime as dt

import pytest

from rows import raw_frame, raw_row, ts
from tunetrail.operators.cleaning import (
    chronological_positions,
    clean_plays,
    cleaning_summary,
    offline_repair_audit,
    rejected_records,
)

BASE = ts("2024-03-01 12:00:00")
SAME = "same"
DROP = None

# (case, ms_played, reason_end, offline, offline_timestamp, expected ts, nulled fields)
CASES = [
    ("c01", 120000, "trackdone", False, None, SAME, ()),
    ("c02", 120000, "trackdone", False, None, DROP, ("spotify_track_uri",)),
    ("c03", 60000, "fwdbtn", False, None, DROP, ()),
    ("c04", 60001, "fwdbtn", False, None, SAME, ()),
    ("c05", 12000, "trackdone", False, None, DROP, ()),
    ("c06", 12001, "trackdone", False, None, SAME, ()),
    ("c07", 30000, None, False, None, DROP, ()),
    ("c08", 120000, None, False, None, SAME, ()),
    ("c09", None, "trackdone", False, None, DROP, ()),
    ("c10", 120000, "trackdone", False, 1704067200, SAME, ()),
    ("c11", 120000, "trackdone", True, 1, SAME, ()),
    ("c12", 120000, "trackdone", True, 1704067200, "2024-01-01 00:00:00", ()),
    ("c13", 120000, "trackdone", True, 1704067200123, "2024-01-01 00:00:00.123000", ()),
    ("c14", 120000, "trackdone", True, None, DROP, ()),
    ("c15", 120000, "trackdone", True, 0, "1970-01-01 00:00:00", ()),
    ("c16", 120000, "trackdone", None, 1704067200, "2024-01-01 00:00:00", ()),
    ("c17", 120000, "trackdone", None, None, DROP, ()),
    ("c18", 120000, "trackdone", None, 1, SAME, ()),
    ("c19", 120000, "trackdone", True, 9999999999, "2286-11-20 17:46:39", ()),
    ("c20", 120000, "trackdone", True, 10000000000, "1970-04-26 17:46:40", ()),
    ("c21", 120000, "trackdone", False, None, DROP, ("master_metadata_album_album_name",)),
    ("c22", 120000, "trackdone", False, None, DROP, ("master_metadata_album_artist_name",)),
    ("c23", 120000, "trackdone", False, None, DROP, ("master_metadata_track_name",)),
    ("c24", 120000, "trackdone", True, 1704067200, "2024-01-01 00:00:00", ("ts",)),
    ("c25", 120000, "trackdone", False, None, DROP, ("ts",)),
    # Device times beyond year 9999 (either unit) or before year 1 are void.
    ("c26", 120000, "trackdone", True, 10**17, DROP, ()),
    ("c27", 120000, "trackdone", True, -(10**12), DROP, ()),
    # Empty names are names.
    ("c28", 120000, "trackdone", False, None, SAME, ("empty_artist",)),
]

REASONS = {
    "c02": "no_track_uri",
    "c03": "not_played",
    "c05": "not_played",
    "c07": "not_played",
    "c09": "not_played",
    "c14": "missing_field",
    "c17": "missing_field",
    "c21": "missing_field",
    "c22": "missing_field",
    "c23": "missing_field",
    "c25": "missing_field",
    "c26": "missing_field",
    "c27": "missing_field",
}


def build(spark):
    # Made-up records, one per case.
    rows = []
    for case, ms, reason_end, offline, device, _, nulled in CASES:
        fields = dict(
            ts=BASE,
            username=case,
            ms_played=ms,
            reason_end=reason_end,
            offline=offline,
            offline_timestamp=device,
            spotify_track_uri="spotify:track:" + case,
            master_metadata_album_artist_name="" if "empty_artist" in nulled else "Artist",
            master_metadata_album_album_name="Album",
            master_metadata_track_name="Track",
            platform="web",
        )
        for name in nulled:
            if name != "empty_artist":
                fields[name] = None
        rows.append(raw_row(**fields))
    return raw_frame(spark, rows)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_cleaning_cases(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.username: r for r in clean_plays(build(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    for case, ms, _, _, _, expected, _ in CASES:
        if expected is DROP:
            assert case not in got, case
            continue
        row = got[case]
        want = BASE if expected == SAME else ts(expected)
        assert row.ts == want, case
        assert row.date == want.date(), case
        assert row.raw_ts == BASE or case == "c24", case
        assert row.mins_played == ms / 60000
        assert row.played is True


def test_rejections_partition_the_raw_table(spark):
    raw = build(spark)
    rejected = {r.username: r.reason for r in rejected_records(raw).collect()}
    assert rejected == REASONS
    kept = clean_plays(raw).count()
    assert kept + len(rejected) == raw.count()
    summary = cleaning_summary(raw, ()).collect()[0]
    assert summary.raw_records == len(CASES)
    assert summary.kept_plays == kept
    assert summary.no_track_uri + summary.not_played + summary.missing_field + kept == len(CASES)
    repaired = {"c12", "c13", "c15", "c16", "c19", "c20", "c24"}
    assert summary.repaired_plays == len(repaired)


def test_offline_repair_audit(spark):
    audit = {r.username: r for r in offline_repair_audit(build(spark)).collect()}
    assert audit["c12"].unit == "seconds"
    assert audit["c13"].unit == "milliseconds"
    assert audit["c12"].lag_seconds == int((BASE - ts("2024-01-01")).total_seconds())
    assert audit["c13"].lag_seconds == int((BASE - ts("2024-01-01")).total_seconds()) - 1
    assert audit["c14"].repaired_ts is None and audit["c14"].unit is None
    assert audit["c24"].raw_ts is None and audit["c24"].lag_seconds is None
    # c02 has no track URI; c25 has both times null; online rows are unchanged.
    for case in ("c01", "c02", "c10", "c11", "c18", "c25"):
        assert case not in audit


def test_chronological_positions_share_ties_and_put_null_first(spark):
    # Made-up history of one listener across several hours.
    times = [None, "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 09:59:59",
             "2024-01-02 00:00:00", None, "2023-12-31 23:00:00"]
    rows = [raw_row(ts=None if t is None else ts(t), username="u", ms_played=i) for i, t in enumerate(times)]
    rows.append(raw_row(ts=ts("2024-01-01 10:00:00"), username=None, ms_played=99))
    expected = {0: 1, 5: 1, 6: 3, 3: 4, 1: 5, 2: 5, 4: 7, 99: 1}
    for width in (1, 3_600_000_000, 86_400_000_000 * 400):
        got = chronological_positions(raw_frame(spark, rows), bucket_micros=width).collect()
        assert {r.ms_played: r.position for r in got} == expected, width


def test_year_must_be_int(spark):
    from tunetrail.operators.metrics import listening_summary

    with pytest.raises(TypeError):
        listening_summary(clean_plays(build(spark)), (), year="2024")
    assert dt.date(2024, 1, 1)
