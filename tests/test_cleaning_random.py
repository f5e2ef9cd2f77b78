"""Cleaning rules against a plain Python reading of them, on random records
that mix edge values: thresholds, sentinels, both epoch units, range ends,
nulls and empty names."""

import datetime as dt
import random

import pytest

from rows import raw_frame, raw_row
from tunetrail.operators.cleaning import clean_plays, rejected_records

EPOCH = dt.datetime(1970, 1, 1)
MS_VALUES = [None, 0, 12000, 12001, 30000, 60000, 60001, 180000, 7_200_000]
REASONS = [None, "trackdone", "TrackDone", "fwdbtn", "endplay"]
DEVICE = [None, 0, 1, 2, -5, 1_704_067_200, 9_999_999_999, 10_000_000_000, 1_704_067_200_123,
          253_402_300_799_999, 253_402_300_800_000, -62_135_596_800, -62_135_596_801, 10**18]
NAMES = [None, "", "Name", "name ", "Näme"]


def repaired(ts, offline, device):
    if offline is False or device == 1:
        return ts
    if device is None:
        return None
    try:
        if device < 10_000_000_000:
            return EPOCH + dt.timedelta(seconds=device)
        return EPOCH + dt.timedelta(milliseconds=device)
    except OverflowError:
        return None


def kept(rec):
    uri, ms, reason, ts = rec["spotify_track_uri"], rec["ms_played"], rec["reason_end"], rec["ts"]
    if uri is None:
        return "no_track_uri", None
    if ms is None or not (ms > 60000 or (ms > 12000 and reason == "trackdone")):
        return "not_played", None
    new = repaired(ts, rec["offline"], rec["offline_timestamp"])
    names = (rec["master_metadata_track_name"], rec["master_metadata_album_artist_name"],
             rec["master_metadata_album_album_name"])
    if new is None or any(n is None for n in names):
        return "missing_field", None
    return None, new


@pytest.mark.parametrize("seed", [1, 2])
def test_random_records(spark, seed):
    rng = random.Random(seed)
    records = []
    for i in range(600):
        records.append(dict(
            ts=None if rng.random() < 0.05 else dt.datetime(2016, 1, 1) + dt.timedelta(seconds=rng.randrange(300_000_000)),
            username=f"r{i}",
            ms_played=rng.choice(MS_VALUES),
            reason_end=rng.choice(REASONS),
            offline=rng.choice([None, True, False]),
            offline_timestamp=rng.choice(DEVICE),
            spotify_track_uri=None if rng.random() < 0.1 else "spotify:track:x",
            master_metadata_track_name=rng.choice(NAMES),
            master_metadata_album_artist_name=rng.choice(NAMES),
            master_metadata_album_album_name=rng.choice(NAMES),
        ))
    frame = raw_frame(spark, [raw_row(**r) for r in records])
    got = {r.username: r.ts for r in clean_plays(frame).collect()}
    reasons = {r.username: r.reason for r in rejected_records(frame).collect()}
    for rec in records:
        reason, new = kept(rec)
        if reason is None:
            assert got.get(rec["username"]) == new, rec
            assert rec["username"] not in reasons
        else:
            assert rec["username"] not in got, rec
            assert reasons[rec["username"]] == reason, rec
