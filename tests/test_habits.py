"""Edge cases of sessions, charts and fan ranks, on rows made up for the tests."""

import datetime as dt

from rows import raw_frame, raw_row, ts
from tunetrail.operators import habits
from tunetrail.operators.cleaning import clean_plays


def plays(spark, *rows, keep=()):
    made = []
    for user, when, artist, *ms in rows:
        made.append(raw_row(username=user, ts=when and ts(when), offline=False, spotify_track_uri=artist, ms_played=(ms or [90_000])[0],
                            master_metadata_album_artist_name=artist, master_metadata_track_name="t", master_metadata_album_album_name="",
                            conn_country="SE"))
    return clean_plays(raw_frame(spark, made), keep=keep)


def test_a_gap_of_exactly_half_an_hour_stays_in_the_session(spark):
    times = ["2024-01-01 22:50:00", "2024-01-01 23:20:00", "2024-01-01 23:50:00", "2024-01-02 00:20:00", "2024-01-02 00:20:00",
             "2024-01-02 00:50:00.000001", "2024-01-02 03:00:00"]
    rows = [("u", t, "a") for t in times] + [(None, "2024-01-01 23:00:00", "a"), ("", "2024-01-01 23:00:00", "b")]
    got = sorted(habits.listening_sessions(plays(spark, *rows)).collect(), key=lambda r: (r.username is None, r.username, r.session_start))
    assert [(r.username, str(r.session_start), str(r.session_end), r.num_plays) for r in got] == [
        ("", "2024-01-01 23:00:00", "2024-01-01 23:00:00", 1),
        ("u", "2024-01-01 22:50:00", "2024-01-02 00:20:00", 5),
        ("u", "2024-01-02 00:50:00.000001", "2024-01-02 00:50:00.000001", 1),
        ("u", "2024-01-02 03:00:00", "2024-01-02 03:00:00", 1),
        (None, "2024-01-01 23:00:00", "2024-01-01 23:00:00", 1),
    ]


def test_a_session_longer_than_a_day_is_one(spark):
    start = dt.datetime(2024, 2, 28, 5, 1)
    rows = [("u", str(start + dt.timedelta(minutes=29 * k)), f"a{k % 3}") for k in range(200)]
    (got,) = habits.listening_sessions(plays(spark, *rows)).collect()
    assert (got.num_plays, got.unique_artists, got.session_start) == (200, 3, start)
    assert habits.listening_sessions(plays(spark, *rows), 28).count() == 200


def test_equal_fans_share_a_rank_across_bins(spark):
    ms = [200_000, 100_000, 100_000, 95_000, 90_001, 90_000, 90_000]
    got = habits.fan_ranks(plays(spark, *((f"u{k}", "2024-03-01", "a", n) for k, n in enumerate(ms))), 2024).collect()
    assert [r.fan_rank for r in sorted(got, key=lambda r: r.username)] == [1, 2, 2, 4, 5, 6, 6]
    assert {r.artist_listeners for r in got} == {7}


def test_chart_history_spans_gaps(spark):
    weeks = {"2024-01-01": "aab", "2024-01-14": "bba", "2024-01-24": "cb"}
    rows = [("u", day, song) for day, songs in weeks.items() for song in songs]
    got = habits.weekly_charts(plays(spark, *rows, keep=("conn_country",)), n=2).collect()
    found = {(str(r.week), r["rank"]): (r.master_metadata_album_artist_name, r.previous_rank, r.peak_rank, r.weeks_on_chart) for r in got}
    assert found == {
        ("2024-01-01", 1): ("a", None, 1, 1), ("2024-01-01", 2): ("b", None, 2, 1),
        ("2024-01-08", 1): ("b", 2, 1, 2), ("2024-01-08", 2): ("a", 1, 1, 2),
        ("2024-01-22", 1): ("b", None, 1, 3), ("2024-01-22", 2): ("c", None, 2, 1),
    }
