"""Analyses on eleven hand-built online plays with known answers."""

import pytest

from rows import raw_frame, raw_row, ts
from tunetrail.operators import metrics, rankings, series
from tunetrail.operators.cleaning import clean_plays

# Made-up plays: (ts, URI, artist, album, track, minutes)
PLAYS = [
    ("2023-12-31 23:59:59", "u1", "A", "X", "T1", 2),
    ("2024-01-01 00:00:00", "u1", "A", "X", "T1", 3),
    ("2024-01-01 10:00:00", "u1", "A", "X", "T1", 3),
    ("2024-01-07 10:00:00", "u1", "A", "X", "T1", 2),
    ("2024-01-07 11:00:00", "u2", "A", "Y", "T1", 4),
    ("2024-01-08 10:00:00", "u1", "A", "X", "T1", 2),
    ("2024-03-01 10:00:00", "u3", "B", "X", "T2", 2),
    ("2024-03-01 11:00:00", "u3", "B", "X", "T2 (Live)", 2),
    ("2024-03-02 10:00:00", "u3", "B", "X", "T2", 2),
    ("2024-10-31 23:59:59", "u3", "B", "X", "T2", 10),
    ("2024-11-01 00:00:00", "u4", "C", "Z", "T3", 5),
]


@pytest.fixture(scope="module")
def plays(spark):
    rows = [
        raw_row(
            ts=ts(t), username="me", spotify_track_uri=u, master_metadata_album_artist_name=a,
            master_metadata_album_album_name=al, master_metadata_track_name=tr,
            ms_played=m * 60000, reason_end="trackdone", offline=False,
        )
        for t, u, a, al, tr, m in PLAYS
    ]
    return clean_plays(raw_frame(spark, rows)).cache()


def test_metrics(plays):
    every = metrics.listening_summary(plays).collect()[0]
    assert (every.total_minutes, every.total_plays, every.active_days, every.days_covered) == (37, 11, 8, 307)
    assert (every.unique_songs, every.unique_artists, every.unique_albums) == (4, 3, 4)
    assert every.avg_minutes_per_day == 37 / 307 and every.avg_minutes_per_play == 37 / 11
    assert every.total_hours == 37 / 60 and every.total_listening_days == 37 / 60 / 24
    y24 = metrics.listening_summary(plays, year=2024).collect()[0]
    assert (y24.total_minutes, y24.total_plays, y24.active_days) == (30, 9, 6)
    assert (y24.unique_songs, y24.unique_artists, y24.unique_albums) == (3, 2, 3)
    wrapped = {r.year: r for r in metrics.wrapped_summary(plays).collect()}
    assert set(wrapped) == {2023, 2024}
    assert wrapped[2024].days_covered == 366 and wrapped[2024].total_minutes == 30
    assert wrapped[2024].avg_minutes_per_day == 30 / 366 and wrapped[2024].avg_plays_per_day == 9 / 366
    empty = wrapped[2023]
    assert (empty.total_minutes, empty.total_plays, empty.active_days, empty.days_covered) == (0, 0, 0, 365)
    assert empty.avg_minutes_per_play is None and empty.avg_minutes_per_day == 0
    years = metrics.available_years(plays).collect()
    assert sorted((r.year, r.first_year, r.last_year) for r in years) == [(2023, 2023, 2024), (2024, 2023, 2024)]


def test_empty_summary(plays):
    none = metrics.listening_summary(plays.limit(0)).collect()[0]
    assert (none.total_minutes, none.total_plays, none.unique_songs) == (0, 0, 0)
    assert none.days_covered is None and none.avg_minutes_per_play is None


def test_artist_rankings(plays):
    top = [(r["rank"], r.master_metadata_album_artist_name, r.total_mins_played, r.num_plays)
           for r in rankings.top_artists(plays, n=20).orderBy("rank").collect()]
    assert top == [(1, "A", 16, 6), (2, "B", 16, 4), (3, "C", 5, 1)]
    top24 = [(r.master_metadata_album_artist_name, r.total_mins_played, r.num_plays)
             for r in rankings.top_artists(plays, year=2024).orderBy("rank").collect()]
    assert top24 == [("B", 16, 4), ("A", 14, 5)]


def test_song_tables(plays):
    songs = {r.spotify_track_uri: (r.total_mins_played, r.total_num_plays, r.master_metadata_track_name)
             for r in rankings.song_totals(plays).collect()}
    assert songs == {"u1": (12, 5, "T1"), "u3": (16, 4, "T2"), "u2": (4, 1, "T1"), "u4": (5, 1, "T3")}
    names = {(r.master_metadata_album_artist_name, r.master_metadata_track_name): (r.total_mins_played, r.total_num_plays)
             for r in rankings.song_totals_by_name(plays).collect()}
    assert names == {("A", "T1"): (16, 6), ("B", "T2"): (16, 4), ("C", "T3"): (5, 1)}


def test_cumulative_curve(plays):
    curve = series.top_songs_cumulative(plays, n=1).orderBy("date", "spotify_track_uri").collect()
    assert [(r.cumsum_total_mins_played, r.cumsum_num_plays) for r in curve] == [
        (2, 1), (8, 3), (10, 4), (14, 5), (16, 6)]
    assert {r.song_name for r in curve} == {"A - T1"} and {r.song_rank for r in curve} == {1}


@pytest.mark.parametrize("n_days,expected", [
    (7, {("A", "T1"): (12, 4), ("B", "T2"): (10, 3)}),
    (8, {("A", "T1"): (14, 5), ("B", "T2"): (10, 3)}),
    (1, {}),
])
def test_bursts(plays, n_days, expected):
    got = {(r.master_metadata_album_artist_name, r.master_metadata_track_name):
           (r.max_cumsum_total_mins_played, r.max_cumsum_num_plays)
           for r in series.hyperfixation_songs(plays, n_days=n_days).collect()}
    assert got == expected


def test_sweep_matches_single_windows_and_never_falls(plays):
    sweep = series.hyperfixation_sweep(plays).collect()
    by_n = {}
    for r in sweep:
        by_n.setdefault(r.n_days, {})[(r.master_metadata_album_artist_name, r.master_metadata_track_name)] = (
            r.max_cumsum_total_mins_played, r.max_cumsum_num_plays)
    for n in (1, 7, 8, 31):
        single = {(r.master_metadata_album_artist_name, r.master_metadata_track_name):
                  (r.max_cumsum_total_mins_played, r.max_cumsum_num_plays)
                  for r in series.hyperfixation_songs(plays, n_days=n).collect()}
        assert by_n.get(n, {}) == single
    for n in range(1, 31):
        for song, (m, p) in by_n.get(n, {}).items():
            assert by_n[n + 1][song][0] >= m and by_n[n + 1][song][1] >= p


def test_invalid_parameters(plays):
    with pytest.raises(ValueError):
        rankings.top_songs(plays, n=0)
    with pytest.raises(ValueError):
        series.hyperfixation_songs(plays, n_days=0)
