"""Songs behind re-releases and renamed tracks, against a plain union of sets."""

from collections import Counter, defaultdict

import pytest

from compare import first_difference, spark_rows
from rows import raw_frame, raw_row, ts
from tunetrail.operators.songs import canonical_songs
from tunetrail.operators.cleaning import clean_plays
from tunetrail.plans import habits, listener, platform


def expected_songs(plays: Counter) -> list:
    """`plays` counts (uri, artist, track)."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for uri, *name in plays:
        parent[top(("uri", uri))] = top(("name", *name))
    songs = defaultdict(list)
    for (uri, *name), n in plays.items():
        songs[top(("uri", uri))].append((uri, tuple(name), n))
    out = []
    for rows in songs.values():
        names = Counter()
        for _, name, n in rows:
            names[name] += n
        best = min(names, key=lambda name: (-names[name], name[0].encode(), name[1].encode()))
        uris = {uri for uri, *_ in rows}
        out += [(uri, min(uris), *best, len(uris), sum(names.values())) for uri in uris]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_songs_of_the_tables(spark, data_dir, tables):
    tables_dir = f"{data_dir}/{tables}"
    plays = listener.plays(spark, tables_dir).select(
        "spotify_track_uri", "master_metadata_album_artist_name", "master_metadata_track_name"
    )
    found = habits.canonical_songs(spark, tables_dir)
    got = spark_rows(found)
    assert not first_difference(got, expected_songs(Counter(map(tuple, plays.collect()))))
    per_song = found.select("song_id", "song_plays").distinct().groupBy().sum("song_plays").first()[0]
    assert per_song == platform.global_summary(spark, tables_dir).first().total_plays


def music(uri, artist, track, n=1):
    row = raw_row(spotify_track_uri=uri, master_metadata_album_artist_name=artist, master_metadata_track_name=track,
                  master_metadata_album_album_name="", ms_played=90_000, ts=ts("2024-05-01"), offline=False)
    return [row] * n


def test_chains_ties_and_names_that_read_alike(spark):
    rows = []
    for k in range(40):  # u0 - n0 - u1 - n1 - ... is one song
        rows += music(f"u{k:02}", "a", f"n{k}") + music(f"u{k + 1:02}", "a", f"n{k}")
    rows += music("x1", "ab", "c") + music("x2", "a", "bc")  # equal only when run together
    rows += music("y1", "", "") + music("y2", "", "") + music("y3", "B", "t", 2) + music("y3", "", "", 1)
    found = {r.spotify_track_uri: tuple(r)[1:] for r in canonical_songs(clean_plays(raw_frame(spark, rows))).collect()}
    assert {found[f"u{k:02}"] for k in range(41)} == {("u00", "a", "n0", 41, 80)}
    assert found["x1"] == ("x1", "ab", "c", 1, 1) and found["x2"] == ("x2", "a", "bc", 1, 1)
    assert found["y2"] == ("y1", "", "", 3, 5)


def test_no_plays_no_songs(spark):
    assert canonical_songs(clean_plays(raw_frame(spark, []))).collect() == []
