"""Recommended artists: taste groups, played artists left out, held-out recall."""

import random

from tunetrail.operators.recommend import most_played_lists, recommend_artists
from tunetrail.plans import habits, listener
from tunetrail.operators.recommend import play_counts

ARTIST = "master_metadata_album_artist_name"
SCHEMA = f"username string, {ARTIST} string, num_plays long"


def test_two_groups_get_artists_of_their_own(spark):
    made = random.Random(2)
    rows = [(f"u{g}-{u}", f"a{g}-{a}", made.randint(1, 20)) for g in range(2) for u in range(50) for a in made.sample(range(40), 20)]
    got = recommend_artists(spark.createDataFrame(rows, SCHEMA)).collect()
    played = {r[:2] for r in rows}
    assert len(got) == 1000 and len({(r.username, r[ARTIST]) for r in got} - played) == 1000
    assert sum(r.username[1] == r[ARTIST][1] for r in got) >= 900
    for user in {r.username for r in got}:
        own = sorted((r for r in got if r.username == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))


def test_fewer_rows_only_if_fewer_artists_are_new(spark):
    rows = [("all", f"a{k}", 1) for k in range(15)] + [("most", f"a{k}", 3) for k in range(12)] + [("", "", 1)]
    counts = spark.createDataFrame(rows, SCHEMA)
    for lists in (recommend_artists(counts), most_played_lists(counts)):
        found = {}
        for r in lists.collect():
            found.setdefault(r.username, set()).add(r[ARTIST])
        assert found["all"] == {""} and found["most"] == {"", "a12", "a13", "a14"} and len(found[""]) == 10
    assert recommend_artists(counts.limit(0)).collect() == []


def test_lists_of_the_tables(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    got = habits.listener_artist_recommendations(spark, tables, f"{scratch}/recommendations").collect()
    played = {(r.username, r[ARTIST]) for r in play_counts(listener.plays(spark, tables)).collect()}
    assert len({(r.username, r["rank"]) for r in got}) == len(got) and not {(r.username, r[ARTIST]) for r in got} & played
    assert {r.username for r in got} == {u for u, _ in played}
    quality = {r.method: r.recall for r in spark.read.parquet(f"{scratch}/recommendations/quality").collect()}
    print(quality)
    assert set(quality) == {"learned", "most_played"} and quality["learned"] > 0
