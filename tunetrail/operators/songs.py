"""One song for all its track URIs and names.

A re-release gets a URI of its own, and a renamed track keeps its URI under a new
name.  URIs and names are the nodes of a graph in which every (URI, name) pair
of the plays is an edge; a song is a connected component of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.operators.components import components
from tunetrail.plans.workspace import written
from tunetrail.schema import ARTIST, TRACK, URI


def _node(kind: str, *parts: Column) -> Column:
    """A 128-bit hash; each part is led by its length, so no two lists of parts read alike."""
    sized = [F.concat(F.octet_length(part).cast("string"), F.lit(":"), part) for part in parts]
    return F.unhex(F.md5(F.concat(F.lit(kind), *sized)))


def canonical_songs(plays: DataFrame) -> DataFrame:
    """Map every track URI of cleaned plays to its song.

    Two URIs are one song if plays of both carry the same (artist, track) name,
    compared exactly, or if a chain of such pairs links them, however long.
    `song_id` is the song's smallest URI; the names are the pair with the most
    plays within the song, ties to the smaller artist, then track, in binary
    order; `song_uris` and `song_plays` count the song's URIs and plays.

    The plays are counted by URI and name once, and all else works on that
    table, so neither a popular song nor a name shared by many URIs brings its plays together.
    """
    names = [ARTIST, TRACK]
    pairs = written(
        plays.groupBy(URI, *names).agg(F.count("*").alias("_plays"))
        .withColumns({"_uri": _node("uri", F.col(URI)), "_name": _node("name", *map(F.col, names))}),
        "canonical_songs",
    )
    labels = components(pairs.select(F.col("_uri").alias("a"), F.col("_name").alias("b")))
    labels = labels.select(F.col("node").alias("_uri"), F.col("label").alias("_song"))
    placed = written(pairs.join(labels, "_uri").select("_song", URI, *names, "_plays"), "canonical_songs")
    uris = placed.groupBy("_song", URI).agg(F.sum("_plays").alias("_plays"))
    songs = uris.groupBy("_song").agg(
        F.min(URI).alias("song_id"), F.count("*").alias("song_uris"), F.sum("_plays").alias("song_plays")
    )
    best = (
        placed.groupBy("_song", *names).agg(F.sum("_plays").alias("_plays"))
        .groupBy("_song").agg(F.min(F.struct((-F.col("_plays")).alias("_order"), *names)).alias("_best"))
    )
    return uris.join(songs, "_song").join(best, "_song").select(
        URI, "song_id", *(F.col(f"_best.{name}") for name in names), "song_uris", "song_plays"
    )
