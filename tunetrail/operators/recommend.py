"""Recommend artists that a listener has not played, learned from who plays what.

Implicit-feedback matrix factorisation gives every listener and artist a short
vector; the better two fit, the higher their product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.operators.rankings import top_n
from tunetrail.plans.workspace import written
from tunetrail.schema import ARTIST, USERNAME

_JOB = "recommendations"


def play_counts(plays: DataFrame) -> DataFrame:
    """Plays per named listener and artist."""
    return plays.where(F.col(USERNAME).isNotNull()).groupBy(USERNAME, ARTIST).agg(F.count("*").alias("num_plays"))


def _numbered(names: DataFrame, number: str) -> DataFrame:
    """Number distinct names from 0 without gaps: by place within a partition, plus the sizes of those before it."""
    placed = written(names.distinct().withColumn("_place", F.monotonically_increasing_id()), _JOB)
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()  # one row per partition
    starts, before = [], 0
    for row in sizes:
        starts.append((row["_part"], before))
        before += row["count"]
    starts = names.sparkSession.createDataFrame(starts, "_part long, _start long")
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        *names.columns, (F.col("_start") + place).cast("int").alias(number)
    )


def recommend_artists(counts: DataFrame, n: int = 10, rank: int = 16, iterations: int = 8, seed: int = 7) -> DataFrame:
    """The `n` best-fitting artists for each listener of `counts` (see `play_counts`) among those it has not played.

    Result: username, rank, artist, score; fewer rows only if there are fewer such artists.
    Ties go to the smaller name.

    The model returns its best artists with played ones among them, so a listener with p of these
    needs n + p.  Listeners are asked for in classes of similar p, which together return
    no more than twice the plays table and n rows for each listener.
    """
    counts = written(counts, _JOB)
    if counts.isEmpty():
        return counts.select(USERNAME, F.lit(0).alias("rank"), ARTIST, F.lit(0.0).alias("score"))
    users, items = _numbered(counts.select(USERNAME), "_user"), _numbered(counts.select(ARTIST), "_item")
    pairs = written(
        counts.join(users, USERNAME).join(items, ARTIST).select("_user", "_item", F.log1p("num_plays").cast("float").alias("_weight")), _JOB
    )
    model = ALS(
        userCol="_user", itemCol="_item", ratingCol="_weight", implicitPrefs=True, alpha=10.0, regParam=0.05,
        rank=rank, maxIter=iterations, seed=seed,
    ).fit(pairs)
    played = pairs.groupBy("_user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("_class"))
    classes = sorted(r["_class"] for r in played.select("_class").distinct().collect())  # at most the bits of a count
    best = reduce(DataFrame.unionByName, (
        model.recommendForUserSubset(played.where(F.col("_class") == k), n + 2**k) for k in classes
    ))
    fitting = best.select("_user", F.inline("recommendations")).join(pairs, ["_user", "_item"], "left_anti")
    named = fitting.join(items, "_item").join(users, "_user")
    return top_n(named, [USERNAME], [F.desc("rating"), F.col(ARTIST)], n).select(
        USERNAME, "rank", ARTIST, F.col("rating").cast("double").alias("score")
    )


def most_played_lists(counts: DataFrame, n: int = 10) -> DataFrame:
    """For each listener, the `n` artists with the most listeners among those it has not played."""
    listeners = counts.groupBy(USERNAME).agg(F.count("*").alias("_p"))
    # Distinct numbers of listeners are few, so places are counted by these first, then among equal ones.
    popular = counts.groupBy(ARTIST).agg(F.count("*").alias("_n"))
    ahead = popular.groupBy("_n").agg(F.count("*").alias("_equal"))
    before = F.coalesce(F.sum("_equal").over(Window.orderBy(F.desc("_n")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    among = F.row_number().over(Window.partitionBy("_n").orderBy(ARTIST))
    places = popular.join(ahead.select("_n", before.alias("_before")), "_n").select(ARTIST, (F.col("_before") + among).alias("_place"))
    asked = listeners.withColumn("_place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_p") + n))).join(places, "_place")
    new = asked.join(counts.select(USERNAME, ARTIST), [USERNAME, ARTIST], "left_anti")
    return top_n(new, [USERNAME], [F.col("_place")], n).select(USERNAME, "rank", ARTIST)


def recommendation_quality(counts: DataFrame, n: int = 10, hidden: int = 5) -> DataFrame:
    """Hide one in `hidden` of all (listener, artist) pairs and count how many the lists recover.

    One row for the model and one for the most-played artists: method, hidden_pairs,
    recovered_pairs and recall.  Only listeners and artists that keep some pair are asked about.
    """
    counts = written(counts.withColumn("_hidden", F.pmod(F.xxhash64(USERNAME, ARTIST), F.lit(hidden)) == 0), _JOB)
    known = counts.where("not _hidden").drop("_hidden")
    asked = counts.where("_hidden").join(known.select(USERNAME).distinct(), USERNAME).join(known.select(ARTIST).distinct(), ARTIST)
    asked = written(asked.select(USERNAME, ARTIST), _JOB)
    lists = {"learned": recommend_artists(known, n), "most_played": most_played_lists(known, n)}
    found = [asked.join(rows.select(USERNAME, ARTIST), [USERNAME, ARTIST]).agg(F.count("*").alias("recovered_pairs"))
             .select(F.lit(name).alias("method"), "recovered_pairs") for name, rows in lists.items()]
    total = asked.agg(F.count("*").alias("hidden_pairs"))
    return reduce(DataFrame.unionByName, found).crossJoin(total).select(
        "method", "hidden_pairs", "recovered_pairs", F.try_divide("recovered_pairs", "hidden_pairs").alias("recall")
    )
