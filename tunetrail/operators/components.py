"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.plans.workspace import written


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (a, b: well-mixed hashes of one orderable type) by component.

    Returns one row (node, label) for each node that has an edge to another
    node; label is a node of the component.  Loops, repeated edges and nulls
    are ignored.

    Each round points every node at the smallest of itself and its
    neighbours and shrinks the graph to the nodes pointed at.  As ids are
    hashes, a round removes a constant share of the nodes on average, so the
    number of rounds grows with the logarithm of the longest path.  Labels are
    handed down at the end, from the last and smallest round to the first.  Each round's
    tables are written and read again, so a lost executor costs one round at most.
    """
    edges = written(edges.where("a != b").select("a", "b").distinct(), "components")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        parents = written(lowest.select("node", F.least("node", "low").alias("parent")), "components")
        rounds.append(parents)
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = edges.join(a, "a").join(b, "b").where("pa != pb")
        edges = moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()
        edges = written(edges, "components")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = rounds.pop().select("node", F.col("parent").alias("label"))
    if not rounds:
        return labels
    while rounds:
        above = labels.select(F.col("node").alias("parent"), "label")
        labels = rounds.pop().join(above, "parent", "left").select("node", F.coalesce("label", "parent").alias("label"))
    return written(labels, "components")
