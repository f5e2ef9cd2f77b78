"""Exact search for the rows with the largest inner products.

Rows are stored in blocks of a vec_id range, each with the largest and
smallest value of every component.  For a query these give an upper bound of
every score in a block.  Blocks are scored from the highest bound on, until the
bound falls below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, blocks that a task searches for one set of queries, queries of a set.
BLOCK, GROUP, QUERIES = 1024, 64, 1024
_LONG = (1 << 63) - 1


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the k highest scores of each query: (query_id, rank, vec_id, score), ranks from 1.

    `vectors` and `queries` have (vec_id: long, vector: array of whole numbers as
    double).  The score is the inner product, a shorter vector counting as
    filled up with zeros; scores beyond a long are held at its limits.  Equal
    scores go by vec_id.  A query is not matched with rows of its own vec_id.
    Rows whose vec_id or vector is null, or holds nulls, NaN or infinity, take
    no part.  A repeated row is a match of its own; of queries that share a vec_id,
    the one with the smallest vector is answered.
    """
    sound = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)
    )
    rows = vectors.where(sound).select("vec_id", "vector")
    asked = queries.where(sound).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, n_asked = rows.count(), asked.count()
    groups, sets = max(1, -(-n // (BLOCK * GROUP))), max(1, -(-n_asked // QUERIES))
    spread = rows.sparkSession.sparkContext.defaultParallelism
    groups = max(groups, min(spread, -(-n // BLOCK)))
    # Ranges of vec_id, so that a group's blocks are document ranges.
    ranged = rows.repartitionByRange(groups, "vec_id", F.hash("vector"))
    stored = ranged.withColumn("group", F.spark_partition_id()).select(
        F.col("group"), F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"), "vec_id", "vector"
    )
    dealt = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        F.pmod(F.hash("vec_id"), F.lit(sets)).alias("set"), "vec_id", "vector",
    )
    found = stored.groupBy("group", "set").cogroup(dealt.groupBy("group", "set")).applyInArrow(
        lambda held, wanted: _search(held, wanted, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, values in zip(out, column, strict=True):
        values = values.values.to_numpy(zero_copy_only=False)
        row[: len(values)] = values
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows of whole numbers: as floats while these are exact, else as Python's integers."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -_LONG - 1, _LONG).astype(np.int64)


def _search(held: pa.Table, wanted: pa.Table, k: int) -> pa.Table:
    held = held.sort_by("vec_id")
    width = max([len(x) for c in (held["vector"], wanted["vector"]) for x in c], default=0)
    ids, rows = held["vec_id"].to_numpy(), _matrix(held["vector"], width)
    out: list[tuple[np.ndarray, ...]] = []
    blocks = [slice(i, i + BLOCK) for i in range(0, len(ids), BLOCK)]
    high = np.array([rows[b].max(axis=0) for b in blocks]).reshape(-1, width)
    low = np.array([rows[b].min(axis=0) for b in blocks]).reshape(-1, width)
    for query, vector in zip(wanted["vec_id"].to_numpy(), _matrix(wanted["vector"], width), strict=True):
        # Rounding of large sums may not hide a match, so bounds get a little more.
        terms = np.maximum(high * vector, low * vector)
        bounds = terms.sum(axis=1) + np.abs(terms).sum(axis=1) * 1e-12 + 1
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in np.argsort(-bounds, kind="stable"):
            if len(best) == k and bounds[b] < best[-1]:
                break
            other = ids[blocks[b]] != query
            scores = _scores(rows[blocks[b]], vector[None, :])[:, 0][other]
            best_ids = np.concatenate([best_ids, ids[blocks[b]][other]])
            best = np.concatenate([best, scores])
            order = np.lexsort((best_ids, ~best))[:k]
            best_ids, best = best_ids[order], best[order]
        out.append((np.full(len(best), query), best_ids, best))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns), strict=True)))
