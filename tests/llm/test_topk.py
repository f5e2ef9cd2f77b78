"""Top matches against every score computed with Python's integers."""

import random

import pytest

from tunetrail.llm import topk


def brute(vectors, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        out += [(q, r + 1, i, max(-(2**63), min(2**63 - 1, -s))) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [1024, 8])
def test_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    rnd = random.Random(1)
    rows = [(i, [float(rnd.randrange(-5, 6)) for _ in range(6)]) for i in range(300)]
    rows += [(7, [1.0] * 6), (401, [2.0]), (402, []), (403, [1e15] * 6), (404, [1e15] * 6)]
    bad = [(500, None), (501, [None, 1.0]), (502, [float("nan")]), (503, [float("inf")]), (None, [1.0] * 6)]
    schema = "vec_id long, vector array<double>"
    queries = [r for r in rows if r[0] % 50 == 0] + [rows[-1]]
    got = topk.top_matches(spark.createDataFrame(rows + bad, schema), spark.createDataFrame(queries + bad[:1] + queries[:1], schema), 10)
    assert sorted(map(tuple, got.collect())) == brute(rows, queries, 10)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert topk.top_matches(none, none).collect() == []
