"""Benchmark passages against a search for every window in every text."""

import random
import re

import pytest

from tunetrail.llm import decontaminate
from tunetrail.llm.decontaminate import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(text, items, width):
    w, hit, found = words(text), set(), set()
    for key, item in items:
        v = words(item)
        n = min(width, len(v))
        for s in range(len(v) - n + 1 if n else 0):
            for a in range(len(w) - n + 1):
                if w[a : a + n] == v[s : s + n]:
                    hit |= set(range(a, a + n))
                    found |= {str(key)} - {"None"}
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("rows", [200_000, 0])
def test_equals_search_for_every_window(spark, monkeypatch, rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", rows)
    rnd = random.Random(8)
    vocabulary = ["a", "B", "b", "É", "é", "x1", "the"]
    make = lambda n: rnd.choice(["", " ", "."]) + rnd.choice([" ", ", ", "\n"]).join(rnd.choice(vocabulary) for _ in range(n)) + rnd.choice(["", "!"])
    items = [(k, make(rnd.choice([1, 3, 4, 5, 7, 12]))) for k in range(12)]
    items += [(2, items[2][1]), (3, make(6)), (None, make(5)), (50, None), (51, ""), (52, "never seen words here at all")]
    texts = [(k, make(rnd.randrange(0, 40))) for k in range(60)]
    texts += [(90 + k, make(3) + " " + item + " " + make(2)) for k, (_, item) in enumerate(items[:12])]
    texts += [(200, None), (200, None), (201, ""), (5, texts[5][1]), (6, texts[7][1]), (None, texts[8][1])]
    docs = spark.createDataFrame([(k, t, "own") for k, t in texts], "doc_id long, text string, h string")
    got = find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == brute(r.text, items, 4), r.text
        assert r.h == "own"


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert find_benchmark(none, items).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(find_benchmark(docs, items).first())[2:] == (2, 0, [])
