"""Toxic words with gaps, signs and inserted letters; held-out ranking; odd texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tunetrail.llm import toxicity
from tunetrail.llm.toxicity import score_toxicity, train


def test_finds_disguised_words(spark):
    # Texts and labels made up for the test.
    rnd = random.Random(4)
    plain = ["".join(rnd.choice("aeioutrnslk") for _ in range(rnd.randrange(2, 9))) for _ in range(400)]
    insults = ["grumblefink", "snotwizard", "dungbucket"]
    rows = []
    for k in range(600):
        text = [rnd.choice(plain) for _ in range(30)]
        if k % 6 == 0:
            text[rnd.randrange(30)] = rnd.choice(insults)
        rows.append((" ".join(text), int(k % 6 == 0)))
    model = train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    bad = ["you GRUMBLEFINK", "g r u m b l e f i n k", "s.n.o.t-wizard!", "dungxbucket", "dunbucket " + plain[0], "snotwiizard"]
    good = [" ".join(rnd.choice(plain) for _ in range(30)) for _ in range(40)] + [None, "", "12 ?", "x" * 100_000]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(bad + good + good[:2])], "doc_id long, text string, top string")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(got[k].toxicity >= 0.5 for k in range(len(bad))), [got[k].toxicity for k in range(len(bad))]
    assert all(got[k].toxicity < 0.5 for k in range(len(bad), len(got)))
    assert got[0].top == "own"


def test_held_out_labels(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("lang = 'en'")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs.where(held_out), train(docs.where(~held_out))).toPandas()
    right = (scored["toxicity"] >= 0.5) == (scored["toxic"] == 1)
    assert right.mean() > 0.95


def test_no_labels(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    model = train(none)
    assert score_toxicity(none, model).collect() == []
    assert score_toxicity(spark.createDataFrame([("a",)], "text string"), model).first().toxicity == 0.5


def test_long_texts_score_as_in_one_piece(monkeypatch):
    monkeypatch.setattr(toxicity, "_PIECE", 20)
    rnd = random.Random(5)
    weights = np.random.default_rng(5).normal(size=1 << 18) - 0.5
    texts = ["".join(rnd.choice("abcé.1\u3000  \n") for _ in range(rnd.randrange(300))) for _ in range(300)]
    texts = pa.array([*texts, None, "", "ab " * 9 + "1 " * 40, "x" * 90])
    assert len(toxicity._pieces("words " * 20)) > 3
    assert np.allclose(toxicity._scores_in_steps(texts, weights, 0.1), toxicity._text_scores(texts, weights, 0.1))
