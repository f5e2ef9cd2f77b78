"""Languages: held-out accuracy, spans of mixed texts, and best labels against all possible ones."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from tunetrail.llm.language import _viterbi, label_languages, train


def test_best_labels_equal_search_over_all():
    rnd = np.random.default_rng(1)
    sizes = [3, 0, 5, 1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    scores = rnd.normal(size=(9, 3)) * 3
    got = _viterbi(scores, starts, 2.0)
    for a, b in zip(starts, starts[1:]):
        value = lambda x: scores[np.arange(a, b), list(x)].sum() - 2.0 * sum(p != q for p, q in zip(x, x[1:]))
        if b > a:
            best = max(itertools.product(range(3), repeat=b - a), key=value)
            assert tuple(got[a:b]) == best


def test_held_out_accuracy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    got = docs.where(held_out).join(label_languages(docs, model), "doc_id").where("lang is not null and text rlike '[a-z]'")
    right, n = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / n > 0.97


def test_spans_and_odd_texts(spark):
    # Texts made up for the test.
    english, russian, french = "the house and the garden of the king", "дом и сад у короля", "la maison et le jardin du roi"
    model = train(spark.createDataFrame([(english, "en"), (russian, "ru"), (french, "fr"), (None, "de"), ("x", None)], "text string, lang string"))
    assert model.languages == ["en", "fr", "ru"]
    mixed = english + ". " + russian + "! " + french
    rows = [(1, mixed), (2, None), (3, ""), (4, "12 !?"), (5, "дом"), (5, "дом"), (None, french)]
    got = label_languages(spark.createDataFrame([(k, t, "zz") for k, t in rows], "doc_id long, text string, lang string"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "ru"), (5, "ru"), (None, "fr")]
    assert [(s.lang, mixed[s.start : s.end]) for s in got[0].spans] == [("en", english), ("ru", russian), ("fr", french)]
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert label_languages(none, train(none)).collect() == []
    assert label_languages(spark.createDataFrame([(1, "a")], "doc_id long, text string"), train(none)).first().lang_pred == "und"
