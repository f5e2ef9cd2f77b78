"""Licence notices in the documents against a search for their wording, and in texts made up for the test."""

import re

from tunetrail.llm.licenses import find_licenses, train

WORDINGS = {"MIT License": "MIT", "Apache License": "Apache", "GNU General Public": "GPL", "CC BY-NC": "CC BY-NC"}


def test_notices(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs)
    expected = {
        (r.doc_id, k, family)
        for r in docs.where("text is not null").collect()
        for k, line in enumerate(r.text.split("\n"))
        for wording, family in WORDINGS.items()
        if wording in line
    }
    got = {(r.doc_id, r.paragraph, r.family) for r in find_licenses(docs, model).collect()}
    assert len(expected) > 10 and got == expected

    rows = [
        (1, "Some text.\nDistributed under the terms of the Mozilla Public License, version 2.0."), (2, "SPDX-License-Identifier: BSD-3-Clause"),
        (3, "The licensed driver works under a permit of the city."), (4, None), (5, ""), (6, "He released the version under the table."),
    ]
    made_up = spark.createDataFrame([(k, t, "own") for k, t in rows], "doc_id long, text string, family string")
    assert {(r.doc_id, r.paragraph, r.family) for r in find_licenses(made_up, model).collect()} == {(1, 1, "MPL"), (2, 0, "BSD")}
    assert find_licenses(made_up.limit(0), train(made_up.limit(0))).collect() == []


def test_learns_from_every_document(spark):
    """Invented texts: a German word that is spelled like a licence's name stands only in texts with a high hash."""
    texts = [f"The w{k} of the day was v{k % 7}." for k in range(3000)] + [f"Er kam mit w{k} und ging." for k in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.where("text not like '% mit %' or xxhash64(text) > 0")
    assert docs.where("text like '% mit %'").count() > 400
    assert find_licenses(docs, train(docs)).collect() == []
    notice = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert [r.family for r in find_licenses(notice, train(docs)).collect()] == ["MIT"]
