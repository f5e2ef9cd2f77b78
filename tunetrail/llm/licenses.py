"""Find licence notices in documents and name their licence family.

A logistic regression over the words and word pairs of known notices, with an L1 penalty that keeps
few weights, classifies every paragraph; a class of its own stands for all other text.
It learns that class from the whole corpus, in which paragraphs with the same of these words count as one row with a weight.
What it names is kept if the probability clears a bar set on held-out
paragraphs of the corpus, and if the paragraph holds the words of a known notice of that
family.  Everything runs in Spark's DataFrame functions and its machine learning library.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.plans.workspace import written

OTHER = "none"
#: Names of each family as notices write them.
NAMES = {
    "Apache": ["the Apache License, Version 2.0", "Apache-2.0", "the Apache License"],
    "BSD": ["the BSD License", "the 3-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"],
    "CC BY": ["CC BY 4.0", "CC BY-SA 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License, version 2", "GPL-3.0-or-later", "the GNU GPL"],
    "LGPL": ["the GNU Lesser General Public License, version 2.1", "LGPL-2.1-only", "the GNU LGPL"],
    "MIT": ["the MIT License", "MIT", "the MIT license"],
    "MPL": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
    "Public domain": ["the Unlicense", "CC0 1.0 Universal", "the Creative Commons Zero license"],
}
#: Notices that name a licence.
NOTICES = [
    "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This software is distributed under {}.",
    "Available under the terms of {}.", "SPDX-License-Identifier: {}",
]
#: Openings of licence texts that do not give their name.
OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "Public domain": "This is free and unencumbered software released into the public domain",
}
#: Sentences with the notices' common words that license nothing.
OTHERS = [
    "The driver was under arrest without a license.", "The work was released last year.", "This software is available.",
    "The terms of the public debate.", "A general version of the work.", "Copies are free of charge for any person.",
]
#: What all other text weighs in training, where each known notice weighs 1.
OTHER_WEIGHT = 2000.0


class Model(NamedTuple):
    terms: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    bar: float


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def _with_terms(rows: DataFrame, text: str) -> DataFrame:
    """Add `words` and `terms`, the words and word pairs of a text."""
    rows = rows.withColumn("words", _words(F.col(text)))
    pairs = F.zip_with("words", F.slice("words", 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("terms", F.concat("words", pairs))


def _literal_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, text in rows))
    return spark.range(1).select(F.inline(pairs))


def notices() -> list[tuple[str, str]]:
    """Every known notice, with its family."""
    named = [(family, form.format(name)) for family, names in NAMES.items() for name in names for form in NOTICES]
    return named + list(OPENINGS.items())


def _likeness(words: Column, family: Column) -> Column:
    """The largest share of the words of one of the family's names or openings that a paragraph holds."""
    known = {family: [*NAMES[family], *([OPENINGS[family]] if family in OPENINGS else [])] for family in NAMES}
    lists = [F.array(*(F.array_distinct(_words(F.lit(t))) for t in texts)) for texts in known.values()]
    table = F.create_map(*(x for pair in zip(map(F.lit, known), lists, strict=True) for x in pair))
    share = lambda t: F.size(F.array_intersect(t, words)) / F.size(t)
    return F.array_max(F.transform(F.element_at(table, family), share))


def train(docs: DataFrame) -> Model:
    """Fit a model to the known notices and to all paragraphs of `docs` (text) without a notice's words.

    Half of these paragraphs, by their hash, train the class of other text; on the other half the bar is
    set, which at most one in a thousand of them passes.
    """
    families = [OTHER, *NAMES]
    known = _with_terms(_literal_rows(docs.sparkSession, [*notices(), *((OTHER, t) for t in OTHERS)]), "text")
    vocabulary = [r.term for r in known.select(F.explode("terms").alias("term")).distinct().orderBy("term").collect()]
    terms = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features").setBinary(True)

    lines = docs.select(F.explode(F.split("text", "\n")).alias("text"))
    free = lines.where(~F.lower("text").rlike("licen[sc]e|public domain|permission is|redistribution"))
    free = free.withColumn("half", F.pmod(F.xxhash64(F.lit(2), "text"), F.lit(2)))
    other = written(terms.transform(_with_terms(free, "text")).groupBy("half", "features").agg(F.count("*").alias("n")), "licenses")
    total = other.where("half = 0").agg(F.sum("n")).first()[0] or 1
    label = (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label")
    rows = terms.transform(known).select(label, "features", F.lit(1.0).alias("weight")).unionByName(
        other.where("half = 0").select(F.lit(0.0).alias("label"), "features", (F.col("n") * (OTHER_WEIGHT / total)).alias("weight"))
    )
    regression = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60, weightCol="weight").fit(rows)
    # The bar is one half at least, so lower probabilities need not be told apart.
    p = F.greatest(1 - vector_to_array("probability")[0], F.lit(0.5))
    bar = regression.transform(other.where("half = 1")).agg(F.percentile(p, 0.999, F.col("n"))).first()[0]
    return Model(terms, regression, families, bar or 0.5)


def find_licenses(docs: DataFrame, model: Model, likeness: float = 0.8) -> DataFrame:
    """Return the licence notices of `docs` (doc_id, text), one row for each paragraph that holds one.

    Columns: doc_id, paragraph (number of the line, from 0), family, probability,
    likeness (share of a known notice's words that the paragraph holds, at
    least that given), notice (the paragraph).  Null and empty texts hold none.  Repeated rows give
    repeated notices; other columns are ignored.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice"))
    scored = model.regression.transform(model.terms.transform(_with_terms(lines, "notice")))
    family = F.get(F.array(*map(F.lit, model.families)), F.col("prediction").cast("int"))
    named = scored.where("prediction > 0").select(
        "doc_id", "paragraph", family.alias("family"), F.array_max(vector_to_array("probability")).alias("probability"), "words", "notice"
    )
    held = _likeness(F.col("words"), F.col("family"))
    return (
        named.where(F.col("probability") >= model.bar)
        .select("doc_id", "paragraph", "family", "probability", held.alias("likeness"), "notice")
        .where(F.col("likeness") >= likeness)
    )
