"""Label the languages of mixed texts, word by word, and name each text's main one.

A word's script narrows its languages.  Its score for each of them is the
log-likelihood of its letter triples.  The most likely labels of a text's words
are those with the highest sum of scores less a penalty for each switch
(Viterbi), so a span of another language shows but a stray word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.llm.arrays import in_steps
from tunetrail.llm.letters import SCRIPTS, code_points, lower_letters, scripts

_SLOTS = 1 << 16


class Model(NamedTuple):
    """Log-likelihoods by language and hashed letter triple, and by script and language what rules a word out."""

    languages: list[str]
    triples: np.ndarray
    by_script: np.ndarray


def _triples(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the triple around each letter, where words start among these, and the letters' places."""
    low = lower_letters()[points]
    letter = low > 0
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    heads = ends[:-1][ends[:-1] < len(points)]
    first[heads] = letter[heads]
    at = np.flatnonzero(letter)
    starts = np.flatnonzero(first[at])
    mid = low[at].astype(np.uint32)
    before = np.concatenate([mid[:1], mid[:-1]])
    before[starts] = 0
    after = np.concatenate([mid[1:], mid[:1]])
    after[np.concatenate([starts[1:], [len(at)]]) - 1 if len(starts) else starts] = 0
    mixed = before * np.uint32(2654435761) + mid * np.uint32(2246822519) + after * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(_SLOTS), starts, at


def train(labelled: DataFrame, per_language: int = 2000) -> Model:
    """Fit a model to `labelled` (text, lang); rows where either is null count for nothing.

    At most `per_language` texts of each language are used, chosen by their
    hash; that many describe a language's letter triples well.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    picked = rows.withColumn("h", F.xxhash64("text")).select("h", "lang").distinct()
    # A first cut by hash leaves about twice the texts wanted, so ranking them is light.
    counts = picked.groupBy("lang").agg(F.count("*").alias("n"))
    limit = (F.lit(2.0) * per_language / F.col("n") - 0.5) * 2.0**64
    near = picked.join(counts, "lang").where((F.col("n") <= 2 * per_language) | (F.col("h").cast("double") < limit))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = near.withColumn("k", order).where(F.col("k") <= per_language).select("h", "lang")
    sample = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(chosen), ["h", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _SLOTS + len(SCRIPTS) + 1
        seen: dict[str, np.ndarray] = {}
        for step in in_steps(batches, "text"):
            langs = np.array(step.column("lang").to_pylist(), object)
            for lang in set(langs):
                points, ends = code_points(step.column("text").filter(pa.array(langs == lang)))
                slots, _, at = _triples(points, ends)
                total = seen.setdefault(lang, np.zeros(width, np.int64))
                total[:_SLOTS] += np.bincount(slots, minlength=_SLOTS)
                total[_SLOTS:] += np.bincount(scripts()[points[at]], minlength=width - _SLOTS)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "slot", "n"]
            )

    found = sample.select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    found = found.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), _SLOTS + len(SCRIPTS) + 1))
    counts[[languages.index(x) for x in found["lang"]], found["slot"].to_numpy(np.int64)] = found["n"]
    triples, letters = counts[:, :_SLOTS] + 0.05, counts[:, _SLOTS:]
    triples = np.log(triples / triples.sum(axis=1, keepdims=True))
    written = letters > 0.01 * letters.sum(axis=1, keepdims=True)
    out = np.where(written | ~written.any(axis=0), 0.0, -1e3)
    return Model(languages, (triples - triples.mean(axis=0)).astype(np.float32) if languages else triples, out.T)


def label_languages(docs: DataFrame, model: Model, switch: float = 8.0) -> DataFrame:
    """Return (doc_id, lang_pred, score, spans), one row for each row of `docs` (doc_id, text).

    spans lists the text's stretches of one language in order: lang, first character
    and end (counted from 0).  lang_pred is the language with the most letters, of
    equal ones the first by name; score is its share of all letters.  A text that
    is null or has no letter, or any text if the model knows no language, gets `und`,
    score 0 and no spans.  Other columns are ignored.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in in_steps(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), *_label(step.column("text"), model, switch)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        label,
        "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>",
    )


def _label(column: pa.Array, model: Model, switch: float) -> tuple[pa.Array, ...]:
    points, ends = code_points(column)
    slots, starts, at = _triples(points, ends)
    names = pa.array([*model.languages, "und"])
    shares = np.zeros((len(column), len(model.languages)))
    cuts = np.empty(0, np.int64)
    if len(starts) and model.languages:
        scores = np.stack([np.add.reduceat(row[slots], starts) for row in model.triples], axis=1)
        scores += model.by_script[scripts()[points[at[starts]]]]
        first = at[starts]
        doc = np.searchsorted(ends, first, "right") - 1
        labels = _viterbi(scores, np.searchsorted(first, ends), switch)
        sizes = np.diff(np.concatenate([starts, [len(at)]]))
        np.add.at(shares, (doc, labels), sizes)
        cuts = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])]))
        last = np.concatenate([cuts[1:], [len(starts)]]) - 1
        stop = at[np.concatenate([starts[1:], [len(at)]]) - 1][last] + 1
        spans = [names.take(pa.array(labels[cuts])), pa.array(first[cuts] - ends[doc[cuts]]), pa.array(stop - ends[doc[cuts]])]
        bounds = np.searchsorted(doc[cuts], np.arange(len(column) + 1))
    else:
        spans, bounds = [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())], np.zeros(len(column) + 1, np.int64)
    total = shares.sum(axis=1)
    best = shares.argmax(axis=1) if model.languages else np.zeros(len(column), np.int64)
    top = shares.max(axis=1) if model.languages else total
    return (
        names.take(pa.array(np.where(total > 0, best, len(model.languages)))),
        pa.array(top / np.maximum(total, 1)),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(spans, ["lang", "start", "end"])),
    )


def _viterbi(scores: np.ndarray, starts: np.ndarray, switch: float) -> np.ndarray:
    """Labels of each text's words with the highest sum; all texts take a step at once, the longest first."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts with a word at each step
    came = np.zeros(scores.shape, np.int8)  # the label before, for each word and label
    total = np.zeros((len(sizes), scores.shape[1]))
    labels = np.zeros(len(scores), np.int64)
    own = np.arange(scores.shape[1], dtype=np.int8)
    for step, n in enumerate(running):
        here, sums = starts[:n] + step, total[:n]
        if step:
            best = sums.argmax(axis=1)
            moved = sums[np.arange(n), best][:, None] - switch
            stays = sums >= moved
            came[here] = np.where(stays, own, best[:, None])
            sums = np.where(stays, sums, moved)
        total[:n] = sums + scores[here]
    labels[starts[sizes > 0] + sizes[sizes > 0] - 1] = total[sizes > 0].argmax(axis=1)
    for step in range(len(running) - 1, 0, -1):
        here = starts[: running[step]] + step
        labels[here - 1] = came[here, labels[here]]
    return labels
