"""Remove passages that an earlier document holds, exactly or nearly, wherever they stand in a text.

Sentences are the paragraphs compared, so a passage is found in the middle of a
longer line too.  MinHash bands bring similar sentences together, exact Jaccard
similarity confirms them, each with all others of its bands, and connected ones form a group.  All but a group's
first sentence are repeats, and runs of repeats that are long enough are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetrail.llm.arrays import hash_words, in_steps, mixed, text_bytes, word_places
from tunetrail.llm.jaccard_join import similar_links
from tunetrail.operators.components import components
from tunetrail.plans.workspace import written

WIDTH = 5  #: words of a shingle
SHORTEST = 8  #: words from which on a sentence is compared alone; shorter ones with as many words beside them
#: Bands of two minimums each: of pairs at similarity 0.8, 98 % share a band, at 0.9 over 99.8 %.
BANDS = 4
#: Rows up to which a table of sentence ids is sent to every task (under 50 MB).
BROADCAST_ROWS = 1_000_000


class _Sentences(NamedTuple):
    start: np.ndarray  # first byte
    stop: np.ndarray
    words: np.ndarray  # number of words
    text: np.ndarray  # number of the text
    long: np.ndarray  # numbers of those compared
    shingles: np.ndarray  # of these, end to end
    bounds: np.ndarray  # where each one's shingles start
    short: np.ndarray  # numbers of shorter ones, once for the words before and once for those after
    beside: np.ndarray  # a hash of each with these words


def _sentences(column: pa.Array) -> _Sentences:
    data, offsets = text_bytes(column)
    starts, stops = word_places(data, offsets)
    none = np.empty(0, np.int64)
    if not len(starts):
        return _Sentences(*[none] * 5, np.empty(0, np.uint64), none, none, none)
    text = np.searchsorted(offsets, starts, "right") - 1
    lines = np.cumsum(data == 10)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = np.isin(data[stops[:-1] - 1], np.frombuffer(b".!?", np.uint8)) | (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]])
    size = last - first
    words, runs = hash_words(data, starts), np.zeros(len(starts), np.uint64)
    for k in range(min(WIDTH, len(runs))):
        runs[: len(runs) - k] = runs[: len(runs) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
    whole = np.repeat(last, size) - np.arange(len(starts)) >= WIDTH
    whole &= np.repeat(size >= SHORTEST, size)
    long = np.flatnonzero(size >= SHORTEST)
    counts = size[long] - WIDTH + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(mixed(runs) + np.uint64(1)))])
    short, beside = [], []
    for side, (begin, end) in enumerate([(first - SHORTEST, last), (first, last + SHORTEST)]):
        own = np.flatnonzero((size < SHORTEST) & (begin >= 0) & (end <= len(starts)))
        own = own[text[begin[own]] == text[end[own] - 1]]
        short.append(own)
        beside.append(mixed(sums[end[own] - WIDTH + 1] - sums[begin[own]] + np.uint64(side)).view(np.int64))
    return _Sentences(
        starts[first], stops[last - 1], size, text[first], long, mixed(runs[whole]), np.cumsum(counts) - counts,
        np.concatenate(short), np.concatenate(beside),
    )


def _ids(found: _Sentences) -> np.ndarray:
    if not len(found.long):
        return np.empty(0, np.int64)
    return mixed(np.add.reduceat(mixed(found.shingles + np.uint64(1)), found.bounds)).view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        found = _sentences(step.column("text"))
        ids, at, n = np.unique(_ids(found), return_index=True, return_counts=True)
        for band in range(BANDS if len(ids) else 0):
            low = [np.minimum.reduceat(mixed(found.shingles ^ mixed(np.array([k], np.uint64))), found.bounds)[at] for k in (2 * band + 1, 2 * band + 2)]
            key = mixed(low[0] * np.uint64(3) + low[1] + np.uint64(band))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids), pa.array(n)], ["band", "id", "n"])
        ids, n = np.unique(found.beside, return_counts=True)  # only equal ones meet
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array(n)], ["band", "id", "n"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        found = _sentences(step.column("text"))
        ids, at = np.unique(_ids(found), return_index=True)
        ends = np.concatenate([found.bounds[1:], [len(found.shingles)]])
        lists = [found.shingles[found.bounds[k] : ends[k]].view(np.int64) for k in at]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lists, pa.list_(pa.int64()))], ["id", "shingles"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(x.values.to_numpy().view(np.uint64)).tobytes() for x in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("set_id"), pa.array(sets, pa.binary())], ["label", "set_id", "shingles"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        found = _sentences(step.column("text"))
        sentence = np.concatenate([found.long, found.short])
        text = found.text[sentence]
        number = sentence - np.searchsorted(found.text, text)
        yield pa.RecordBatch.from_arrays(
            [step.column("doc_id").take(pa.array(text)), step.column("key").take(pa.array(text)), pa.array(number), pa.array(np.concatenate([_ids(found), found.beside]))],
            ["doc_id", "key", "number", "id"],
        )


def _bounded(ids: DataFrame) -> DataFrame:
    """A written table, sent to every task only if it is small."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, percent: int = 80) -> DataFrame:
    """Return `docs` with repeated passages cut out of `text`, plus n_removed (words) and first_in.

    A passage is a run of sentences that each have a similar one (Jaccard similarity of five-word
    shingles of `percent` or more, or linked through such) earlier: in a document
    of smaller doc_id, of equal ones by the text's hash, or earlier in the text.  Sentences of fewer
    than `SHORTEST` words have one if an equal sentence is earlier with the same `SHORTEST` words
    before or after it; others of them, up to that many words in a row, count if they stand
    between two repeats.  Runs of at least `min_words` words go.  first_in lists the doc_ids that keep the first copies.
    Null and empty texts stay.  Rows that repeat doc_id and text are one document and
    get one result.  Other columns pass through.
    """
    kept = [c for c in docs.columns if c not in ("n_removed", "first_in")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).where("text is not null")
    band = Window.partitionBy("band")
    pairs = (
        texts.select("text").mapInArrow(_bands, "band long, id long, n long")
        .select("id", F.min("id").over(band).alias("low"), F.sum("n").over(band).alias("n"))
        .where("n > 1").select("id", "low").distinct().checkpoint()
    )
    near = pairs.where("id != low")
    wanted = _bounded(near.select("id").union(near.select("low")).distinct())
    shingles = (
        texts.select("text").mapInArrow(_shingles, "id long, shingles array<long>")
        .join(wanted, "id", "left_semi").groupBy("id").agg(F.first("shingles").alias("shingles")).checkpoint()
    )
    both = near.join(shingles, "id").join(shingles.toDF("low", "others"), "low")
    shared = F.size(F.array_intersect("shingles", "others"))
    union = F.size(F.array_union("shingles", "others"))
    compared = written(both.select("id", "low", F.size(F.array_distinct("shingles")).alias("n"), (100 * shared >= percent * union).alias("near")), "corpus")
    links = compared.where("near").select(F.col("id").alias("a"), F.col("low").alias("b"))
    # Sentences that are not similar to the first of their bands may still be similar to the others.
    unsure = compared.groupBy("low").agg(F.count("*").alias("size"), F.every("near").alias("all")).where("size > 1 and not all")
    rest = compared.join(unsure, "low", "left_semi").select(F.col("low").alias("label"), F.col("id").alias("set_id"), F.col("n").alias("n_shingles"))
    packed = lambda rows: (
        rows.select("label", "set_id").join(shingles.withColumnRenamed("id", "set_id"), "set_id")
        .select("label", "set_id", "shingles").mapInArrow(_packed, "label long, set_id long, shingles binary")
    )
    groups = components(similar_links(written(rest, "corpus"), packed, percent, known=links)).withColumnRenamed("node", "id")
    repeated = pairs.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    places = (
        texts.mapInArrow(_places, "doc_id long, key long, number long, id long")
        .join(_bounded(repeated), "id").select("label", F.struct("doc_id", "key", "number").alias("place")).checkpoint()
    )
    first = places.groupBy("label").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(first, "label").where("place != first").groupBy(
        F.col("place.doc_id").alias("_doc"), F.col("place.key").alias("_key")
    ).agg(F.collect_set(F.struct("place.number", F.col("first.doc_id").alias("doc"))).alias("_repeats"))
    joined = docs.alias("d").join(
        later.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l._doc")) & (F.xxhash64("d.text") == F.col("l._key")), "left"
    )
    row = F.struct(*(F.col(f"d.`{c}`") for c in kept if c != "text"))
    rows = joined.select(row.alias("row"), F.col("d.text").alias("text"), F.col("l._repeats").alias("repeats"))
    out = T.StructType([rows.schema["row"], *T.StructType.fromDDL("text string, n_removed long, first_in array<long>")])
    cut = rows.mapInArrow(lambda batches: _cut(batches, min_words), out)
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept), "n_removed", "first_in")


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        texts, removed, sources = step.column("text").to_pylist(), [0] * len(step), [[] for _ in range(len(step))]
        for k, repeats in enumerate(step.column("repeats").to_pylist()):
            if repeats:
                texts[k], removed[k], sources[k] = _without(texts[k], _sources(repeats), min_words)
        yield pa.RecordBatch.from_arrays(
            [step.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(sources, pa.list_(pa.int64()))],
            ["row", "text", "n_removed", "first_in"],
        )


def _sources(repeats: list[dict]) -> dict[int, int | None]:
    """The smallest doc_id, null first, that holds each repeated sentence."""
    ordered = sorted(repeats, key=lambda r: (r["doc"] is not None, r["doc"] or 0), reverse=True)
    return {r["number"]: r["doc"] for r in ordered}


def _without(text: str, repeats: dict[int, int], min_words: int) -> tuple[str, int, list[int]]:
    found, data = _sentences(pa.array([text])), text.encode()
    runs: list[list[int]] = []
    for number in sorted(repeats):
        if runs and found.words[runs[-1][-1] + 1 : number].sum() < SHORTEST:
            runs[-1].append(number)
        else:
            runs.append([number])
    out, at, n, sources = [], 0, 0, set()
    for run in runs:
        words = int(found.words[run[0] : run[-1] + 1].sum())
        if words >= min_words:
            begin, end = int(found.start[run[0]]), int(found.stop[run[-1]])
            out.append(data[at:begin].rstrip(b" "))
            at, n = end, n + words
            sources |= {repeats[k] for k in run if repeats[k] is not None}
    return b"".join([*out, data[at:]]).decode(), n, sorted(sources)
