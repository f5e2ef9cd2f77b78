"""Find the phrases whose words stand together more often than their parts explain.

Phrases are counted with weighted automata.  The words that follow each place of a
text, up to the longest phrase, are a path; sorted paths that share their first words
share states, and a state's weight, the number of paths through it, is how often its
phrase occurs.  Tasks build such an automaton from their own sorted paths and cut it
at the same prefixes.  For each range of prefixes, the pieces of all tasks unite and
their weights add up.  Looking up a phrase's parts is one more pass through the united
automaton.

Words are known by a hash of the word and its language, so one automaton serves all
languages.  No phrase is frequent unless its words and neighbouring pairs
are, so places where that fails end a path.  Which ones are frequent is told by bit
tables of fixed size, which may let rare ones through but never stop a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.llm.arrays import hash_words, in_steps, mixed, text_bytes, word_places
from tunetrail.llm.bits import bit_table, listed
from tunetrail.plans.workspace import written

LONGEST = 5
#: Paths that a task sends at a time.
_SENT_PATHS = 1 << 16
_PATH = [f"w{k}" for k in range(1, LONGEST + 1)]
_PATH_ROW = ", ".join(f"{w} long" for w in _PATH)

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def collocations(
    docs: DataFrame, min_count: int = 100, top: int = 2000, table_bits: int = 1 << 27, held_paths: int = 1_000_000
) -> DataFrame:
    """The `top` phrases of each language of `docs` (text, lang).

    Texts are cut into pieces at `.,;:!?` and line ends, and pieces into words at
    spaces and tabs; A-Z count as a-z.  Phrases are 2 to 5 neighbouring words of a piece
    that occur at least `min_count` times in their language, overlaps included.  A
    phrase that occurs `a` times is cut in two where that explains it best: the score
    floor(1000 * a * n / (l * r)) is lowest, with l and r the counts of the parts and n that of all
    words of the language; of equal cuts the first counts.  A phrase is left out if a
    longer one that holds it occurs as often.

    Result: lang, rank, phrase, a, l, r, n, score, by score, then a (both falling), then phrase.
    A null lang is `und`; null texts have no words; repeated rows count each time.

    Every task holds two tables of `table_bits` bits (a power of two), and about
    `held_paths` paths at a time; the ranges have as many, and each needs 40 bytes in
    every task.  Neither number changes the result.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = docs.mapInArrow(_count_words, "lang string, word string, h long, a long")
    words = written(words.groupBy("lang", "word", "h").agg(F.sum("a").alias("a")), "collocations")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    common = words.where(F.col("a") >= min_count)
    word_bits = bit_table(common.select("h"), table_bits)
    pairs = docs.mapInArrow(lambda batches: _count_pairs(batches, word_bits, held_paths), "h long, a long")
    frequent_pairs = written(pairs.groupBy("h").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "collocations")
    pair_bits = bit_table(frequent_pairs.select("h"), table_bits)
    paths = lambda batches: _paths(batches, word_bits, pair_bits, held_paths)
    n_paths = frequent_pairs.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    ranges = _ranges(docs, paths, n_paths, held_paths)
    pieces = docs.mapInArrow(lambda batches: _pieces(paths(batches), ranges), "range long, piece binary")
    states = pieces.groupBy("range").applyInArrow(lambda table: _united(table, min_count), f"{_PATH_ROW}, a long")
    path = F.filter(F.array(*_PATH), lambda w: w != 0).alias("path")
    phrases = states.groupBy(*_PATH).agg(F.sum("a").alias("a")).where(F.col("a") >= min_count).select(path, "a")
    phrases = written(phrases.unionByName(common.select(F.array("h").alias("path"), "a")), "collocations")

    found = _scored(_without_parts(phrases), phrases, common.select("h", "lang"), sizes)
    order = [F.desc("score"), F.desc("a")]
    by_lang = Window.partitionBy("lang")
    # Ties beyond the last place stay until the phrases can be read.
    found = found.withColumn("rank", F.rank().over(by_lang.orderBy(*order))).where(F.col("rank") <= top)
    spelled = _spelled(found, common.select("h", "word"))
    rank = F.row_number().over(by_lang.orderBy(*order, "phrase"))
    return spelled.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more that no longer one covers wherever they occur."""
    size = F.size("path")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("path", at, n))))
    held = phrases.where(size > 2).select(F.explode(parts).alias("path"), "a").groupBy("path").agg(F.max("a").alias("longer"))
    return phrases.where(size > 1).join(held, "path", "left").where("longer is null or longer < a").select("path", "a")


def _scored(found: DataFrame, phrases: DataFrame, langs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add lang, n, and l, r and score of the cut that explains each phrase best."""
    size = F.size("path")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"left": F.slice("path", 1, F.col("k")), "right": F.slice("path", F.col("k") + 1, size)})
    of = lambda part, count: phrases.select(F.col("path").alias(part), F.col("a").alias(count))
    placed = cuts.join(of("left", "l"), "left").join(of("right", "r"), "right").withColumn("h", F.col("path")[0])
    placed = placed.join(langs, "h").join(sizes, "lang")
    whole = lambda c: F.col(c).cast("decimal(19,0)")  # products may pass 64 bits
    placed = placed.withColumns({"over": whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)"), "under": whole("l") * whole("r")})
    score = F.expr("over div under").alias("score")
    return placed.groupBy("lang", "path", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select(
        "lang", "path", "a", "n", "cut.l", "cut.r", "cut.score"
    )


def _spelled(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add `phrase`, the words with a space between them."""
    others = [c for c in found.columns if c != "path"]
    by_word = found.select(*others, "path", F.posexplode("path").alias("at", "h")).join(words, "h")
    spelled = by_word.groupBy("path", *others).agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    return spelled.select(*others, F.array_join("words.word", " ").alias("phrase"))


def _words(step: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, starts, ends and hashes of their words, and which go on in the same piece."""
    data, offsets = text_bytes(step.column("text"))
    data = _LOWER[data]
    starts, ends = word_places(data, offsets, _GAP)
    doc = np.searchsorted(offsets, starts, "right") - 1
    langs = step.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(md5(x.encode()).digest()[:8], "little") for x in langs.dictionary.to_pylist()], np.uint64)
    hashes = hash_words(data, starts, _GAP)
    if len(starts):
        hashes = mixed(hashes + salts[langs.indices.to_numpy()][doc])
    breaks = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    goes_on = np.zeros(len(starts), bool)
    goes_on[:-1] = (breaks[1:] == breaks[:-1]) & (doc[1:] == doc[:-1])
    return data, starts, ends, hashes, goes_on


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        data, starts, ends, hashes, _ = _words(step)
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        places = np.stack([starts, ends], axis=1).ravel()
        spans = pa.LargeStringArray.from_buffers(max(len(places) - 1, 0), pa.py_buffer(places), pa.py_buffer(data))
        doc = np.searchsorted(text_bytes(step.column("text"))[1], starts[first], "right") - 1
        yield pa.RecordBatch.from_arrays(
            [step.column("lang").take(pa.array(doc)), spans.take(pa.array(2 * first)).cast(pa.string()),
             pa.array(found.view(np.int64)), pa.array(counts)],
            ["lang", "word", "h", "a"],
        )


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * np.uint64(3) + hashes[1:])


def _count_pairs(batches: Iterator[pa.RecordBatch], word_bits: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    def keys() -> Iterator[np.ndarray]:
        for step in in_steps(batches, "text"):
            *_, hashes, goes_on = _words(step)
            common = listed(word_bits, hashes)
            yield _pairs(hashes)[(goes_on & common)[:-1] & common[1:]]

    for held in _gathered(keys(), size):
        found, counts = np.unique(held, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["h", "a"])


def _gathered(parts: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join arrays until they have `size` rows.  Nothing of them is held here while they are used."""
    held: list[np.ndarray] = []

    def joined() -> np.ndarray:
        whole = np.concatenate(held)
        held.clear()
        return whole

    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= size:
            yield joined()
    if held:
        yield joined()


def _paths(
    batches: Iterator[pa.RecordBatch], word_bits: np.ndarray, pair_bits: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct paths of a task, sorted, with their counts; a path that ends early is filled up with zeros.

    Paths are most of a task's memory.  `map` lets go of those it has passed on, where the variable of a loop
    would hold them until the next ones are there.
    """

    def paths() -> Iterator[np.ndarray]:
        for step in in_steps(batches, "text"):
            *_, hashes, goes_on = _words(step)
            common = listed(word_bits, hashes)
            goes_on[:-1] &= common[:-1] & common[1:] & listed(pair_bits, _pairs(hashes))
            at = np.flatnonzero(goes_on)
            found = np.zeros((len(at), LONGEST), np.uint64)
            found[:, 0], open_ = hashes[at], np.ones(len(at), bool)
            for k in range(1, LONGEST):
                place = np.minimum(at + k, len(hashes) - 1)
                open_ &= goes_on[place - 1]
                found[open_, k] = hashes[place[open_]]
            yield found

    return map(lambda held: _summed(held, np.ones(len(held), np.int64)), _gathered(paths(), size))


def _summed(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort paths and add up the counts of equal ones."""
    if not len(paths):
        return paths, counts
    order = np.lexsort(paths.T[::-1])
    new = np.zeros(len(paths), bool)
    new[0] = True
    for words in paths.T:  # one by one, as sorted copies of whole paths take much memory
        words = words[order]
        new[1:] |= words[1:] != words[:-1]
    first = np.flatnonzero(new)
    return paths[order[first]], np.add.reduceat(counts[order], first)


def _sort_keys(paths: np.ndarray) -> np.ndarray:
    """Paths as byte strings of the same order."""
    return np.ascontiguousarray(paths.astype(">u8")).view(f"S{8 * LONGEST}").ravel()


def _ranges(docs: DataFrame, paths: Callable, n_paths: int, size: int, sampled: int = 50) -> np.ndarray:
    """Paths that cut all of them into ranges of about `size`, from a sample of `sampled` paths for each range."""
    n_ranges = -(-n_paths // size)
    if n_ranges < 2:
        return np.empty(0, f"S{8 * LONGEST}")
    share = min(1.0, sampled * n_ranges / n_paths)

    def some(found: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        chosen = mixed(found.sum(axis=1)) <= np.uint64(share * (2**64 - 2**11))
        return pa.RecordBatch.from_arrays([pa.array(_sort_keys(found[chosen]).tolist(), pa.binary())], ["path"])

    keys = docs.mapInArrow(lambda batches: starmap(some, paths(batches)), "path binary").toPandas()["path"].to_numpy()
    keys = np.sort(keys.astype(f"S{8 * LONGEST}"))
    return np.unique(keys[np.linspace(0, len(keys), n_ranges, endpoint=False, dtype=int)[1:]]) if len(keys) else keys


def _pieces(paths: Iterator[tuple[np.ndarray, np.ndarray]], ranges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a task's automata at the ends of the ranges.  Words stand by place, so equal beginnings pack well."""

    def cut(found: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(found), _SENT_PATHS):
            part = found[at : at + _SENT_PATHS]
            number, first = np.unique(np.searchsorted(ranges, _sort_keys(part), "right"), return_index=True)
            rows = np.column_stack([part, counts[at : at + _SENT_PATHS].astype(np.uint64)])
            pieces = [piece.tobytes("F") for piece in np.split(rows, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(pieces, pa.binary())], ["range", "piece"])

    return chain.from_iterable(starmap(cut, paths))


def _united(table: pa.Table, min_count: int) -> pa.Table:
    """The states of two words and more of the automaton of a range, with their weights.

    The first and the last state of each length may go on in the next range, so their
    weights are sent as parts.  Of the others, rare ones are left out.
    """
    pieces = [np.frombuffer(p.as_buffer(), np.uint64).reshape(LONGEST + 1, -1) for p in table.column("piece")]
    rows = np.concatenate(pieces, axis=1).T
    paths, counts = _summed(rows[:, :LONGEST], rows[:, LONGEST].view(np.int64))
    del rows
    new, found, weights = np.zeros(len(paths), bool), [], []
    new[0] = True
    for size in range(1, LONGEST + 1):
        new[1:] |= paths[1:, size - 1] != paths[:-1, size - 1]
        first = np.flatnonzero(new)
        weight = np.add.reduceat(counts, first)
        keep = weight >= min_count
        keep[[0, -1]] = True
        keep &= (paths[first, size - 1] != 0) & (size > 1)
        state = paths[first[keep]]
        state[:, size:] = 0
        found.append(state)
        weights.append(weight[keep])
    states = np.concatenate(found).view(np.int64)
    return pa.table([*(pa.array(np.ascontiguousarray(w)) for w in states.T), pa.array(np.concatenate(weights))], [*_PATH, "a"])
