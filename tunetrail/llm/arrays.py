"""Vectorised word hashing over Arrow text columns, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that one step of a task handles at a time; a longer text is a step of its own.
STEP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_steps(batches: Iterable[pa.RecordBatch], column: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a step holds about `size` bytes of the text column."""
    for batch in batches:
        text = batch.column(column).cast(pa.large_string())
        ends = _offsets(text)
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _offsets(text: pa.Array) -> np.ndarray:
    return np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one more entry: the end)."""
    text = column.cast(pa.large_string()).fill_null("")
    if not len(text):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(text)
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, n: int, kept: dict = {}) -> np.ndarray:
    if len(kept.get(base, ())) < n:
        factors = np.full(n, base)
        factors[:1] = 1
        kept[base] = np.multiply.accumulate(factors)
    return kept[base][:n]


def word_places(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of texts laid end to end starts and stops.

    Words are what lies between bytes that `gaps` marks; by default white space
    (space and U+0009 to U+000D).
    """
    inside = np.concatenate([[False], ~gaps[data], [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[1:-1][heads]
    tails = heads[heads > 0] - 1
    last[tails] = inside[1:-1][tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = _SPACE) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    value = _BYTE[_LOWER[data]]
    value[gaps[data]] = 0
    value *= _powers(_BASE, len(data))
    return mixed(np.add.reduceat(value, starts) * _powers(_INVERSE, len(data))[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, and where each text's words start; null texts have none."""
    data, offsets = text_bytes(column)
    starts, _ = word_places(data, offsets)
    return hash_words(data, starts), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` words; of fewer words, one hash of them all."""
    width = min(width, len(words))
    if not width:
        return words
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _BASE + words[k : len(words) - width + 1 + k]
    return mixed(runs)
