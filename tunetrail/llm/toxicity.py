"""Find toxic texts by a string-kernel support vector machine over words.

The kernel compares two words by the three-letter subsequences they share;
letters may stand up to two others apart, at a discount, so an insult with gaps or
inserted characters stays close to its plain form.  The machine is trained in the
space that a sample of words, the landmarks, spans (Nystroem).  As the kernel is an
inner product of subsequence weights, the landmarks' weights add up to one table,
and a word costs a few look-ups.  A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.llm.arrays import in_steps
from tunetrail.llm.letters import code_points, lower_letters

_SLOT_BITS = 18
_DECAY = 0.5
_START, _END = "\x01", "\x02"
#: Distance from the first letter to the second and the third.
_SPANS = [(a, b) for b in (2, 3, 4) for a in range(1, b)]

#: Text that is scored at a time, in bytes; longer texts are cut between words, after as many characters.
_PIECE = 1 << 18
#: A word of several letters with the white space after it.  No word reaches across its end.
_BORDER = regex.compile(r"\p{L}{2}[^\x00-\x20\xA0\u3000]*[\x00-\x20\xA0\u3000]")
_LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    weights: np.ndarray  # by hashed subsequence
    bias: float
    slope: float  # of the log-odds that a text with this highest word score is toxic
    offset: float


def _words(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters, where words start among them, and where texts start among the words.

    A mark stands before and after each word's letters, so subsequences tell a
    word from a longer one.  Only white space ends a word, so signs put into it do
    not hide it; letters that stand alone in a row are one word.
    """
    low = lower_letters()[points]
    at = np.flatnonzero(low)
    space = (points <= 32) | (points == 0xA0) | (points == 0x3000)
    gaps = np.cumsum(space)[at]
    doc = np.searchsorted(ends, at, "right")
    first = np.ones(len(at), bool)
    first[1:] = (gaps[1:] != gaps[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(first)
    single = np.diff(np.concatenate([starts, [len(at)]])) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (doc[starts[1:]] == doc[starts[:-1]])
    starts = starts[~joined]
    word = np.zeros(len(at), np.int64)
    word[starts[1:]] = 1
    marked = np.full(len(at) + 2 * len(starts), ord(_END), np.uint32)
    marked[np.arange(len(at)) + 2 * np.cumsum(word) + 1] = low[at]
    begins = starts + 2 * np.arange(len(starts))
    marked[begins] = ord(_START)
    return marked, begins, np.searchsorted(at[starts], ends)


def _subsequences(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each span: the letters that begin one within their word, its slots and its weight."""
    left = np.repeat(np.concatenate([starts[1:], [len(letters)]]), np.diff(np.concatenate([starts, [len(letters)]])))
    left -= np.arange(len(letters))  # letters up to the word's end, this one included
    one, two, three = (letters.astype(np.uint32) * np.uint32(k) for k in (2654435761, 2246822519, 3266489917))
    for a, b in _SPANS:
        i = np.flatnonzero(left > b)
        slot = ((one[i] + two[i + a]) ^ (three[i + b] >> np.uint32(3))) * np.uint32(2654435769)
        yield i, slot >> np.uint32(32 - _SLOT_BITS), _DECAY ** (b - 2)


def _word_scores(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inner product of each word's normed subsequence weights with `weights`."""
    if not len(starts):
        return np.empty(0)
    sums = np.zeros(len(letters))
    for i, slot, weight in _subsequences(letters, starts):
        sums[i] += weight * weights[slot]
    n = np.diff(np.concatenate([starts, [len(letters)]]))
    norm = sum(_DECAY ** (2 * b - 4) * np.maximum(n - b, 0) for _, b in _SPANS)
    return np.add.reduceat(sums, starts) / np.sqrt(np.maximum(norm, 1))


def _text_scores(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The highest word score of each text; that of no subsequence for a text without words."""
    letters, starts, texts = _words(*code_points(column))
    scores = np.concatenate([_word_scores(letters, starts, weights), [-np.inf]])
    best = np.maximum.reduceat(scores, texts[:-1]) if len(column) else scores[:0]
    return np.where(np.diff(texts) > 0, best, 0.0) + bias


def _pieces(text: str) -> list[str]:
    """Cut a long text where no word is split, so that each piece holds a word."""
    pieces, at = [], 0
    while (border := _BORDER.search(text, at + _PIECE)) and _LETTER.search(text, border.end()):
        pieces.append(text[at : border.end()])
        at = border.end()
    return [*pieces, text[at:]]


def _scores_in_steps(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The scores of `_text_scores`, in memory that does not grow with the number or length of texts."""
    scores = [np.empty(0)]
    for step in in_steps([pa.RecordBatch.from_arrays([texts], ["text"])], "text", _PIECE):
        texts = step.column("text")
        if len(texts) == 1:
            parts = [_text_scores(pa.array([piece]), weights, bias) for piece in _pieces(texts[0].as_py() or "")]
            scores.append(np.max(parts, axis=0))
        else:
            scores.append(_text_scores(texts, weights, bias))
    return np.concatenate(scores)


def train(
    labelled: DataFrame, max_texts: int = 20_000, landmarks: int = 128,
    max_toxic: int = 5000, max_clean: int = 20_000, max_hard: int = 5000,
) -> Model:
    """Fit a model to `labelled` (text, toxic: 0 or 1); rows where either is null count for nothing.

    At most `max_texts` different texts are used, chosen by their hash.  Labels stand for
    whole texts, so words that toxic texts hold far more often than chance are
    the examples of toxic words, and words of clean texts those of clean ones.
    Clean words that a first machine finds most toxic are then added to the
    examples.  Without any such toxic word, the model gives every text the share
    of toxic ones.

    Examples are at most `max_toxic` toxic words, the most telling ones, `max_clean`
    clean ones by their hash, and twice `max_hard` of the clean ones added later.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.withColumn("h", F.xxhash64("text"))
    chosen = rows.select("h").distinct().orderBy("h").limit(max_texts)
    sample = rows.join(F.broadcast(chosen), "h", "left_semi").select("text", "toxic").checkpoint()
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (n_toxic + 0.5) / (n + 1)
    even = Model(np.zeros(1 << _SLOT_BITS), 0.0, 0.0, math.log(base / (1 - base)))
    if not 0 < n_toxic < n:
        return even
    words = (
        sample.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    )
    # How much likelier a word's texts are if 19 of 20 texts with it are toxic than by chance.
    gain = F.col("toxic") * math.log(0.95 / base) + F.col("clean") * math.log(0.05 / (1 - base))
    bar = math.log(words.where("toxic > 1").count() + 1) + 2
    toxic = [r.word for r in words.where(gain > bar).orderBy(F.desc(gain), "word").limit(max_toxic).collect()]
    if not toxic:
        return even
    clean_words = words.where("clean > 0").where(gain <= 0)  # also those that a toxic text holds by chance
    clean = [r.word for r in clean_words.orderBy(F.xxhash64("word")).limit(max_clean).collect()]
    marks = toxic[: landmarks // 2] + clean[: landmarks - min(len(toxic), landmarks // 2)]
    weights, bias = _fit(toxic, clean, marks)
    for _ in range(2):
        hard = (
            clean_words.mapInArrow(lambda batches: _score_words(batches, weights), "word string, score double")
            .orderBy(F.desc("score"), "word").limit(max_hard).collect()
        )
        clean = list(dict.fromkeys([*clean, *(r.word for r in hard)]))
        marks = list(dict.fromkeys([*marks, *(r.word for r in hard[: landmarks // 4])]))
        weights, bias = _fit(toxic, clean, marks)

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores_in_steps(batch.column("text"), weights, bias)
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column("toxic")], ["top", "toxic"])

    pairs = sample.mapInArrow(tops, "top double, toxic int").groupBy("top", "toxic").agg(F.count("*").alias("n")).toPandas()
    return Model(weights, bias, *_odds(*(pairs[c].to_numpy() for c in ("top", "toxic", "n"))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        letters, starts, texts = _words(*code_points(step.column("text")))
        runs = np.split(letters, starts[1:]) if len(starts) else []
        counts: dict[bytes, list[int]] = {}
        for a, b, toxic in zip(texts[:-1], texts[1:], step.column("toxic").to_pylist(), strict=True):
            for word in {run[1:-1].tobytes() for run in runs[a:b]}:
                counts.setdefault(word, [0, 0])[1 - toxic] += 1
        words = [w.decode("utf-32-le") for w in counts]
        toxic, clean = zip(*counts.values(), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["word", "toxic", "clean"])


def _letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = [_START + w + _END for w in words]
    sizes = [len(w) for w in words]
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum([0, *sizes[:-1]])


def _score_words(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        scores = _word_scores(*_letters_of(words), weights) if words else np.empty(0)
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(scores)], ["word", "score"])


def _fit(toxic: list[str], clean: list[str], marks: list[str], cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights by subsequence and the bias of the machine that tells the words apart."""
    letters, starts = _letters_of([*toxic, *clean, *marks])
    found = [(np.searchsorted(starts, i, "right") - 1, slot, np.full(len(i), weight)) for i, slot, weight in _subsequences(letters, starts)]
    word, slots, values = (np.concatenate(x) for x in zip(*found, strict=True))
    values = values / np.sqrt(np.maximum(np.bincount(word, values**2, len(starts)), 1))[word]
    by_word, by_slot = np.argsort(word, kind="stable"), np.argsort(slots, kind="stable")
    bounds = np.searchsorted(word[by_word], np.arange(len(starts) - len(marks), len(starts) + 1))
    features = [(slots[own], values[own]) for own in (by_word[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))]
    sorted_slots, kernel = slots[by_slot], np.zeros((len(starts), len(marks)))
    for column, (own, shares) in zip(kernel.T, features, strict=True):
        first, last = (np.searchsorted(sorted_slots, own, side) for side in ("left", "right"))
        for a, b, share in zip(first, last, shares, strict=True):
            np.add.at(column, word[by_slot[a:b]], share * values[by_slot[a:b]])
    kernel, among = kernel[: -len(marks)], kernel[-len(marks) :]
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    x = np.hstack([kernel @ root, np.ones((len(kernel), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weight = cost * np.where(y > 0, max(1.0, len(clean) / len(toxic) / 10), 1.0)
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    ridge = np.diag([*[1.0] * (x.shape[1] - 1), 1e-3])
    for _ in range(30):  # Newton steps on the squared hinge loss
        a = x[active] * weight[active, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    table = np.zeros(1 << _SLOT_BITS)
    for share, (own, shares) in zip(root @ w[:-1], features, strict=True):
        np.add.at(table, own, share * shares)
    return table, float(w[-1])


def _odds(tops: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the highest word score; each row stands for `n` texts."""
    x = np.stack([tops, np.ones(len(tops))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        w += np.linalg.solve(hessian, x.T @ (n * (toxic - p)) - 1e-2 * w)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add `toxicity` (0 to 1) to `docs` (text): how likely the text is toxic; 0.5 and more is.

    A text that is null or without words is scored as one whose words hold no known
    subsequence.  Rows may repeat; other columns pass through.
    """
    others = [c for c in docs.columns if c != "toxicity"]

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        odds = _scores_in_steps(texts, model.weights, model.bias) * model.slope + model.offset
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.select(*(F.col(f"`{c}`") for c in others), toxicity("text").alias("toxicity"))
