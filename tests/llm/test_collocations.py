"""Phrases against a plain count of all of them."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tunetrail.llm import collocations as steps
from tunetrail.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string"


def plain(docs: list, min_count: int, top: int) -> list:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        n, found = sizes[lang], []
        phrases = {p: a for p, a in seen.items() if a >= min_count and len(p) > 1}
        inside = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], a)
        for p, a in phrases.items():
            if inside[p] >= a:
                continue
            cuts = [(1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def made_docs(seed: int, n: int) -> list:
    made = random.Random(seed)
    words = ["the", "The", "of", "to", "é", "ÉA", "a", "b\xa0c", "new", "york", "x" * 40, "日本", "語"]
    joins = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "!?", "\r\n", " ; "]
    docs = []
    for k in range(n):
        text = "".join(made.choice(words) + made.choice(joins) for _ in range(made.randint(0, 60)))
        docs.append((k, made.choice([text, text, "new york city. " * made.randint(0, 5), None, ""]), made.choice(["en", "de", None, ""])))
    return docs + docs[:20]


@pytest.mark.parametrize("held", [1_000_000, 50])
@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_of_made_up_texts(spark, top, held):
    docs = made_docs(3, 300)
    got = sorted(map(tuple, collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), 6, top, held_paths=held).collect()))
    assert got == plain(docs, 6, top)


def test_small_bit_tables_change_nothing(spark):
    docs = made_docs(4, 100)
    assert sorted(map(tuple, collocations(spark.createDataFrame(docs, SCHEMA), 4, 50, table_bits=64).collect())) == plain(docs, 4, 50)


def test_languages_with_like_names_are_counted_apart(spark):
    langs = ["english-british", "swedish-british", "scots-x-british"]
    docs = [(k, text, langs[k % 3]) for k, (_, text, _) in enumerate(made_docs(5, 150))]
    assert sorted(map(tuple, collocations(spark.createDataFrame(docs, SCHEMA), 6, 50).collect())) == plain(docs, 6, 50)


def test_a_task_holds_few_copies_of_its_paths():
    """Invented texts of numbers; a task that sorts and sends `held` paths needs a few times their size."""
    made, held = random.Random(6), 400_000
    texts = [[" ".join(str(made.randrange(3000)) for _ in range(5000)) for _ in range(10)] for _ in range(20)]
    batches = (pa.RecordBatch.from_pydict({"text": text, "lang": ["en"] * 10}) for text in texts)
    every = np.full(8, 255, np.uint8)
    tracemalloc.start()
    try:
        sent = 0
        for batch in steps._pieces(steps._paths(batches, every, every, held), np.empty(0, f"S{8 * steps.LONGEST}")):
            sent += sum(len(piece.as_py()) for piece in batch.column("piece"))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    size = 8 * steps.LONGEST
    assert sent // (size + 8) == 20 * 10 * 4999
    assert most < 7 * held * size


def test_nothing_to_find(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "one two", "en")], SCHEMA)).collect() == []


def test_phrases_of_the_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    assert sorted(map(tuple, collocations(docs).collect())) == plain(docs.collect(), 100, 2000)
