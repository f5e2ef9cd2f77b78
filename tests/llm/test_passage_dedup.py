"""Planted passages, exact and nearly so, inside other texts."""

import random

import pytest

from tunetrail.llm import passage_dedup
from tunetrail.llm.passage_dedup import remove_repeated_passages


@pytest.mark.parametrize("rows", [1_000_000, 0])
def test_planted_passages(spark, monkeypatch, rows):
    monkeypatch.setattr(passage_dedup, "BROADCAST_ROWS", rows)
    # Texts made up for the test.
    rnd = random.Random(6)
    sentence = lambda: " ".join("".join(rnd.choice("abcdeé") for _ in range(5)) for _ in range(rnd.randrange(9, 16))) + rnd.choice(". ! ?".split())
    text = lambda: " ".join(sentence() for _ in range(6))
    passages = [" ".join(sentence() for _ in range(5)) for _ in range(4)]
    docs, expected = [], {}
    for k in range(40):
        before, after, passage = text(), text(), passages[k % 4]
        docs.append((k, f"{before} {passage} Ok. {after}\nend"))
        expected[k] = docs[-1][1] if k < 4 else f"{before} {after}\nend"
    long = [sentence().rstrip(".!?") for _ in range(8)]
    docs.append((100, " ".join(long)))
    docs.append((101, " ".join([*long[:-1], long[-1].rsplit(" ", 1)[0], "changed"])))
    expected |= {100: docs[-2][1], 101: ""}
    odd = [(200, None), (201, ""), (202, " \n"), (203, "Short. Text. Short. Text."), (None, text())]
    rows = [(k, t, "own") for k, t in docs + odd + [odd[0], docs[7]]]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert len(got) == len(rows) and all(r.label == "own" for r in got)
    for r in got:
        assert r.text == expected.get(r.doc_id, dict(odd).get(r.doc_id)), r.doc_id
        assert r.first_in == ([r.doc_id % 4] if r.doc_id is not None and 4 <= r.doc_id < 40 else [100] if r.doc_id == 101 else [])


def test_copies_that_differ_from_each_other(spark):
    """Copies of one source, made up for the test: each is similar to the source, but hardly one to another."""
    rnd = random.Random(8)
    docs = []
    for group in range(5):
        source = [f"w{group}-{k}" for k in range(60)]
        for copy in range(31):
            text = list(source)
            if copy:
                text[rnd.randrange(5, 55)] = f"changed{copy}"
            docs.append((len(docs), " ".join(text)))
    rnd.shuffle(docs)
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    # Bands miss a similar pair once in a hundred times.
    assert 5 <= sum(r.n_removed == 0 for r in got) <= 10


def test_passages_of_short_sentences(spark):
    """Verse made up for the test, in other surroundings each time; lines of its own between repeats stay."""
    rnd = random.Random(9)
    line = lambda n: " ".join("".join(rnd.choice("abcde") for _ in range(6)) for _ in range(n))
    verse = "\n".join(line(rnd.randrange(1, 8)) for _ in range(14))
    mixed = f"{line(3)}.\n{line(5)}.\n{line(12)}.\n{line(6)}.\n{line(4)}."
    own = [[line(4) for _ in range(9)] for _ in range(6)]
    texts = ["\n".join([*own[k][:3], verse, *own[k][3:6], mixed, *own[k][6:]]) for k in range(6)]
    got = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        assert r.text.split() == (" ".join(own[r.doc_id]) if r.doc_id else texts[0]).split()
        assert r.first_in == ([0] if r.doc_id else [])


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("texts", [["a b"], ["", "two words", None], ["one"], ["one two three four"], [None], []])
def test_tables_of_very_short_texts(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(k, t, 0) for k, t in enumerate(texts)]
