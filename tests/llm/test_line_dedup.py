"""Repeated runs of lines against a plain reading, one document after the other."""

import random

from tunetrail.llm.line_dedup import remove_repeated_lines


def brute(rows):
    first, out = {}, {}
    for key, text in sorted(rows):
        lines = text.split("\n")
        cut = set()
        for at in range(len(lines) - 2):
            run = tuple(x.strip() for x in lines[at : at + 3])
            if not any(run):
                continue
            home = first.setdefault(run, (key, at))
            if home != (key, at):
                own = home[1] + 3 if home[0] == key else 0
                cut |= set(range(max(at, own), at + 3))
        out[key] = "\n".join(x for k, x in enumerate(lines) if k not in cut)
    return out


def test_equals_plain_reading(spark):
    rnd = random.Random(3)
    rows = [(k, "\n".join(rnd.choice("abcd ") + rnd.choice(["", " "]) for _ in range(rnd.randrange(1, 12)))) for k in range(60)]
    docs = spark.createDataFrame([(k, t, -k, 1) for k, t in rows], "doc_id long, text string, key long, lines int")
    got = remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == brute(rows)
    assert all(r.key == -r.doc_id and r.lines == 1 for r in got)


def test_nulls_repeats_and_no_rows(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(None, text), (1, None), (1, None), (2, text), (2, text), (3, ""), (4, "x\n" + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, remove_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(None, text, 0), (1, None, 0), (1, None, 0), (2, "", 4), (2, "", 4), (3, "", 0), (4, "x", 4)], key=str)
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_long_white_space_and_clashing_columns(spark):
    text = "one\n" + " " * 80_000 + "two" + "\t" * 80_000 + "x\nthree"
    docs = spark.createDataFrame([(1, text, 5, 6), (2, text, 5, 6)], "doc_id long, text string, _cut int, _key int")
    got = sorted(remove_repeated_lines(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.text, r._cut, r._key, r.n_removed) for r in got] == [(text, 5, 6, 0), ("", 5, 6, 3)]
