"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest

from tunetrail.llm import jaccard_join
from tunetrail.llm.jaccard_join import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        n = min(width, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part = [part[i] if p == part[j] else p for p in part]
    return sorted(
        (rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if part[j] == part[i]))
        for i in range(len(rows))
    )


def made_up_rows():
    """Invented texts: chains of near copies, short texts, white space, repeats, nulls."""
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for base in range(12):
        text = [rnd.choice(words) for _ in range(rnd.choice([4, 9, 12, 40, 200, 700]))]
        for _ in range(9):
            rows.append((len(rows), " ".join(text)))
            for _ in range(rnd.choice([0, 1, 2])):
                text[rnd.randrange(len(text))] = rnd.choice(words)
            if rnd.random() < 0.3:
                text.append(rnd.choice(words))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "two words"), (906, "words two")]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("tile", [4096, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, label long")
    got = similar_groups(docs, width, percent).collect()
    assert sorted(map(tuple, got)) == brute(rows, width, percent)


def test_quoted_passages_hide_no_copies(spark, monkeypatch):
    """Invented texts that all quote one passage; some have a near copy, the others stand alone."""
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 5)
    rnd = random.Random(11)
    quoted = [f"q{k}" for k in range(60)]
    rows = []
    for base in range(40):
        text = [f"t{base}-{k}" for k in range(rnd.choice([5, 20, 90]))] + quoted
        rows.append((len(rows), " ".join(text)))
        if base % 4 == 0:
            text[rnd.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, 5, 80).collect())) == brute(rows, 5, 80)


def test_quoted_passages_make_no_candidates(spark, monkeypatch):
    """Invented texts that quote the same passage are compared with their near copies only."""
    sizes = []
    links = jaccard_join.similar_links

    def counted(wanted, *rest):
        sizes.extend(r["count"] for r in wanted.groupBy("label").count().collect())
        return links(wanted, *rest)

    monkeypatch.setattr(jaccard_join, "similar_links", counted)
    quoted = [f"q{k}" for k in range(150)]
    texts = [[f"t{base}-{k}" for k in range(150)] + quoted for base in range(60)]
    texts += [[*text[:-1], "changed"] for text in texts[:10]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_groups(docs, 5, 80).collect()}
    assert got == {k: k if k < 60 else k - 60 for k in range(70)}
    assert sizes == [2] * 10


@pytest.mark.parametrize("compared", [1 << 14, 5])
def test_whole_sets_move_only_with_a_possible_partner(spark, monkeypatch, compared):
    """Invented texts put together from the same passages, no two of them alike, and near copies of three."""
    monkeypatch.setattr(jaccard_join, "BITMAP_SETS", compared)
    moved = []
    links = jaccard_join.similar_links

    def seen(wanted, *rest):
        moved.extend(r.set_id for r in wanted.collect())
        return links(wanted, *rest)

    monkeypatch.setattr(jaccard_join, "similar_links", seen)
    passages = [" ".join(f"p{k}-{w}" for w in range(40)) for k in range(31)]
    texts = [" ".join(passages[(k * step) % 31] for step in (1, 7, 11, 13)) + f" end{k}" for k in range(1, 31)]
    texts += [text + " changed" for text in texts[:3]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, 3, 90).collect())) == brute(rows, 3, 90)
    assert len(moved) == 6 if compared > 5 else len(moved) > 6


def test_no_rows(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
