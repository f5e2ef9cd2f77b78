"""Repairs against a plain search over all edits.  All conversations are made up for the tests."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from tunetrail.llm.conversation_repair import repair_conversations, summarise_repairs

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows: list) -> tuple:
    """(cost, audit, repaired rows, counts) of sorted (turn, role, text), trying all edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.strip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i: int, initials: str, inserted: int):
        """The cheapest, then alphabetically first way on, after edits that gave these initials."""
        ways = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            ways.append((0, "", ()))
        nexts = [r for r in ("user", "assistant") if re.match("s?(ua)*u?$", initials + r[0])]
        add = lambda cost, edit, row, way: ways.append((cost + way[0], edit + way[1], (*row, *way[2])))
        if inserted < 3:
            for role in nexts:
                add(3, "I", [(role, "")], best(i, short(initials + role[0]), inserted + 1))
        if i < len(rows):
            add(4, "D", [], best(i + 1, initials, 0))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = rows[i]
                extra = 3 * (faults[i] == "truncated")
                if re.match("s?(ua)*u?$", initials + role[:1]) and role[:1] in tuple("sua"):
                    add(extra, "K", [(role, text)], best(i + 1, short(initials + role[0]), 0))
                for new in nexts:
                    add(3 + extra, "R", [(new, text)], best(i + 1, short(initials + new[0]), 0))
        return min(ways) if ways else (1 << 30, "", ())

    def short(initials: str) -> str:  # whole pairs but one say nothing about what may follow
        return re.sub("(ua)+", "ua", initials)

    cost, audit, kept = best(0, "", 0)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest


def in_order(rows):
    from hashlib import md5

    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), md5(r[2].encode()).hexdigest()))


@pytest.mark.parametrize("chunk_turns", [1, 3, 4096])
def test_repairs_are_the_cheapest_and_first(spark, chunk_turns):
    made = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "", " ", "tool", "Über"]
    texts = ["Yes.", "Why?\n", "cut off", "", " \t", "ok!", "é.", "long text without end, "]
    rows = []
    for conv in range(150):
        usual = made.random() < 0.5
        for k in range(made.randint(1, 12)):
            turn = made.choice([None, k]) if not usual else k * made.choice([1, 1, 2])
            role = ("user", "assistant")[k % 2] if usual and made.random() < 0.8 else made.choice(roles)
            rows += [(conv, turn, role, made.choice(texts) if made.random() < 0.6 else f"text {k}.")] * made.choice([1, 1, 1, 2])
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk_turns)
    got = {r.conv_id: tuple(r)[1:] for r in summarise_repairs(repaired).collect()}
    expected = {c: plain_repair(in_order([r[1:] for r in rows if r[0] == c])) for c in range(150)}
    assert {c: v for c, v in got.items() if expected[c] != v} == {}
    assert len(got) == 150


def test_nulls_repeats_and_extra_columns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, 5, "user", "Hi.")]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA + ", kind int, chunk int")
    got = {r.conv_id: r.audit for r in summarise_repairs(repair_conversations(frame)).collect()}
    assert got == {None: "DKK", 1: "KI"}


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == [] and summarise_repairs(repaired).collect() == []


def test_long_conversation_in_many_chunks(spark):
    made = random.Random(1)
    rows = [(7, k, ("user", "assistant")[(k + k // 50) % 2], f"t{k}" + made.choice([".", "!", ""])) for k in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole, cut = (summarise_repairs(repair_conversations(frame, n)).first() for n in (10_000, 16))
    assert whole == cut and whole.cost > 0
