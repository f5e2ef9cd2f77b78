"""Repair conversations so that user and assistant take turns, by the cheapest edits.

A conversation is sound if it is empty, or an optional system message and then
pairs of a user's and an assistant's message.  Which edits are cheapest is a shortest path
through four states (nothing yet, after system, after user, after assistant), found
backwards by the Viterbi algorithm.

A conversation may be of any length, so it is cut into chunks that run in parallel.
Each chunk starts at its end from a guess of the costs that remain there.  Where the next
chunk then turns out to start with other costs, by more than one constant for all
states, the chunk runs again from these; constants do not change a choice.  Almost every guess is
forgotten within a few messages, so few chunks run twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.plans.workspace import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated message that stays adds.
TRUNCATED_COST = 3
FAULTS = [None, "blank", "duplicate", "truncated"]

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [_USER, _USER, _ASSISTANT, _USER]  # the one state that a user's or assistant's message can lead to
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 40
#: Least costs from each state to a sound end, when no message is left.
_END = (0, 6, 3, 0)


def repair_conversations(turns: DataFrame, chunk_turns: int = 4096) -> DataFrame:
    """Return all messages of `turns` (conv_id, turn, role, text) with the edit that each gets.

    Edits are K (stay as it is), R (change the role to user or assistant), D (delete)
    and I (a new message without text); `COSTS` holds their costs.  A message has at
    most one fault: `blank` if it has no character but white space, `duplicate` if its
    role and text stood earlier in the conversation, `truncated` if its last character
    that is no white space is not one of `.!?`.  The first two must be deleted.  Of all
    cheapest lists of edits the alphabetically first is taken.

    Result: conv_id, turn, fault, given_role, edit, role, text, cost.  Rows of a conversation
    stand together and in order, deleted and inserted ones included; inserted ones have no turn and no
    given_role.  Messages are ordered by turn (nulls first), then role and text.
    Nulls in role and text are read as one space; a null conv_id is a conversation too.
    Repeated rows are duplicates.  Other columns are ignored.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("key", F.md5("text"))
    edits = _chunk_edits(rows, chunk_turns)
    nothing = lambda kind: F.lit(None).cast(kind)
    # The edits of a conversation come before its messages and are then read along with them.
    plans = edits.select("conv_id", F.lit(0).alias("kind"), "chunk", "codes", "paths", *(nothing(t).alias(c) for c, t in _MESSAGE))
    messages = rows.select("conv_id", F.lit(1).alias("kind"), nothing("long").alias("chunk"), nothing("binary").alias("codes"),
                           nothing("array<string>").alias("paths"), *(c for c, _ in _MESSAGE))
    together = plans.unionByName(messages).repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", "chunk", F.asc_nulls_first("turn"), "role", "key"
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, fault string, given_role string, edit string, role string, text string, cost long"
    return together.drop("key").mapInArrow(_apply_edits, schema)


_MESSAGE = [("turn", "long"), ("role", "string"), ("text", "string"), ("key", "string")]


def _fault(text: Column) -> Column:
    """Index in `FAULTS` of what the text alone tells."""
    last = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), -1, 1)
    return F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3)


def _chunk_edits(rows: DataFrame, chunk_turns: int) -> DataFrame:
    """For each chunk of a conversation, its codes and the edits from each state it may be entered in."""
    same = ["conv_id", "role", "key"]
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    slim = rows.select(*same, "turn", initial.alias("initial"), _fault(F.col("text")).alias("fault"))
    slim = slim.groupBy(*same, "turn", "initial", "fault").agg(F.count("*").alias("n"))
    firsts = slim.groupBy(*same).agg(F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("untimed"))
    a, b = slim.alias("a"), firsts.alias("b")
    met = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.key") == F.col("b.key")))
    is_first = F.col("turn").isNull() | (~F.col("untimed") & (F.col("turn") == F.col("first")))
    ordered = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("key")]
    placed = met.select("a.*", is_first.alias("is_first")).repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    kind = rows.schema["conv_id"].dataType.simpleString()
    chunks = placed.mapInArrow(lambda batches: _chunks(batches, chunk_turns), f"conv_id {kind}, chunk long, codes binary")
    chunks = _with_end_costs(written(chunks, "conversations"))
    return chunks.mapInArrow(_trace, f"conv_id {kind}, chunk long, codes binary, paths array<string>")


def _chunks(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted messages into chunks; a message becomes one byte: its role's initial and its fault."""
    number = TaskContext.get().partitionId() << 32
    current, codes = None, bytearray()
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault", "is_first", "n"))
        for conv, initial, fault, first, n in zip(*columns, strict=True):
            if codes and conv != current:
                done.append((current, number, bytes(codes)))
                number, codes = number + 1, bytearray()
            current = conv
            again = initial + 4 * (fault if fault == 1 else 2)
            codes.append(initial + 4 * fault if first else again)
            while n > 1 or len(codes) >= chunk_turns:
                more = min(n - 1, chunk_turns - len(codes))
                codes += bytes([again]) * more
                n -= more
                if len(codes) >= chunk_turns:
                    done.append((current, number, bytes(codes)))
                    number, codes = number + 1, bytearray()
        yield _batch(done, batch.schema.field("conv_id").type)
        conv_type = batch.schema.field("conv_id").type
    if codes:
        yield _batch([(current, number, bytes(codes))], conv_type)


def _batch(rows: list, conv_type: pa.DataType) -> pa.RecordBatch:
    conv, chunk, codes = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, conv_type), pa.array(chunk, pa.int64()), pa.array(codes, pa.binary())], ["conv_id", "chunk", "codes"])


@cache
def _step(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """One message back: its costs less their least, that least, and from each state the edits and the state after.

    `costs` are those that remain after the message.  Both kinds of costs allow for
    messages inserted before what comes next.
    """
    initial, fault = code % 4, FAULTS[code // 4]
    stays = TRUNCATED_COST if fault == "truncated" else 0
    after = []
    for state in range(4):
        options = {DELETE: state}
        if fault not in ("blank", "duplicate"):
            options[REROLE] = _NEXT[state]
            if initial == 0 and state == _START:
                options[KEEP] = _SYSTEM
            elif initial < 3 and initial + 1 == _NEXT[state]:
                options[KEEP] = _NEXT[state]
        after.append({e: (COSTS[e] + (stays if e != DELETE else 0) + costs[to], to) for e, to in options.items()})
    total = [min(cost for cost, _ in options.values()) for options in after]
    for _ in range(4):  # inserting may pay more than once
        total = [min(total[s], COSTS[INSERT] + total[_NEXT[s]]) for s in range(4)]
    paths = []
    for state in range(4):
        path = ""
        while True:
            fits = [e for e, (cost, _) in after[state].items() if cost == total[state]]
            if COSTS[INSERT] + total[_NEXT[state]] == total[state]:
                fits.append(INSERT)
            path += min(fits)
            if path[-1] != INSERT:
                break
            state = _NEXT[state]
        paths.append((path, after[state][path[-1]][1]))
    least = min(total)
    return tuple(t - least for t in total), least, tuple(paths)


def _costs_before(codes: bytes, costs: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        costs = _step(costs, code)[0]
    return costs


def _with_end_costs(chunks: DataFrame) -> DataFrame:
    """Add `ends`: the costs that remain after each chunk, up to a constant."""

    @F.pandas_udf("array<int>")
    def before(codes: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_costs_before(c, tuple(map(int, e))) for c, e in zip(codes, ends, strict=True)])

    end = F.array(*map(F.lit, _END))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    linked = chunks.withColumn("last", F.lead("chunk").over(order).isNull())
    long = written(linked.where("not last").select("conv_id").distinct(), "conversations")
    if long.isEmpty():
        return chunks.withColumn("ends", end)
    same = F.col("l.conv_id").eqNullSafe(F.col("c.conv_id"))
    cut = linked.alias("c").join(long.alias("l"), same, "left_semi").withColumn("ends", end)
    single = linked.alias("c").join(long.alias("l"), same, "left_anti").withColumn("ends", end)
    cut = written(cut.withColumn("starts", before("codes", "ends")), "conversations")
    while True:
        found = cut.withColumn("found", F.coalesce(F.lead("starts").over(order), end))
        wrong = F.col("found") != F.col("ends")
        found = written(found.withColumn("wrong", wrong), "conversations")
        if found.where("wrong").isEmpty():
            return single.unionByName(cut.drop("starts")).drop("last")
        again = found.where("wrong").withColumn("ends", F.col("found")).withColumn("starts", before("codes", "ends"))
        cut = written(found.where("not wrong").unionByName(again).drop("found", "wrong"), "conversations")


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk, from each state it may be entered in."""
    for batch in batches:
        paths = []
        for codes, ends in zip(batch.column("codes").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            steps, costs = [], tuple(ends)
            for code in reversed(codes):
                costs, _, edits = _step(costs, code)
                steps.append(edits)
            found = []
            for state in range(4):
                path = []
                for edits in reversed(steps):
                    part, state = edits[state]
                    path.append(part)
                found.append("".join(path))
            paths.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("chunk"), batch.column("codes"), pa.array(paths, pa.list_(pa.string()))],
            ["conv_id", "chunk", "codes", "paths"],
        )


def _after(state: int, edit: str, initial: int) -> int:
    if edit == DELETE:
        return state
    return _SYSTEM if edit == KEEP and initial == 0 else _NEXT[state]


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each conversation's edits and then its messages."""
    out_type = None
    names = ["conv_id", "turn", "fault", "given_role", "edit", "role", "text", "cost"]
    no_one = object()
    current, codes, edits, at, state, traced = no_one, bytearray(), [], 0, _START, _START

    def pack(rows: list) -> pa.RecordBatch:
        types = [out_type, pa.int64(), *[pa.string()] * 5, pa.int64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def inserted() -> tuple:
        nonlocal state
        state = _NEXT[state]
        return current, None, None, None, INSERT, _ROLES[state], "", COSTS[INSERT]

    def closing() -> Iterator[tuple]:
        while current is not no_one and _END[state]:
            yield inserted()

    for batch in batches:
        out_type = batch.schema.field("conv_id").type
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "kind", "codes", "paths", "turn", "role", "text"))
        for conv, kind, chunk, paths, turn, role, text in zip(*columns, strict=True):
            if current is no_one or conv != current:
                rows.extend(closing())
                current, codes, edits, at, state, traced = conv, bytearray(), [], 0, _START, _START
            if kind == 0:
                path = paths[traced]
                place = 0
                for edit in path:
                    traced = _after(traced, edit, chunk[place] % 4) if edit != INSERT else _NEXT[traced]
                    place += edit != INSERT
                codes += chunk
                edits.append(path)
                continue
            if not at:
                edits = iter("".join(edits))
            while (edit := next(edits)) == INSERT:
                rows.append(inserted())
            fault = FAULTS[codes[at] // 4]
            state = _after(state, edit, codes[at] % 4)
            at += 1
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            rows.append((conv, turn, fault, role, edit, _ROLES[state] if edit == REROLE else role, text, cost))
        yield pack(rows)
    if current is not no_one:
        yield pack(list(closing()))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of the result of `repair_conversations`.

    gaps counts turn numbers that are missing between the first and the last; blank, duplicate and
    truncated count faults; illegal counts neighbours among the given messages whose roles do not
    follow each other (system-user, user-assistant, assistant-user, by their initials); cost is that
    of all edits and audit their letters.  repaired_sha256 is the digest of the repaired
    conversation, written as `role:text` lines.

    Rows are read as they stand, so nothing may reorder them after the repair; a text is
    held only until it is hashed.
    """
    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return repaired.mapInArrow(_summaries, f"conv_id {conv_id}, {counts}, audit string, repaired_sha256 string")


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.counts, self.audit, self.hash = conv_id, dict.fromkeys(_COUNTS, 0), [], sha256()
        self.turn = self.role = None
        self.begun = False

    def add(self, turn, fault, given_role, edit, role, text, cost) -> None:
        if edit != INSERT:
            if self.role is not None and self.role[:1] + given_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = given_role
        if turn is not None:
            if self.turn is not None:
                self.counts["gaps"] += max(turn - self.turn - 1, 0)
            self.turn = turn
        if fault:
            self.counts[fault] += 1
        self.counts["cost"] += cost
        self.audit.append(edit)
        if edit != DELETE:
            self.hash.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> tuple:
        return self.conv_id, *self.counts.values(), "".join(self.audit), self.hash.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    current = None

    def pack(done: list[_Summary], conv_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*(s.row() for s in done), strict=True) if done else [()] * len(names)
        types = [conv_type, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        conv_type, done = batch.schema.field("conv_id").type, []
        for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                done += [current] if current else []
                current = _Summary(conv_id)
            current.add(*message)
        yield pack(done, conv_type)
    if current:
        yield pack([current], conv_type)
