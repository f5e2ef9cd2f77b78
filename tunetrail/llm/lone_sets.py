"""Tell sets that may have a similar one from those that hold too much alone.

A similar set holds most of a set's shingles, so a set of which more is found nowhere else has
none.  Tasks pack the shingles of many sets into a block and deal them by their hash, so
that equal ones meet; what stood alone is reported back to its block and counted there.
Packed like this, a shingle takes a few bytes of a shuffle, where a row would take twenty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunetrail.llm.arrays import in_steps, mixed

#: Shingles and sets from which on a task begins a new block; owners are 16-bit numbers within it.
BLOCK_SHINGLES, BLOCK_SETS = 1_000_000, 60_000
#: The hash space is dealt in so many parts.
_PART_BITS = 10


def sets_with_company(
    docs: DataFrame, sets_of: Callable[[pa.Array], Iterable[np.ndarray]], id_of: Callable[[np.ndarray], int], percent: int
) -> DataFrame:
    """The set_id of every set of `docs` (text) that may have a similar one; rows may repeat.

    `sets_of` gives the sorted hashes of each text, `id_of` their set_id.  Hashes are compared in a part of the
    hash space only: what stands alone there is enough to rule a set out, and never rules
    out one that has a partner.  Neither do hashes that are taken for each other.
    """
    top = np.uint64(min((1 << 64) - 1, max(5, 100 - percent) * (1 << 64) // 40))
    dealt = docs.select("text").mapInArrow(
        lambda batches: _dealt(batches, sets_of, id_of, percent, top), "part int, block long, items binary, owners binary"
    )
    alone = dealt.groupBy("part").applyInArrow(_alone, "block long, items binary, owners binary")
    return alone.groupBy("block").applyInArrow(_with_company, "set_id long")


def _dealt(batches: Iterator[pa.RecordBatch], sets_of: Callable, id_of: Callable, percent: int, top: np.uint64) -> Iterator[pa.RecordBatch]:
    """Each part's hashes of a block with their owners, and one row with the block's set_ids and what each may hold alone."""
    seen: set[int] = set()  # copies within a task count once
    held, ids, spare, n = [], [], [], 0

    def block() -> pa.RecordBatch:
        items = np.concatenate(held)
        owners = np.repeat(np.arange(len(held), dtype=np.uint16), [len(x) for x in held])
        parts = (items >> np.uint64(64 - _PART_BITS)).astype(np.int32)
        order = np.argsort(parts, kind="stable")
        items, owners, parts = items[order].astype(np.uint32), owners[order], parts[order]
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        ends = [*starts[1:], len(parts)]
        # The same block always has the same number, so a task may run again.
        number = int(mixed(np.array(ids, np.int64).view(np.uint64).sum(keepdims=True)).view(np.int64)[0])
        return pa.RecordBatch.from_arrays(
            [pa.array([*parts[starts].tolist(), -1 - number % (1 << _PART_BITS)], pa.int32()),
             pa.array([number] * (len(starts) + 1), pa.int64()),
             pa.array([*(items[a:b].tobytes() for a, b in zip(starts, ends, strict=False)), np.array(ids, np.int64).tobytes()], pa.binary()),
             pa.array([*(owners[a:b].tobytes() for a, b in zip(starts, ends, strict=False)), np.array(spare, np.int64).tobytes()], pa.binary())],
            ["part", "block", "items", "owners"],
        )

    for step in in_steps(batches, "text"):
        for items in sets_of(step.column("text")):
            if not len(items) or (key := id_of(items)) in seen:
                continue
            seen.add(key)
            ids.append(key)
            spare.append(len(items) * (100 - percent) // 100)
            held.append(items[: np.searchsorted(items, top)])
            n += len(held[-1])
            if n >= BLOCK_SHINGLES or len(ids) >= BLOCK_SETS:
                yield block()
                held, ids, spare, n = [], [], [], 0
    if ids:
        yield block()


def _alone(rows: pa.Table) -> pa.Table:
    """The owners of hashes that occur once in a part; rows about blocks (part below 0) pass through."""
    if rows["part"][0].as_py() < 0:
        return rows.select(["block", "items", "owners"])
    items = [np.frombuffer(x.as_py(), np.uint32) for x in rows["items"]]
    _, place, count = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    once = np.split(count[place] == 1, np.cumsum([len(x) for x in items])[:-1])
    owners = [np.frombuffer(x.as_py(), np.uint16)[own].tobytes() for x, own in zip(rows["owners"], once, strict=True)]
    return pa.table({"block": rows["block"], "items": pa.nulls(len(owners), pa.binary()), "owners": pa.array(owners, pa.binary())})


def _with_company(rows: pa.Table) -> pa.Table:
    ids, spare, owners = None, None, [np.empty(0, np.uint16)]
    for items, held in zip(rows["items"], rows["owners"], strict=True):
        if items.is_valid:
            ids, spare = np.frombuffer(items.as_py(), np.int64), np.frombuffer(held.as_py(), np.int64)
        else:
            owners.append(np.frombuffer(held.as_py(), np.uint16))
    own = np.bincount(np.concatenate(owners), minlength=len(ids))
    return pa.table({"set_id": ids[own <= spare]})
