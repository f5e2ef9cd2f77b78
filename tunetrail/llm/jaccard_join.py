"""Group documents whose word shingle sets are nearly equal, without losing a link.

Two documents link when 100 * |A n B| >= percent * |A u B|.  The join runs in
four steps, none of which compares all pairs:

1. Candidates.  Sets that hold too many shingles alone have no partner and are left out.
   Of the others, each sends its rarest shingles, so many that two similar sets
   have one of them in common; sets that share one may be similar.  Passages that many
   texts quote are not rare, so they make no candidates.
2. Bitmaps.  Bit counts of hashed bitmaps bound each overlap from above.  They take little room
   beside the sets, so they are compared first, and only sets with a possible partner move on.
3. Tiles.  Each connected group of candidates goes to one task, or is dealt
   over several when it is large.  There, sets are sorted by size, and bitmaps are compared again.
4. Only pairs that pass the bound, and that no chain of links joins yet, are
   intersected as sorted arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.llm.arrays import in_steps, mixed, shingle_hashes, word_hashes
from tunetrail.llm.bits import bit_table, listed
from tunetrail.llm.lone_sets import sets_with_company
from tunetrail.operators.components import components
from tunetrail.plans.workspace import written

#: Shingles and sets that one tile holds at most, unless a single set is larger.
TILE_SHINGLES, TILE_SETS = 2_000_000, 4096
_BITS = 1024
#: Sets of a group whose bitmaps one task compares; larger groups go to the tiles whole.
BITMAP_SETS = 1 << 14
#: Shingles are counted in 2**_COUNT_BITS counters, by the first bits of their hash.
_COUNT_BITS = 23


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), one row for each row of `docs` (doc_id, text).

    n_shingles counts the distinct shingles of `width` words; a text of fewer
    words is one shingle.  component_id is the smallest doc_id that links reach,
    the document's own included.  Texts that are null or have no word link with
    nothing.  Rows that repeat a doc_id are judged each by its own text.  Other
    columns of `docs` are ignored.
    """
    return _placed(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def later_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The (doc_id, text_key) of all texts but one of each group that `similar_groups` finds.

    text_key is xxhash64 of the text.  The one left out has the smallest doc_id, then hash; null
    doc_ids come last.
    """
    return _placed(docs, width, percent).where("not is_first").select("doc_id", "text_key").distinct()


def _placed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = written(docs.mapInArrow(
        lambda batches: _describe(batches, width),
        "doc_id long, text_key long, n_shingles long, set_id long",
    ), "corpus")
    company = sets_with_company(docs, lambda texts: _sets(texts, width), _set_id, percent)
    one = F.min(F.struct("text_key", "doc_id", "n_shingles")).alias("one")
    kept = sets.join(company, "set_id", "left_semi").groupBy("set_id").agg(one).select("set_id", "one.*")
    kept = written(kept, "corpus")
    shingles = written(_members(docs, kept, width), "corpus")
    ranks = _ranks(shingles)
    signatures = shingles.mapInArrow(
        lambda batches: _signatures(batches, ranks, percent), "signature long, set_id long, via long"
    )
    lowest = F.min("set_id").over(Window.partitionBy("signature"))
    candidates = components(signatures.select(F.coalesce("via", lowest).alias("a"), F.col("set_id").alias("b")))
    wanted = written(
        candidates.withColumnRenamed("node", "set_id").join(kept, "set_id").select("label", "set_id", "n_shingles"), "corpus"
    )
    wanted = written(_with_partners(wanted, shingles.select("set_id", "bits"), percent), "corpus")
    needed = bit_table(wanted.select(F.col("set_id").alias("h")))
    moved = shingles.select("set_id", "shingles").mapInArrow(lambda batches: _needed(batches, needed), "set_id long, shingles binary")
    links = similar_links(wanted, lambda rows: rows.select("label", "set_id").join(moved, "set_id"), percent)
    groups = components(links).select(F.col("node").alias("set_id"), "label")
    placed = sets.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    lowest = placed.where("label is not null").groupBy("label").agg(F.min(order).alias("lowest"))
    return placed.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest.doc_id", "doc_id").alias("component_id"),
        "text_key", F.coalesce(order == F.col("lowest"), F.lit(True)).alias("is_first"),
    )


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, starts = word_hashes(column)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        yield np.unique(shingle_hashes(words[a:b], width))


def _set_id(items: np.ndarray) -> int:
    return int(mixed(mixed(items).sum(keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        sizes, ids = [], []
        for items in _sets(step.column("text"), width):
            sizes.append(len(items))
            ids.append(_set_id(items) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [step.column("doc_id"), step.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
            ["doc_id", "text_key", "n_shingles", "set_id"],
        )


def _ranks(shingles: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, on a scale of logarithms."""
    size = 1 << 16

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.uint32)
        for batch in batches:
            for items in batch.column("shingles"):
                np.add.at(counts, np.frombuffer(items.as_py(), np.uint64) >> np.uint64(64 - _COUNT_BITS), 1)
        for part, held in enumerate(counts.reshape(-1, size)):
            if held.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([held.tobytes()])], ["part", "counts"])

    def ranked(rows: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for counts in rows["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint32)
        ranks = (8 * np.log2(np.maximum(total, 1))).clip(0, 255).astype(np.uint8)
        return pa.table({"part": rows["part"][:1], "ranks": pa.array([ranks.tobytes()])})

    parts = shingles.select("shingles").mapInArrow(counted, "part int, counts binary")
    table = np.zeros(1 << _COUNT_BITS, np.uint8).reshape(-1, size)
    for part, ranks in parts.groupBy("part").applyInArrow(ranked, "part int, ranks binary").collect():
        table[part] = np.frombuffer(ranks, np.uint8)
    return table.reshape(-1)


def _rarest(items: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that a similar set has one of them among its own.

    Similar sets share at least `percent` of each one's shingles.  Of all shingles in one order, the first
    that both hold has at most the others before it.  That holds for any order that is the same for all sets.
    """
    n = len(items) * (100 - percent) // 100 + 1
    return items[np.lexsort((items, ranks[items >> np.uint64(64 - _COUNT_BITS)]))[:n]]


def _signatures(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, percent: int, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """One set for each signature of a task, and links through `via` to the others that have it there.

    So a signature that very many sets share crosses the shuffle a few times for each task.
    """
    found, ids, n = [], [], 0

    def reduced() -> pa.RecordBatch:
        signatures, sets = np.concatenate([np.empty(0, np.uint64), *found]), np.concatenate([np.empty(0, np.int64), *ids])
        order = np.lexsort((sets, signatures))
        signatures, sets = signatures[order], sets[order]
        new = np.ones(len(sets), bool)
        new[1:] = signatures[1:] != signatures[:-1]
        low = sets[new][np.cumsum(new) - 1]
        links = mixed(low.view(np.uint64) * np.uint64(3) + sets.view(np.uint64))
        keys, first = np.unique(links[~new], return_index=True)
        none = pa.nulls(int(new.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([signatures[new], keys]).view(np.int64)), pa.array(np.concatenate([sets[new], sets[~new][first]])),
             pa.concat_arrays([none, pa.array(low[~new][first])])],
            ["signature", "set_id", "via"],
        )

    for batch in batches:
        for key, items in zip(batch.column("set_id").to_pylist(), batch.column("shingles"), strict=True):
            found.append(_rarest(np.frombuffer(items.as_py(), np.uint64), ranks, percent))
            ids.append(np.full(len(found[-1]), key))
            n += len(found[-1])
        if n >= size:
            yield reduced()
            found, ids, n = [], [], 0
    yield reduced()


def similar_links(
    wanted: DataFrame, shingled: Callable[[DataFrame], DataFrame], percent: int, known: DataFrame | None = None
) -> DataFrame:
    """Links (a, b) that join all sets of a group of candidates that are connected by similarity.

    `wanted` (label, set_id, n_shingles) lists each group's sets; a set may be in several groups.
    `shingled` adds to rows of it the sets' sorted hashes as `shingles` (binary).  `known` links are
    returned too, and spare comparisons.
    """
    if not _tiles(wanted).where("tiles > 1").isEmpty():
        wanted = written(_without_lone(wanted, shingled(wanted), percent), "corpus")
    sizes = _tiles(wanted)
    members = shingled(wanted).join(sizes, "label")
    forest = lambda rows: rows.groupBy("label", "tile").applyInArrow(
        lambda table: _forest(table, percent), "a long, b long"
    )
    dealt = lambda rows, salt: rows.select(
        "label", F.pmod(F.xxhash64("set_id", F.lit(salt)), "tiles").alias("tile"), "set_id", "shingles",
        F.lit(True).alias("tested"),
    )
    links = forest(dealt(members, 0))
    links = written(links if known is None else links.unionByName(known), "corpus")
    large = written(sizes.where("tiles > 1"), "corpus")
    if large.isEmpty():
        return links
    # A large group of true copies grows together when it is dealt twice; what is then
    # still apart from its group's largest part meets all tiles of the group.
    hot = members.join(large.select("label"), "label", "left_semi")
    links = written(links.unionByName(forest(dealt(hot, 1))), "corpus")
    parts = components(links).select(F.col("node").alias("set_id"), F.col("label").alias("part"))
    hot_sets = wanted.join(large, "label").join(parts, "set_id", "left")
    hot_sets = hot_sets.withColumn("part", F.coalesce("part", "set_id"))
    main = hot_sets.groupBy("label", "part").count().groupBy("label").agg(F.max_by("part", "count").alias("main"))
    apart = written(hot_sets.join(main, "label").where("part != main").select("label", "set_id", "n_shingles"), "corpus")
    blocks = apart.groupBy("label").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_SETS)).alias("blocks")
    )
    hot = hot.join(blocks, "label")
    tile = F.pmod(F.xxhash64("set_id", F.lit(0)), "tiles")
    block = F.pmod(F.xxhash64("set_id", F.lit(1)), "blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    still = hot.withColumn("tile", tile).withColumn("block", every("blocks")).withColumn("tested", F.lit(False))
    moved = (
        hot.join(apart.select("label", "set_id"), ["label", "set_id"], "left_semi")
        .withColumn("block", block).withColumn("tile", every("tiles")).withColumn("tested", F.lit(True))
    )
    met = still.unionByName(moved).withColumn("tile", F.col("tile") * F.col("blocks") + F.col("block"))
    return links.unionByName(forest(met.select("label", "tile", "set_id", "shingles", "tested")))


def _tiles(wanted: DataFrame) -> DataFrame:
    """How many tiles each group of candidates needs."""
    return wanted.groupBy("label").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_SETS)
        ).alias("tiles")
    )


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The sorted hashes and the bitmap (set_id, shingles, bits) of each wanted set, from one text that has them.

    Texts are told by a bit table, so that no set is moved to be looked up in the list of wanted ones.  It lets a few
    other texts through.  What they add are repeated sets, and candidates that are not wanted.
    """
    needed = bit_table(wanted.select(F.xxhash64("text_key", F.col("doc_id").cast("long")).alias("h")))
    texts = docs.select("text", F.xxhash64("text_key", F.col("doc_id").cast("long")).alias("h"))
    return texts.mapInArrow(lambda batches: _shingled(batches, needed, width), "set_id long, shingles binary, bits binary")


def _needed(batches: Iterator[pa.RecordBatch], needed: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(listed(needed, batch.column("set_id").to_numpy().view(np.uint64))))


def _with_partners(wanted: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Leave out sets whose bitmaps (set_id, bits) show that no other set of their group is similar."""
    large = wanted.groupBy("label").count().where(F.col("count") > BITMAP_SETS).select("label")
    columns = "label long, set_id long, n_shingles long"
    compared = wanted.join(large, "label", "left_anti").join(bitmaps, "set_id").groupBy("label").applyInArrow(
        lambda table: _partners(table, percent), columns
    )
    return compared.unionByName(wanted.join(large, "label", "left_semi"))


def _partners(table: pa.Table, percent: int) -> pa.Table:
    _, first = np.unique(table["set_id"].to_numpy(), return_index=True)
    table = table.take(pa.array(first)).sort_by("n_shingles")
    size = table["n_shingles"].to_numpy()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(size), -1)
    reach = np.searchsorted(size, size * 100 // percent, "right")
    found = np.zeros(len(size), bool)
    for i in range(len(size)):
        near = np.arange(i + 1, reach[i])
        if found[i]:
            near = near[~found[near]]
        near = _possible(i, near, bits, size, percent)
        found[near] = True
        found[i] |= len(near) > 0
    return table.select(["label", "set_id", "n_shingles"]).filter(pa.array(found))


def _without_lone(wanted: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Leave out sets with so many shingles of their own that no other set can be similar.

    A similar set holds at least `percent` of a set's shingles.  Texts that merely
    quote the same passages end here, before they make a group large.  Shingles are
    counted in a part of the hash space only: what stands alone there is enough to
    rule a set out, and never rules out one that has a partner.
    """
    top = np.uint64(min((1 << 64) - 1, (100 - percent) * (1 << 64) // 40))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                held = [np.frombuffer(x.as_py(), np.uint64) for x in part.column("shingles")]
                held = [items[: np.searchsorted(items, top)] for items in held]
                keys = np.repeat(part.column("set_id").to_numpy(), [len(items) for items in held])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(held).view(np.int64)), pa.array(keys)], ["shingle", "set_id"]
                )

    holders = members.select("set_id", "shingles").mapInArrow(spread, "shingle long, set_id long")
    holders = holders.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z"))
    own = holders.where("a = z").groupBy(F.col("a").alias("set_id")).agg(F.count("*").alias("own"))
    lone = own.join(wanted.select("set_id", "n_shingles"), "set_id")
    lone = lone.where(F.col("own") * 100 > F.col("n_shingles") * (100 - percent))
    return wanted.join(lone.select("set_id"), "set_id", "left_anti").select(wanted.columns)


def _shingled(batches: Iterator[pa.RecordBatch], needed: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    for step in in_steps(batches, "text"):
        step = step.filter(pa.array(listed(needed, step.column("h").to_numpy().view(np.uint64))))
        items = list(_sets(step.column("text"), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(_set_id, items), pa.int64()), pa.array([x.tobytes() for x in items], pa.binary()),
             pa.array([_bitmap(x).tobytes() for x in items], pa.binary())],
            ["set_id", "shingles", "bits"],
        )


def _bitmap(items: np.ndarray) -> np.ndarray:
    flags = np.zeros(_BITS, bool)
    flags[items % np.uint64(_BITS)] = True
    return np.packbits(flags).view(np.uint64)


def _possible(i: int, near: np.ndarray, bits: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Those of the sets `near` that may be similar to set `i`, as far as their bitmaps tell."""
    others = bits[near]
    bound = np.minimum(
        size[i] - np.bitwise_count(bits[i] & ~others).sum(axis=1, dtype=np.int64),
        size[near] - np.bitwise_count(others & ~bits[i]).sum(axis=1, dtype=np.int64),
    )
    return near[bound * (100 + percent) >= percent * (size[i] + size[near])]


def _forest(table: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of a tile that join all its connected sets; pairs without a tested set are left out."""
    rows: dict[int, tuple[bytes, bool]] = {}
    for key, items, tested in zip(*(table.column(c).to_pylist() for c in ("set_id", "shingles", "tested")), strict=True):
        rows[key] = items, tested or rows.get(key, (b"", False))[1]
    ordered = sorted(rows.items(), key=lambda row: (len(row[1][0]), row[0]))
    sets = [np.frombuffer(row[1][0], np.uint64) for row in ordered]
    tested = np.array([row[1][1] for row in ordered], bool)
    size = np.array([len(x) for x in sets])
    bits = np.array([_bitmap(items) for items in sets])
    reach = np.searchsorted(size, size * 100 // percent, "right")
    part = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        near = np.arange(i + 1, reach[i])
        near = near[(part[near] != part[i]) & (tested[near] | tested[i])]
        if not len(near):
            continue
        for j in _possible(i, near, bits, size, percent):
            if part[i] == part[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                links.append((ordered[i][0], ordered[j][0]))
                part[part == part[j]] = part[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
