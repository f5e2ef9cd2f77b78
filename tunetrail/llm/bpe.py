"""Byte-level BPE encoding of a corpus in which each distinct word is encoded once.

Tasks split their texts into words and number each block's distinct words, so a
text becomes a list of numbers in order of position.  Only the blocks' distinct
words are shuffled, dealt by a hash of the word, so that all blocks' copies of a word
meet in one task and are encoded once.  The token ids go back to the blocks, where
every text is put together by position.  Words and ids travel in compressed lists,
one for each block and task, since a row for each word would take several times the space.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetrail.llm.arrays import in_steps
from tunetrail.plans.workspace import new_run_dir

#: Contractions, words, numbers and signs, each with the space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and text bytes from which on a task begins a new block.  A block is held in memory when its texts are put together.
BLOCK_WORDS, BLOCK_BYTES = 250_000, 8 << 20
#: Words whose ids a task remembers; with more, it starts over and encodes some words again.
KNOWN_WORDS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file of lines `base64 id`."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace `text` by `ids` (array of int), the token ids of the whole text.

    Each match of `SPLIT` is encoded separately, without special tokens.  A null
    text has no ids, like an empty one.  Other columns pass through, whatever
    their names; rows may repeat.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]
    row = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.struct(F.lit(0).alias("none"))
    rows = docs.select(row.alias("row"), "text")
    kind = rows.schema["row"].dataType
    parts = T.StructType(
        [T.StructField("row", kind), T.StructField("block", T.LongType()), T.StructField("codes", T.BinaryType()),
         T.StructField("part", T.IntegerType()), T.StructField("words", T.BinaryType())]
    )
    # Block numbers are random, so the split texts are written before they are read twice.
    # Bucketed by block, they need no shuffle to meet their words' ids again.
    spark = docs.sparkSession
    folder, name = new_run_dir(spark, "bpe"), f"bpe_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.mapInArrow(lambda batches: _split(batches, buckets), parts).write
    writer = writer.option("compression", "zstd").option("path", folder)
    writer.bucketBy(buckets, "block").saveAsTable(name, format="parquet")
    split = spark.table(name)
    words = split.where("words is not null").select("block", "part", "codes", "words")
    encoded = words.repartition(buckets, "part").mapInArrow(
        lambda batches: _encode(batches, ranks), "block long, codes binary, sizes binary, ids binary"
    )
    texts = split.where("words is null").select("row", "block", "codes")
    result = T.StructType([T.StructField("row", kind), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    whole = texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_assemble, result)
    return whole.select(*(F.col("row")[c].alias(c) for c in others), "ids")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded` (binary), the bytes that the tokens in `ids` stand for; null ids give no bytes.

    An id outside the vocabulary fails the job.
    """
    tokens = {rank: token for token, rank in ranks.items()}
    columns = [c for c in encoded.columns if c != "decoded"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [b"".join([tokens[i] for i in ids.as_py() or ()]) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], [*columns, "decoded"]
                )

    encoded = encoded.select(*(F.col(f"`{c}`") for c in columns))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(join, schema)


def _split(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    # White space as tiktoken's patterns have it: without the separators U+001C to U+001F.
    find = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
    names = ["row", "block", "codes", "part", "words"]
    kind, known, size, block = None, {}, 0, 0

    def dictionary() -> Iterator[pa.RecordBatch]:
        dealt: dict[int, list[str]] = {}
        for word in known:
            dealt.setdefault(zlib.crc32(word.encode()) % parts, []).append(word)
        for part, words in dealt.items():
            words.sort()  # neighbours are alike, which compresses well
            codes = np.array([known[word] for word in words])
            packed = zlib.compress(json.dumps(words, ensure_ascii=False, separators=(",", ":")).encode())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.array([block]), pa.array([_packed(codes)]), pa.array([part], pa.int32()), pa.array([packed])],
                names,
            )

    for step in in_steps(batches, "text"):
        if kind is None or size > BLOCK_BYTES or len(known) > BLOCK_WORDS:
            yield from dictionary()
            kind, known, size, block = step.column("row").type, {}, 0, uuid.uuid4().int >> 65
        texts = []
        for text in step.column("text").to_pylist():
            codes = [known.setdefault(word, len(known)) for word in find(text or "")]
            texts.append(_planes(np.array(codes, np.uint32)))
        size += step.column("text").nbytes
        n = len(step)
        yield pa.RecordBatch.from_arrays(
            [step.column("row"), pa.array(np.full(n, block)), pa.array(texts, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            names,
        )
    yield from dictionary()


def _planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, which compresses well."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(_planes(numbers))


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    known: dict[str, list[int]] = {}
    for batch in batches:
        for block, codes, packed in zip(*(batch.column(c) for c in ("block", "codes", "words")), strict=True):
            found = []
            for word in json.loads(zlib.decompress(packed.as_py())):
                if word not in known:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    known[word] = encoding.encode_ordinary(word)
                found.append(known[word])
            sizes = np.fromiter(map(len, found), np.uint32, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.as_py()]), pa.array([codes.as_py()]), pa.array([_packed(sizes)]), pa.array([_packed(ids)])],
                ["block", "codes", "sizes", "ids"],
            )


def _assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    read = lambda column: np.concatenate(
        [np.empty(0, np.uint32), *(_numbers(zlib.decompress(x.as_py())) for x in words[column])]
    )
    ids, word_sizes, places = read("ids").astype(np.int32), read("sizes").astype(np.int64), read("codes")
    sizes, starts = np.empty(len(places), np.int64), np.empty(len(places), np.int64)
    sizes[places], starts[places] = word_sizes, np.cumsum(word_sizes) - word_sizes
    found, ends = [np.empty(0, np.int32)], [0]
    for planes in texts["codes"]:
        codes = _numbers(planes.as_py())
        n = sizes[codes]
        before = np.cumsum(n) - n
        found.append(ids[np.repeat(starts[codes] - before, n) + np.arange(n.sum())])
        ends.append(ends[-1] + int(n.sum()))
    values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
    return pa.table({"row": texts["row"], "ids": values})
