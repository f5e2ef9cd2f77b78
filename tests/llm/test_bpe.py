"""Token ids against the tokenizer library on whole texts, and the round trip back to bytes."""

import os
from collections import Counter

import pyarrow as pa
import tiktoken

from tunetrail.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_equals_library_and_round_trip(spark, tables, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 500)
    ranks = bpe.read_ranks(PATH)
    odd = [None, "", " ", "  a", "a  \n\n b's  x ", "it's I'LL we'd''s", "\x1c x\x1f\x1f y", "<|endoftext|>", "٣²½ 12ab", "é🙂\u3000 \u200b日本", "x" * 5000, "don't" * 3]
    texts = odd + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(300).collect()]
    docs = spark.createDataFrame([(k, t, "w", k) for k, t in enumerate(texts)] * 2, "doc_id long, text string, word string, row long")
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    encoding = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert len(got) == 2 * len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert (row.word, row.row) == ("w", row.doc_id)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, bpe.read_ranks(PATH)), bpe.read_ranks(PATH)).collect() == []


def test_long_texts_fill_small_blocks():
    """Invented texts of 20 MB: no block, which one task holds in memory, has much more than 8 MB of them."""
    step = pa.RecordBatch.from_pydict({"row": [{"k": 1}] * 4, "text": ["some words again " * 15_000] * 4})
    texts = [batch for batch in bpe._split(iter([step] * 20), 4) if batch["codes"].null_count == 0 and batch["words"].null_count]
    held = Counter()
    for batch in texts:
        held[batch["block"][0].as_py()] += 255_000 * len(batch)
    assert sum(held.values()) == 80 * 255_000 and max(held.values()) < 10 << 20
