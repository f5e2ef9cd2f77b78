"""Find benchmark passages in documents by a prefix-filtered join on rare words.

A document that holds a window of an item holds all its words, so it holds the
one that is rarest in the corpus.  Only these words, one for each window, are joined
with the documents' words.  Where one matches, the window's place in the text is
known: it must lie within the text, and its words are compared one by one.
Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of benchmark words up to which these are sent to every task (under 100 MB).
BROADCAST_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of digits, ASCII letters and all characters beyond ASCII; of a null text, none."""
    words = F.split(text, r"[\x00-/:-@\[-`{-\x7F]+", -1)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Add n_words, n_hit and items to `docs` (doc_id, text), replacing columns of these names.

    `benchmark` has (item_id, text).  Each run of `width` words of an item is a
    window; an item of fewer words is one.  A-Z count as a-z.  n_hit counts the words of the
    text that lie in any occurrence of a window; items lists the item_ids with one, as
    sorted strings.  Null texts have no words, and items without words match
    nothing.  An item without item_id counts in n_hit alone.  Rows may repeat in both
    tables; other columns of `docs` pass through.
    """
    key = F.xxhash64("text")
    others = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    docs = docs.select(*(F.col(f"`{c}`") for c in others))
    texts = docs.where("text is not null").select("doc_id", key.alias("key"), split_words(F.col("text")).alias("words"))
    rare = _rarest_words(texts, benchmark, width)
    words = texts.select("doc_id", "key", "words", F.posexplode("words").alias("at", "word"))
    met = words.withColumn("h", F.xxhash64(F.lower("word"))).join(rare, "h")
    # The part of the text that the item's windows around the rare word would cover.
    begin = F.col("at") - F.col("place") + F.col("first")
    skipped = F.greatest(F.lit(0), -begin)
    piece = F.slice("words", begin + skipped + 1, F.col("last") - F.col("first") + F.col("size") - skipped)
    near = met.where(begin + F.col("last") - F.col("first") >= 0).where(begin + F.col("size") <= F.size("words")).select(
        "doc_id", "key", "item_id", "first", "last", "size", "item_words", skipped.alias("skipped"), begin.alias("begin"),
        F.transform(piece, lambda w: F.translate(w, _UPPER, _LOWER)).alias("piece"),
    )
    same = lambda s: F.slice("piece", s - F.col("first") - F.col("skipped") + 1, F.col("size")) == F.slice("item_words", s + 1, F.col("size"))
    starts = F.filter(F.sequence(F.col("first") + F.col("skipped"), "last"), same)
    covered = F.flatten(
        F.transform(starts, lambda s: F.sequence(F.col("begin") + s - F.col("first"), F.col("begin") + s - F.col("first") + F.col("size") - 1))
    )
    hits = (
        near.where(F.col("first") + F.col("skipped") <= F.col("last"))
        .select("doc_id", "key", F.array_distinct(covered).alias("covered"), F.col("item_id").cast("string").alias("item"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"))
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.when(F.size("covered") > 0, F.col("item")))).alias("items"),
        )
    )
    text_key = next(name for n in range(len(others) + 1) if (name := f"text_key{n}") not in others)
    joined = docs.withColumns({"n_words": F.size(split_words(F.col("text"))).cast("long"), text_key: key}).alias("d").join(
        hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h._doc")) & (F.col(f"d.{text_key}") == F.col("h._key")), "left"
    )
    return joined.select(
        *(F.col(f"d.`{c}`") for c in others), "d.n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
    )


def _rarest_words(texts: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """For each item the words that are the rarest of a window, with the range of these windows' starts."""
    items = (
        benchmark.select("item_id", split_words(F.translate("text", _UPPER, _LOWER)).alias("item_words"))
        .where(F.size("item_words") > 0).distinct()
    )
    own = items.select("item_id", "item_words", F.posexplode("item_words").alias("place", "word"))
    own = own.withColumn("h", F.xxhash64(F.lower("word"))).checkpoint()
    small = (lambda df: F.broadcast(df)) if own.count() <= BROADCAST_ROWS else (lambda df: df)
    counts = (
        texts.select(F.explode("words").alias("word")).select(F.xxhash64(F.lower("word")).alias("h"))
        .join(small(own.select("h").distinct()), "h", "left_semi").groupBy("h").agg(F.count("*").alias("n"))
    )
    ranked = own.join(counts, "h").groupBy("item_id", "item_words").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "h"))).alias("ranked")
    )
    # Words that no document holds are missing here, and so are the windows with such a word.
    size = F.least(F.size("item_words"), F.lit(width))
    window = ranked.where(F.size("ranked") >= size).withColumn("size", size).select(
        "item_id", "item_words", "size", "ranked", F.explode(F.sequence(F.lit(0), F.size("item_words") - size)).alias("start")
    )
    inside = F.filter("ranked", lambda r: (r["place"] >= F.col("start")) & (r["place"] < F.col("start") + F.col("size")))
    rarest = F.array_min(F.transform(inside, lambda r: F.struct(r["n"], r["place"], r["h"])))
    chosen = window.where(F.size(inside) == F.col("size")).select("item_id", "item_words", "size", "start", rarest.alias("r"))
    # Windows with the same rarest word lie next to each other, so a range holds them.
    found = chosen.groupBy("item_id", "item_words", "size", F.col("r.h").alias("h"), F.col("r.place").alias("place")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    return small(found.checkpoint())
