"""Allow or block URLs by rules held in cascades of Bloom filters.

A cascade's first filter holds the listed keys.  The second holds the keys
of the corpus that the first one lets through by mistake, the third the listed
keys that the second lets through, and so on until no mistake is left.
Membership is then exact for every key of the corpus, with a few bits for each
listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.llm.arrays import mixed

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A host, which stands for its subdomains too, and the start of a path; written one after the other."""

    host: str
    path: str
    blocks: bool

    @classmethod
    def of(cls, text: str, blocks: bool) -> Rule:
        host, slash, path = text.partition("/")
        return cls(host, slash + path, blocks)


class Filter(NamedTuple):
    bits: np.ndarray
    size: int
    probes: int


def url_host(url: Column) -> Column:
    """What stands after the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_filter_mb: int = 256) -> DataFrame:
    """Add host, path, rule and verdict to `pages` (url), replacing columns of these names.

    A rule fits if the URL's host is the rule's or a subdomain of it and the URL's path
    starts with the rule's.  The longest fitting rule (host and path
    together; of equal ones that with the longer host) gives the verdict,
    `allow` or `block`.  Without one, rule is null and the URL is allowed, as
    no list names it.  A null URL or one without `://` has an empty host and path
    and fits no rule.  Rows may repeat.

    Filters that need more than `max_filter_mb` raise an error, as every
    task holds them.
    """
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    carried = [F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(kept)]  # names of our own, clear of any column's
    judged = pages.select(*carried, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    spots = [
        F.struct(
            (F.length(h := F.substring_index("host", ".", -labels)) + F.least(F.length("path"), F.lit(n))).alias("size"),
            F.length(h).alias("host_size"), F.concat(h, F.substring("path", 1, n)).alias("key"),
        )
        for labels, n in shapes
    ]
    keys = F.sort_array(F.array_distinct(F.array(*spots)), False)["key"] if spots else F.array().cast("array<string>")
    universe = judged.select(F.explode(keys).alias("key")).distinct()
    listed = build_cascade([r.host + r.path for r in rules], universe, max_filter_mb)
    blocked = build_cascade([r.host + r.path for r in rules if r.blocks], universe, max_filter_mb)
    rule = F.get("keys", F.array_position(contains(listed, F.col("keys")), True).cast("int") - 1)
    verdict = F.when(F.get(contains(blocked, F.array("rule")), F.lit(0)), "block").otherwise("allow")
    return (
        judged.withColumn("keys", keys).withColumn("rule", rule)
        .select(*(F.col(f"_{k}").alias(c) for k, c in enumerate(kept)), "host", "path", "rule", verdict.alias("verdict"))
    )


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def build_cascade(listed: Sequence[str], universe: DataFrame, max_filter_mb: int = 256) -> list[Filter]:
    """Filters that tell the `listed` keys from all others in `universe` (key: string, distinct).

    Membership is exact for these two sets; other keys may be taken for either.
    """
    spark = universe.sparkSession
    own = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string").withColumn("listed", F.lit(True))
    hashes = [h.alias(name) for h, name in zip(_hashes(F.col("key")), ("h", "g"), strict=True)]
    labelled = (
        universe.where("key is not null").select("key", F.lit(False).alias("listed")).unionByName(own)
        .groupBy("key").agg(F.max("listed").alias("listed")).select(*hashes, "listed").checkpoint()
    )
    held, others = labelled.where("listed"), labelled.where("not listed")
    filters: list[Filter] = []
    n, rest = held.count(), others.count()
    while n:
        rate = min(0.5, n / max(rest, 1)) if not filters else 0.5
        probes = max(1, round(-math.log2(rate)))
        size = 64 * math.ceil(n * probes / math.log(2) / 64)
        if sum(f.size for f in filters) + size > max_filter_mb * 8e6:
            raise ValueError(f"the filters of {len(listed)} keys need more than {max_filter_mb} MB")
        filters.append(_filled(held, len(filters), size, probes))
        held, others = others.where(_passes(filters[-1], len(filters) - 1)(F.col("h"), F.col("g"))), held
        n = held.count()
    return filters


def _slots(h: np.ndarray, g: np.ndarray, level: int, size: int, probes: int) -> np.ndarray:
    h = mixed(h.astype(np.int64).view(np.uint64) + np.uint64(level))
    g = mixed(g.astype(np.int64).view(np.uint64) ^ np.uint64(level))
    return (h[:, None] + np.arange(probes, dtype=np.uint64) * g[:, None]) % np.uint64(size)


def _filled(keys: DataFrame, level: int, size: int, probes: int) -> Filter:
    """A filter of `keys`: tasks send the bits they set as 64-bit words, equal words combine on the way."""

    def words(batches):
        for batch in batches:
            slots = np.unique(_slots(batch["h"].to_numpy(), batch["g"].to_numpy(), level, size, probes))
            bits = np.uint64(1) << (slots % np.uint64(64))
            yield pd.DataFrame({"word": (slots // np.uint64(64)).astype(np.int64), "bits": bits.view(np.int64)})

    rows = keys.select("h", "g").mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found = rows.toPandas()
    filled = np.zeros(size // 64, np.int64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Filter(filled.view(np.uint64), size, probes)


def _hit(one: Filter, level: int, h: np.ndarray, g: np.ndarray) -> np.ndarray:
    slots = _slots(h, g, level, one.size, one.probes)
    return ((one.bits[slots // np.uint64(64)] >> (slots % np.uint64(64))) & np.uint64(1)).all(axis=1)


def _passes(one: Filter, level: int):
    @F.pandas_udf("boolean")
    def passes(h: pd.Series, g: pd.Series) -> pd.Series:
        return pd.Series(_hit(one, level, h.to_numpy(), g.to_numpy()))

    return passes


def contains(filters: list[Filter], keys: Column) -> Column:
    """For each of `keys` (array of string) whether it is listed; null keys are not."""

    @F.pandas_udf("array<boolean>")
    def test(h: pd.Series, g: pd.Series) -> pd.Series:
        sizes = h.map(len).to_numpy()
        flat = [np.concatenate(x.to_list()).astype(np.int64) if sizes.sum() else np.empty(0, np.int64) for x in (h, g)]
        inside, open_ = np.zeros(len(flat[0]), bool), np.arange(len(flat[0]))
        for level, one in enumerate(filters):
            hit = _hit(one, level, flat[0][open_], flat[1][open_])
            inside[open_[hit]] = level % 2 == 0
            open_ = open_[hit]
        return pd.Series(np.split(inside, np.cumsum(sizes)[:-1]))

    found = test(F.transform(keys, lambda k: _hashes(k)[0]), F.transform(keys, lambda k: _hashes(k)[1]))
    return F.zip_with(found, keys, lambda hit, key: hit & key.isNotNull())
