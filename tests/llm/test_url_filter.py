"""URL verdicts against a plain reading of the rules, and cascades against sets."""

import random

from tunetrail.llm.url_filter import Rule, build_cascade, contains, judge_urls
from pyspark.sql import functions as F

RULES = [Rule.of(*r) for r in [("com/", False), ("example.com/en/", True), ("www.example.com/en/", False), ("net/es/", True), ("b.net", True), ("example.com/", True)]]


def brute(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].translate({c: c + 32 for c in range(65, 91)}), rest[end:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, "block" if best and best.blocks else "allow"


def test_verdicts(spark):
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "a.b.net", "xb.net", "com", "notexample.com", "x.net", "é.net", "", "example.com:80"]
    urls = [f"{s}{h}{p}" for s in ("http://", "https://", "", "//") for h in hosts for p in ("", "/", "/en/", "/en", "/es/a/b?x=/en/#y", "?q=://com/", "#t", "/en/\nz")]
    urls += [None, "", "://", "a://b://c.com/en/"]
    pages = spark.createDataFrame([(k, u, "mine", 1) for k, u in enumerate(urls + urls[:9])], "page_id long, url string, rule string, _k int")
    got = judge_urls(pages, RULES).collect()
    assert [r._k for r in got] == [1] * (len(urls) + 9)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute(r.url), r.url
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_on_its_universe(spark):
    rnd = random.Random(2)
    keys = [f"k{k}" for k in range(20000)]
    listed = set(rnd.sample(keys, 3000)) | {"elsewhere"}
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = build_cascade(sorted(listed), universe)
    assert len(cascade) > 2
    got = universe.select("key", F.get(contains(cascade, F.array("key")), F.lit(0)).alias("inside")).collect()
    assert {r.key for r in got if r.inside} == listed - {"elsewhere"}
    assert build_cascade([], universe) == []


def test_urls_without_a_rule_are_allowed_by_lists_of_any_length(spark):
    urls = [(k, f"https://h{k}.example/{k}") for k in range(40)] + [(40, None)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    for n in (1, 50, 200, 431, 800):
        judged = judge_urls(pages, [Rule.of(f"blocked{k}.test/", blocks=True) for k in range(n)]).collect()
        assert {(r.rule, r.verdict) for r in judged} == {(None, "allow")}


def test_columns_of_any_name_pass(spark):
    pages = spark.createDataFrame([("http://a.b.net/", 1, 2, 3)], "url string, _keys int, keys int, _0 int")
    (got,) = judge_urls(pages, RULES).collect()
    assert (got.url, got._keys, got["keys"], got._0, got.verdict) == ("http://a.b.net/", 1, 2, 3, "block")
