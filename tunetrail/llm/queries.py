"""Jobs that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm import bpe, language, licenses, toxicity
from tunetrail.llm.collocations import collocations
from tunetrail.llm.decontaminate import find_benchmark
from tunetrail.llm.html_text import extract_text
from tunetrail.llm.jaccard_join import similar_groups
from tunetrail.llm.line_dedup import remove_repeated_lines
from tunetrail.llm.passage_dedup import remove_repeated_passages
from tunetrail.llm.topk import top_matches
from tunetrail.llm.url_filter import Rule, judge_urls
from tunetrail.plans.workspace import written

URL_RULES = (
    Rule.of("com/", blocks=False),
    Rule.of("example.com/en/", blocks=True),
    Rule.of("www.example.com/en/", blocks=False),
    Rule.of("net/es/", blocks=True),
    Rule.of("net/fr/", blocks=True),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its host and path."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of three quarters of those whose language is known."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out(4, 2)))
    labelled = language.label_languages(docs, model)
    return labelled.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in the part that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs, width=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product, for each hundredth vector of the table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id",
        # floor() of a double gives a long, which infinite and very large values do not fit
        F.transform("embedding", lambda x: x.cast("double") * 1024).alias("vector"),
    )
    small = lambda x: F.abs(x) < 2.0**52
    whole = F.transform("vector", lambda x: F.when(small(x), F.floor(F.when(small(x), x)).cast("double")).otherwise(x))
    vectors = vectors.withColumn("vector", whole)
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages; from a twentieth on it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def train_toxicity(spark: SparkSession, tables_dir: str, max_texts: int = 20_000) -> toxicity.Model:
    """A model of labelled documents, without a fifth of them that is held out.

    At most `max_texts` labels are used, those whose doc_id has the smallest hash.  They are chosen before any
    text is read.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where(~_held_out(5, 0)).where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return toxicity.train(written(docs.join(F.broadcast(labels), "doc_id"), "corpus"), max_texts)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_toxicity(spark, tables_dir))
    return scored.select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without runs of three or more lines that an earlier one holds."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence family."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return licenses.find_licenses(docs, licenses.train(docs))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages of 25 words or more that an earlier one holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
