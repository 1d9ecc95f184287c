"""The operators applied to the tables of a folder, with the settings meant for whole corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.llm.decontamination import benchmark_matches
from climgap.llm.license_scan import license_notices
from climgap.llm.mixing import mix
from climgap.llm.near_duplicates import near_duplicates
from climgap.llm.quality_model import grade_model, graded, ratings_of
from climgap.llm.quality_rules import judged
from climgap.llm.repeated_passages import without_repeats
from climgap.llm.secret_scan import secret_report
from climgap.llm.sharding import shard_documents
from climgap.llm.source_divergence import divergence
from climgap.llm.url_rules import PatternRule, SiteRule, url_verdicts
from climgap.llm.word_pieces import with_pieces

N_SHARDS = 8
URL_RULES = (
    SiteRule("allow", "org/"), SiteRule("block", "example.org/es/"), SiteRule("block", "example.org/en/1"),
    SiteRule("allow", "com/fr/"), SiteRule("block", "com/de/"),
    *(PatternRule("block", p) for p in (
        "||spam-farm.", "||cheap-pills.", "||casino.", "||adserver.", "^online-casino^", "^free-download^", "/ads/*.html")),
)
# Shares of tokens by level; values that are not named weigh 1 beside their siblings.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
# Sources that hold crawled text of any kind; the others are curated.
CRAWLED_SOURCES = ("src0",)
MIX_SHARE = 0.9


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Replace or add the column ``domain``: where a document's source comes from."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("curated"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_verdicts(table(spark, folder, "pages"), URL_RULES)


def document_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken to meet the token shares; scarce sources are read up to four times."""
    return mix(with_domain(table(spark, folder, "documents")), MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, max_epochs=4)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, by a model of the labelled ones."""
    docs = table(spark, folder, "documents")
    return graded(docs, grade_model(docs, ratings_of(table(spark, folder, "labels"))))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a checksum of what is kept."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, decided by its key and the number of shards."""
    return shard_documents(table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes all quality rules."""
    return judged(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number and checksum of every document's word pieces, and a checksum of the text that they give back.

    The model is by default the merged vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return with_pieces(table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "as_library")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return divergence(table(spark, folder, "documents"))
