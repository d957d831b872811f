"""Corpus operators over the tables of a folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.llm import (
    decontamination,
    digests,
    exact_dedup,
    hard_negatives,
    language_id,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_alignment,
    token_counts,
    url_rules,
)
from learnpulse.llm.url_rules import Rule

#: Which web addresses may be crawled; the rest is allowed.
CRAWL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 40 equal shards, and their places with a 41st."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), [1.0] * 40)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), CRAWL_RULES)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, by its words."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the labelled good ones, and which are kept."""
    return quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that stand earlier in the corpus."""
    return substring_dedup.repeated_strings(_table(spark, data_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, where every seventh row has the next label.

    Components are scaled to whole numbers, so that scores are exact.
    """
    rows = _table(spark, data_dir, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    return hard_negatives.hard_negatives(rows, "vec_id % 100 = 0")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and its neighbour are."""
    return digests.compare_with_edits(_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), *files)
