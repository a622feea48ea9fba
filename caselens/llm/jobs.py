"""Runnable corpus jobs: each takes a session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm import (
    collocations, licences, line_dedup, mixing, packing, quality_classifier, quality_rules, sharding, simhash, substring_dedup, top_k, url_filter,
)
from caselens.llm.common import documents

SHARDS = 40
#: Wanted shares of the training tokens by language; sources and topics are evened out.
LANGUAGE_TARGETS = {"lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
#: Parts of the web that are let in or kept out, by host and start of the path.
PAGE_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that earlier text already has."""
    return line_dedup.drop_repeated_lines(documents(spark, root)).select("doc_id", "text", "removed_lines")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 4,096 tokens, sources in proportion."""
    return packing.packed(documents(spark, root), tokenizer or tokenizer_file(), with_ids=False)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier text already has."""
    return substring_dedup.drop_repeated_sentences(documents(spark, root)).select("doc_id", "text", "removed_sentences")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, root))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judged_urls(spark.read.parquet(f"{root}/pages.parquet"), PAGE_RULES)


def mixed_documents(spark: SparkSession, root: str, targets: Mapping[str, Mapping[str, float]] = LANGUAGE_TARGETS) -> DataFrame:
    """Which documents stay so that languages reach their shares, and sources and topics are in balance."""
    return mixing.mixed(documents(spark, root), targets)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judged_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return top_k.top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document; shards differ by one row at most."""
    return sharding.sharded_documents(documents(spark, root), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of them, by a checksum of the id, never trains the model."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train(docs, labels, ~held_out)
    return quality_classifier.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or carries the notice of."""
    return licences.licensed(documents(spark, root))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.collocations(documents(spark, root))
