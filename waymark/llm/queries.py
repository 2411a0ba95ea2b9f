"""Named queries, each applying one operator to a full table in a raw data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, size, trim

from waymark.llm import packing, quality, subwords, toxicity, urls
from waymark.llm.expressions import or_empty, sha256
from waymark.llm.near_duplicates import group_near_duplicates
from waymark.llm.passages import remove_repeated_passages
from waymark.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
)

URL_RULES = (
    urls.ListRule("net", "/", urls.BLOCK),
    urls.ListRule("example.net", "/en/", urls.ALLOW),
    urls.ListRule("example.com", "/de/", urls.BLOCK),
    urls.ListRule("org", "/fr/", urls.ALLOW),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    documents = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages, URL_RULES, urls.mine_rules(urls.assign_weak_labels(pages, URL_RULES))
    )


def subword_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return subwords.encode_documents(
        documents, subwords.compile_model(), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha256("decoded").alias("decoded_sha256"),
        (col("decoded") == or_empty("text")).alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of the deduplicated text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    # Skip single spaces: they make up nearly all whitespace and need no replacement.
    single_spaced = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha256(single_spaced).alias("kept_sha256")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.plan_sequences(read_documents(spark, data_dir))
