"""Test repeated-passage removal against a brute-force n-gram count."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, spark_partition_id

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    read_stored_rows,
    split_words,
)
from waymark.llm import census, passages, queries
from waymark.llm.passages import remove_repeated_passages


def reference_remove_passages(texts, window):
    documents = list(map(split_words, texts))
    ngrams_per_doc = [
        [tuple(d[pos : pos + window]) for pos in range(len(d) - window + 1)]
        for d in documents
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    cleaned_docs = []
    for words, ngrams in zip(documents, ngrams_per_doc):
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        cleaned_docs.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return cleaned_docs


def generate_overlapping_texts(rng, window):
    """Generate texts from overlapping excerpts of a few sources, some just under ``window`` words."""
    sources = [generate_words(rng, 4 * window) for _ in range(4)] + [
        ["la"] * 3 * window
    ]
    texts = []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(2 * window)
            length = window + rng.choice([-1, 0, 1, 9, window])
            words += rng.choice(sources)[start : start + length] + generate_words(
                rng, rng.choice([0, 0, 1, 30])
            )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    repeated_passage = generate_words(rng, window)
    return [
        *texts,
        " ".join(repeated_passage + generate_words(rng, 20_000) + repeated_passage),
        " ".join(repeated_passage).upper(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "window, shard_bytes, symbols",
    [(35, 10**9, 10**6), (35, 3000, 500), (3, 9000, 10**6), (1, 10**9, 99)],
)
def test_removed_words_match_reference_regardless_of_sharding(
    spark, monkeypatch, window, shard_bytes, symbols
):
    monkeypatch.setattr(passages, "AUTOMATON_SYMBOLS", symbols)
    texts = generate_overlapping_texts(random.Random(shard_bytes), window)
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window, shard_bytes)
    )
    for row, text, expected_words in zip(
        rows, texts, reference_remove_passages(texts, window), strict=True
    ):
        words = split_words(text)
        assert (split_words(row["text"]), row["n_words"], row["n_removed"]) == (
            expected_words,
            len(words),
            len(words) - len(expected_words),
        )
        for span in reversed(row["removed"]):
            del words[span["start"] : span["end"]]
        assert words == expected_words
        assert row["n_removed"] or row["text"] == text


def test_task_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(census, "SHARDS_PER_TASK", 2)
    monkeypatch.setattr(census, "task_count", lambda spark: 3)
    texts = [f"same words {i:09d}" for i in range(24)]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, texts), window=2, shard_bytes=20
    )
    rows = collect_sorted_by_id(cleaned_df.withColumn("task", spark_partition_id()))
    assert [row["text"] for row in rows] == [text[-9:] for text in texts]
    assert 6 < len({row["task"] for row in rows}) <= 12


def test_preserves_whitespace_and_columns_and_windows_do_not_span_documents(spark):
    texts = [" keep\n\na b  c\tthis\n", "é a\nb c", "x a", "b c y", "p q r", "p q r"]
    docs = create_documents_df(spark, texts, [1, 2, 3, 4, None, None])
    docs = docs.withColumns(
        {"n_words": lit("old"), "shard": lit("s"), "row": array(lit(1))}
    )
    cleaned_df = remove_repeated_passages(docs, window=3)
    assert cleaned_df.columns == [*docs.columns, "n_removed", "removed"]
    assert [row[1] for row in collect_sorted_rows(cleaned_df)] == [
        "",
        "",
        " keep\n\nthis\n",
        "é ",
        "x a",
        "b c y",
    ]
    assert collect_sorted_rows(cleaned_df, "shard", "row") == [("s", [1])] * 6
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_generated_documents_match_ngram_count_reference(spark, medium_dir):
    result_df = queries.repeated_passages(spark, medium_dir)
    expected = reference_remove_passages(
        [row["text"] for row in read_stored_rows(medium_dir, "documents")], 35
    )
    assert [
        (row.n_words - row.n_removed, row.kept_sha256)
        for row in sorted(result_df.collect())
    ] == [
        (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())
        for words in expected
    ]
    # Both passes over the texts reuse the same shuffle exchange.
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
