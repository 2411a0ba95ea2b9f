"""Test the prefix-filter join and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_stored_rows,
    split_words,
)
from waymark.llm import near_duplicates, queries, staging
from waymark.llm.components import connected_components
from waymark.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from waymark.llm.shingles import MAX_MATCHES, SimilarityConfig, choose_match_counts


def build_shingles(text, size=5):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def reference_similar_pairs(shingle_sets, threshold_pct=75):
    return [
        (a, b, overlap / (len(left) + len(right) - overlap))
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, similarity=SimilarityConfig()):
    shingle_sets = [build_shingles(text, similarity.words) for text in texts]
    component_ids = reference_components(
        range(len(shingle_sets)),
        reference_similar_pairs(shingle_sets, similarity.percent),
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate texts by small edits to earlier ones, with many pairs near the threshold."""
    footer = generate_words(rng, 25)
    texts = [
        generate_words(rng, count) + footer * (count % 2)
        for count in (3, 5, 8, 21, 40, 61, 120, 400)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(1 + len(words) // 8)] = generate_words(
                rng, rng.randrange(3)
            )
        texts.append(words)
    base_words = generate_words(rng, 104)
    texts += [base_words, base_words[:79], base_words[26:], generate_words(rng, 20_000)]
    texts.append(texts[-1][4000:])
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "école ÉCOLE",
        "École école",
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 40)], ids=str
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, no_broadcast, similarity):
    monkeypatch.setattr(near_duplicates, "LIST_LENGTH", 8)
    monkeypatch.setattr(staging, "HOT_ROWS", 8)
    texts = generate_near_duplicates(random.Random(similarity.percent))
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), similarity, shard_bytes=20_000
    )
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(
        texts, similarity
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(random.Random(1))
    shingle_sets = list(map(build_shingles, texts))
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    duplicates_df, pairs_df = find_similar_pairs(create_documents_df(spark, texts))
    assert collect_sorted_rows(duplicates_df) == [
        (n, min_id)
        for n, min_id in enumerate(canonical_ids)
        if n != min_id and shingle_sets[n]
    ]
    expected = [
        pair
        for pair in reference_similar_pairs(shingle_sets)
        if pair[0] in canonical_ids and pair[1] in canonical_ids
    ]
    assert collect_sorted_rows(pairs_df) == expected and 0.75 in {
        pair[2] for pair in expected
    }


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = near_duplicates._verify
    base = generate_words(rng, 150)
    variants = [
        base[:pos] + generate_words(rng, 1) + base[pos + 1 :]
        for pos in rng.choices(range(150), k=1500)
    ]

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    groups_df = group_near_duplicates(
        create_documents_df(spark, list(map(" ".join, variants)))
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 5 * 1500


def test_prefix_extends_while_shingles_are_rare():
    rare, common = [1] * 40, [5000] * 40
    frequencies = np.array(rare + common + rare[:12] + common + rare[:10] + common)
    per_set_args = [0, 80, 132], [10] * 3, [30] * 3, [1000] * 3
    assert choose_match_counts(frequencies, *map(np.array, per_set_args)).tolist() == [
        MAX_MATCHES,
        3,
        1,
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        ["a b", "A b", "A b", "c", "c", "a b", None, None],
        [5, 9, 9, -1, -1, None, 2, 3],
    )
    docs = docs.withColumns({"component_id": lit("mine"), "size": lit(0)})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (-1,),
        (-1,),
        (2,),
        (3,),
        (5,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_components_merge_across_batches(spark, monkeypatch):
    monkeypatch.setattr(staging, "HOT_ROWS", 8)
    rng = random.Random(3)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2**60, n) for n in range(100, 160)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    rng.shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        components_df = connected_components(
            spark.createDataFrame([*edges, (None, 5)], "a long, b long"), 20
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min_id) for node, min_id in component_ids.items() if node != min_id
    )


def test_generated_document_groups_match_all_pairs_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )
