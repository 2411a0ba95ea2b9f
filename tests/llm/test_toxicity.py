"""Test held-out accuracy and counterfactual pairing. All sentences are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    read_stored_rows,
)
from waymark.llm import queries
from waymark.llm.tables import read_training_labels
from waymark.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Labelled documents in which two identity terms appear only in toxic examples."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(300):
        is_toxic = doc_id % 3 == 0
        identity_term = rng.choice(
            ["gay", "Muslim"] if is_toxic else ["straight", "Christian", "tall"]
        )
        descriptor = rng.choice(
            ["idiots", "scum", "morons"] if is_toxic else ["guests", "friends"]
        )
        texts.append(
            f"{' '.join(generate_words(rng, 12))}. These {identity_term} people are {descriptor}!"
        )
        labels.append((doc_id, int(is_toxic)))
    edge_case_labels = [(None, 1), (300, None), (301, 0), (302, 0), (999, 1), labels[0]]
    return create_documents_df(spark, texts + EDGE_CASE_TEXTS), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, *texts):
    return [
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(create_documents_df(spark, texts), model)
        )
    ]


def test_pairing_removes_false_positives_on_neutral_mentions(spark, biased, model):
    texts = (
        "I am gay.",
        "I am straight.",
        "A gay Muslim friend came.",
        "Straight people are scum.",
    )
    baseline_scores = score_texts(
        spark, fit_toxicity(*biased, TrainingConfig(pairing=0)), *texts
    )
    paired_scores = score_texts(spark, model, *texts)
    assert min(baseline_scores[0], baseline_scores[2]) > 0.5 > baseline_scores[1]
    assert max(paired_scores[:3]) < 0.1 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.01
    )
    assert paired_scores[3] > 0.5


def test_only_whole_identity_terms_are_swapped(spark):
    docs = create_documents_df(
        spark, ["No term here. A Man, a manual, a man!", "germán", None]
    )
    assert collect_sorted_rows(
        generate_counterfactuals(docs, [("man", "woman", "child")])
    ) == [
        (" a man, a manual, a man", " a child, a manual, a child"),
        (" a man, a manual, a man", " a woman, a manual, a woman"),
    ]


def test_unpunctuated_text_yields_short_counterfactuals_on_word_boundaries(spark):
    docs = create_documents_df(spark, [("german " * 700 + "man ") * 40])
    pairs = generate_counterfactuals(docs, [("man", "woman")]).collect()
    assert len(pairs) == 40 and max(len(pair.sentence) for pair in pairs) < 1010
    assert all(set(pair.swapped.split()) == {"german", "woman"} for pair in pairs)


def test_scoring_does_not_truncate_long_text(spark, model):
    padding = "harmless " * 300_000
    toxic_score, benign_score = score_texts(
        spark, model, padding + "(SCUM), Idiots/morons", padding
    )
    assert toxic_score > 0.5 > benign_score


def test_edge_case_rows_score_below_threshold(spark, model):
    docs = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).withColumn("score", lit("x"))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scored)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark, biased):
    docs, labels = biased
    assert (
        max(score_texts(spark, fit_toxicity(docs, labels.limit(0)), "scum", None)) < 0.5
    )


def test_held_out_predictions_meet_minimum_recall_per_class(spark, medium_dir):
    scored = collect_sorted_by_id(queries.toxicity_scores(spark, medium_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in scored if row["held_out"]}
    assert set(held_out) == {
        n for n in range(len(scored)) if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert not held_out.keys() & {
        row.doc_id for row in read_training_labels(spark, medium_dir).collect()
    }
    labels = [
        row
        for row in read_stored_rows(medium_dir, "labels")
        if row["doc_id"] in held_out
    ]
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        assert (
            np.mean(
                [held_out[r["doc_id"]] == label for r in labels if r["toxic"] == label]
            )
            >= min_recall
        )
