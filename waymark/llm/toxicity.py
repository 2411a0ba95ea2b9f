"""A toxicity classifier trained to be insensitive to identity terms.

Abusive text often names its target, so a naive classifier learns to treat mentions of certain
groups as toxic. Counterfactual logit pairing (Garg et al., 2019) mitigates this bias: labelled
sentences are copied with an identity term swapped, and the logit difference is penalised.

The model is a sparse logistic regression on words and their stems. Weights are non-negative, so
benign words cannot offset abusive ones. Spark counts and selects features on a bounded sample, the
small model is fitted on the driver, and executors score each full text without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, sqrt, xxhash64

from waymark.llm.arrays import (
    EncodedWords,
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    iter_text_slices,
)
from waymark.operators.sizing import repartition_if_small
from waymark.sources.scratch import materialize, scratch_scope

# Terms within a group are interchangeable without changing a sentence's toxicity.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "transgender", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "european",
    ),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

THRESHOLD = 0.5

STEM_LENGTHS = range(3, 9)
WORD_END = "$"
MIN_SHARE = 0.4
SHORT_TEXT_LENGTH = 150

# Each swap copies the sentence, so split long ones at the end of the word at 1,000 characters.
SENTENCE_PATTERN = re.compile(r"[^.!?\n]{1,1000}\w*")
PAIRS_PER_BATCH = 1000


class TrainingConfig(NamedTuple):
    """Size limits and regularisation settings for training.

    Up to ``max_examples`` labelled rows, and as many sentence pairs, are sampled by hash. Of the
    ``max_candidates`` features found in the most toxic examples, the ``max_features`` most
    predictive are selected. ``pairing`` is the weight of the mean squared logit difference relative
    to the mean log loss.
    """

    max_examples: int = 20_000
    max_candidates: int = 200_000
    max_features: int = 1024
    pairing: float = 1.0
    l1: float = 0.3
    l2: float = 0.03
    sweeps: int = 40
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract lowercase terms and stems as parallel arrays of word indices and feature names."""
    term_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    terms = term_lists.flatten()
    word_ids = term_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    candidates = [(lengths > 0, pc.binary_join_element_wise(terms, WORD_END, ""))]
    candidates += [
        (lengths >= n, pc.utf8_slice_codeunits(terms, 0, n)) for n in STEM_LENGTHS
    ]
    return (
        np.concatenate([word_ids[mask] for mask, _ in candidates]),
        pa.concat_arrays([names.filter(mask) for mask, names in candidates]),
    )


def _count_features(
    texts: pa.Array, features: pa.Array | None
) -> tuple[pa.ListArray, pa.Array]:
    """Return each text's sparse (``feature`` index, ``value``) entries and the feature vocabulary.

    Values are log-scaled counts. Occurrences are downweighted in long texts, where they are more
    likely to be incidental, but their weight never falls below ``MIN_SHARE``.
    """
    words = EncodedWords.of(texts)
    word_ids, names = _extract_word_features(words.vocabulary)
    features = names.unique() if features is None else features
    feature_ids = pc.index_in(names, features).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(feature_ids >= 0)
    features_by_word = to_list_array(
        feature_ids[in_vocab[np.argsort(word_ids[in_vocab], kind="stable")]],
        lengths_to_offsets(
            np.bincount(word_ids[in_vocab], minlength=len(words.vocabulary))
        ),
    )
    occurrences = features_by_word.take(words.ids)
    rows = words.owners()[occurrences.value_parent_indices().to_numpy()].astype(
        np.int64
    )
    keys, counts = np.unique(
        rows << 32 | occurrences.flatten().to_numpy(), return_counts=True
    )
    length_scale = MIN_SHARE + 2 * SHORT_TEXT_LENGTH / (
        np.diff(words.offsets) + SHORT_TEXT_LENGTH
    )
    values = np.log1p(counts * length_scale[keys >> 32]).astype(np.float32)
    entries = pa.StructArray.from_arrays(
        [keys.astype(np.int32), values], ["feature", "value"]
    )
    return (
        to_list_array(
            entries, lengths_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
        ),
        features,
    )


def _aggregate_feature_stats(
    examples: DataFrame, features: pa.Array | None = None
) -> DataFrame:
    """Count ``total`` and ``toxic`` examples per feature, restricted to ``features`` if given."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for rows, texts in iter_text_slices(batch["text"]):
                entries, names = _count_features(texts, features)
                matrix = _SparseMatrix.of(entries)
                total = np.bincount(matrix.feature, minlength=len(names))
                toxic = np.bincount(
                    matrix.feature[is_toxic[rows][matrix.row]], minlength=len(names)
                )
                counts = pa.record_batch(
                    {"feature": names, "total": total, "toxic": toxic}
                )
                yield counts.filter(total > 0)

    partial_counts = examples.mapInArrow(
        count_batches, "feature string, total long, toxic long"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("total", "toxic"))
    )


def _feature_counts(text_col: str, features: pa.Array) -> Column:
    @arrow_udf("array<struct<feature: int, value: float>>")
    def feature_counts(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            texts, lambda text_slice: _count_features(text_slice, features)[0]
        )

    return feature_counts(text_col)


class _SparseMatrix(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    height: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, counts: pa.ListArray) -> _SparseMatrix:
        feature, value = (column.to_numpy() for column in counts.flatten().flatten())
        return cls(
            len(counts), counts.value_parent_indices().to_numpy(), feature, value
        )

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        keys = np.concatenate(
            [matrix.row << 32 | matrix.feature for matrix in (self, other)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.value, -other.value]))
        return _SparseMatrix(
            self.height, *np.divmod(keys[values != 0], 2**32), values[values != 0]
        )

    def columns(self, num_features: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.feature, kind="stable")
        ends = np.bincount(self.feature, minlength=num_features).cumsum()
        return [
            (self.row[idx], self.value[idx])
            for idx in np.split(order, ends)[:num_features]
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model with an intercept and per-feature weights."""

    intercept: float
    weights: dict[str, float]

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts get the minimum."""
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            matrix = _SparseMatrix.of(_count_features(texts, features)[0])
            weighted_sums = np.bincount(
                matrix.row, matrix.value * weights[matrix.feature], matrix.height
            )
            return pa.array(_sigmoid(intercept + weighted_sums))

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_text_slices(texts, predict_proba)

        return toxicity(text_col)


def generate_counterfactuals(
    texts: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> DataFrame:
    """Generate lowercase (``sentence``, ``swapped``) counterfactual pairs.

    Each identity term in a sentence yields one pair for every other term in its group.
    """
    replacements = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    term_pattern = "|".join(map(re.escape, replacements))

    def iter_pairs(text: str) -> Iterator[tuple[str, str]]:
        for sentence in SENTENCE_PATTERN.findall(text.lower()):
            tokens = re.split(r"(\w+)", sentence)
            for term in replacements.keys() & tokens:
                for replacement in replacements[term]:
                    yield sentence, "".join(
                        replacement if token == term else token for token in tokens
                    )

    def swap_identity_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_term = pc.match_substring_regex(
                batch["text"], rf"(?i)(^|\PL)({term_pattern})($|\PL)"
            )
            for text in batch["text"].filter(has_term):
                for pairs in batched(iter_pairs(text.as_py()), PAIRS_PER_BATCH):
                    yield pa.record_batch(
                        dict(zip(("sentence", "swapped"), zip(*pairs)))
                    )

    return texts.select("text").mapInArrow(
        swap_identity_terms, "sentence string, swapped string"
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, deduplicated to avoid inflating word counts."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.select("text", "toxic").distinct()


def _screen_features(examples: DataFrame, config: TrainingConfig) -> pa.Array:
    """Select the features whose toxicity rate most significantly exceeds the base rate."""
    toxic = col("toxic")

    def get_top_features(stats: DataFrame, score: Column, limit: int) -> pa.Array:
        top = stats.orderBy(score.desc(), "feature").limit(limit).select("feature")
        return top.toArrow()["feature"].cast(pa.string()).combine_chunks()

    toxic_stats = _aggregate_feature_stats(examples.filter(toxic))
    candidates = get_top_features(
        toxic_stats.filter(toxic > 1), toxic, config.max_candidates
    )
    base_rate = examples.agg(avg(toxic.cast("int"))).scalar()
    residual = (toxic - base_rate * col("total")) / sqrt("total")
    candidate_stats = _aggregate_feature_stats(examples, candidates)
    return get_top_features(
        candidate_stats.filter(residual > 0), residual, config.max_features
    )


def _fit_coordinate_descent(
    matrix: _SparseMatrix,
    is_toxic: np.ndarray,
    pair_diffs: _SparseMatrix,
    num_features: int,
    config: TrainingConfig,
) -> tuple[float, np.ndarray]:
    """Minimise the regularised log loss by coordinate descent with damped Newton steps."""
    pairing_weight = 2 * config.pairing * matrix.height / max(pair_diffs.height, 1)
    intercept = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
    weights = np.zeros(num_features)
    logits = np.full(matrix.height, intercept)
    logit_diffs = np.zeros(pair_diffs.height)
    columns = list(zip(matrix.columns(num_features), pair_diffs.columns(num_features)))
    for _ in range(config.sweeps):
        for feature, ((rows, values), (pair_rows, diffs)) in enumerate(columns):
            weight = weights[feature]
            probs = _sigmoid(logits[rows])
            gradient = values @ (probs - is_toxic[rows]) + pairing_weight * (
                diffs @ logit_diffs[pair_rows]
            )
            hessian = values**2 @ (probs * (1 - probs)) + pairing_weight * (
                diffs @ diffs
            )
            newton_step = (gradient + config.l1 + config.l2 * weight) / (
                hessian + config.l2
            )
            if step := max(min(-newton_step, 0.5), -0.5, -weight):
                weights[feature] += step
                logits[rows] += step * values
                logit_diffs[pair_rows] += step * diffs
        probs = _sigmoid(logits)
        step = np.clip((is_toxic - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
        intercept = intercept + step
        logits = logits + step
    return float(intercept), weights


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``documents`` joined to ``labels`` by ``doc_id``, with target ``toxic`` (1 or 0).

    Features come from the text only. Labels with a null or no matching document are ignored. A text
    with conflicting labels counts once per label. With no toxic examples, nothing scores as toxic.
    """
    with scratch_scope(documents.sparkSession):
        examples = repartition_if_small(
            materialize(_sample_examples(documents, labels, config.max_examples))
        )
        features = _screen_features(examples, config)

        def collect_feature_sample(
            df: DataFrame, *text_cols: str
        ) -> dict[str, pa.Array]:
            vectorised = df.withColumn("draw", xxhash64(*df.columns)).withColumns(
                {name: _feature_counts(name, features) for name in text_cols}
            )
            sample = vectorised.orderBy("draw").limit(config.max_examples).toArrow()
            return {name: sample[name].combine_chunks() for name in df.columns}

        labelled = collect_feature_sample(examples, "text")
        counterfactuals = materialize(
            generate_counterfactuals(examples, config.identity_groups)
        )
        pairs = collect_feature_sample(counterfactuals, "sentence", "swapped")
    intercept, weights = _fit_coordinate_descent(
        _SparseMatrix.of(labelled["text"]),
        labelled["toxic"].to_numpy(zero_copy_only=False),
        _SparseMatrix.of(pairs["sentence"]).minus(_SparseMatrix.of(pairs["swapped"])),
        len(features),
        config,
    )
    named_weights = zip(features.to_pylist(), weights.tolist())
    return ToxicityModel(
        intercept, {name: weight for name, weight in named_weights if weight > 0}
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted`` (1 if score >= threshold, else 0).

    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
