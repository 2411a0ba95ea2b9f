"""Hybrid recommendation: a weighted blend of collaborative and content-based results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from waymark.operators.joins import union_all
from waymark.operators.ranking import top_n_per_group
from waymark.operators.sizing import partition_by
from waymark.recommend.collaborative import (
    CollaborativeModel,
    fit_collaborative,
    recommend_collaborative,
)
from waymark.recommend.content import (
    ContentModel,
    build_item_profiles,
    recommend_content,
)
from waymark.recommend.interactions import (
    MIN_SUPPORT,
    SupportThresholds,
    aggregate_user_item_pairs,
)
from waymark.recommend.lists import RECOMMENDATION_COLUMNS, LIST_LENGTH, order_by_score
from waymark.session import in_parallel
from waymark.sources.folders import Folder
from waymark.sources.scratch import materialize_all, create_scratch_folder

COLLABORATIVE, CONTENT, HYBRID = METHODS = ("collaborative", "content", "hybrid")

# The component score columns and their weights in the blend.
COMPONENT_SCORE_COLUMNS = ("collab_score", "content_score")
BLEND_WEIGHTS = (0.6, 0.4)

# Each recommender supplies this many times as many candidates as the blend returns.
CANDIDATE_MULTIPLIER = 2


class Recommender(NamedTuple):
    """The fitted models needed to serve every recommendation method."""

    collaborative: CollaborativeModel
    content: ContentModel


def fit_recommender(
    valid_visits: DataFrame,
    attractions: DataFrame,
    users: DataFrame | None = None,
    store: Folder | None = None,
    support: SupportThresholds = MIN_SUPPORT,
) -> Recommender:
    """Fit both models from valid visits and per-attraction aggregates that include name and type.

    See ``fit_collaborative`` for the remaining arguments.
    """
    store = store or create_scratch_folder(valid_visits.sparkSession)

    def fit_from_history() -> tuple[DataFrame, CollaborativeModel]:
        pairs = store.write("history", aggregate_user_item_pairs(valid_visits))
        return pairs, fit_collaborative(pairs, users, store, support, are_pairs=True)

    def write_item_profiles() -> DataFrame:
        return store.write("item_profiles", build_item_profiles(attractions))

    (pairs, collaborative), profiles = in_parallel(
        store.spark, [fit_from_history, write_item_profiles]
    )
    return Recommender(collaborative, ContentModel.of(pairs, profiles))


def normalize_by_max(recs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Divide each score by its group's maximum, if that maximum is positive."""
    score = col("score")
    max_score = col("highest")
    return (
        recs.withColumn("highest", F.max(score).over(Window.partitionBy(*keys)))
        .withColumn("score", when(max_score > 0, score / max_score).otherwise(score))
        .drop("highest")
    )


def blend(
    collaborative_recs: DataFrame,
    content_recs: DataFrame,
    n: int,
    keys: Sequence[str] = ("user_id",),
    weights: tuple[float, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Return the top ``n`` per key by weighted sum of normalized scores. Missing scores are 0."""
    combined = union_all(
        recs.select(*keys, "attraction_id", "score", lit(index).alias("side"))
        for index, recs in enumerate((collaborative_recs, content_recs))
    )
    component_scores = [
        coalesce(F.max(when(col("side") == index, col("score"))), lit(0.0)).alias(
            score_col
        )
        for index, score_col in enumerate(COMPONENT_SCORE_COLUMNS)
    ]
    blended = (
        normalize_by_max(partition_by(combined, *keys), [*keys, "side"])
        .groupBy(*keys, "attraction_id")
        .agg(*component_scores)
        .withColumn(
            "score",
            sum(
                weight * col(score_col)
                for weight, score_col in zip(weights, COMPONENT_SCORE_COLUMNS)
            ),
        )
    )
    top_recs = top_n_per_group(blended, keys, order_by_score(), n)
    return top_recs.select(
        *keys, "ranking", "attraction_id", "score", *COMPONENT_SCORE_COLUMNS
    )


def _generate_blend_candidates(
    model: Recommender, users: DataFrame, n: int
) -> list[DataFrame]:
    actions = [
        lambda: recommend_collaborative(
            model.collaborative, users, CANDIDATE_MULTIPLIER * n
        ),
        lambda: recommend_content(model.content, users, CANDIDATE_MULTIPLIER * n),
    ]
    return in_parallel(users.sparkSession, actions)


def recommend_hybrid(
    model: Recommender,
    users: DataFrame,
    n: int = LIST_LENGTH,
    weights: tuple[float, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Return blended recommendations with both component scores. ``users`` must be deduplicated."""
    return blend(*_generate_blend_candidates(model, users, n), n, weights=weights)


def recommend_all_methods(
    model: Recommender, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each method's results, labelled by ``recommender``. ``users`` must be deduplicated."""
    collaborative_recs, content_recs = materialize_all(
        *_generate_blend_candidates(model, users, n)
    )
    hybrid_recs = blend(collaborative_recs, content_recs, n)
    return union_all(
        recs.filter(col("ranking") <= n).select(
            lit(method).alias("recommender"), *RECOMMENDATION_COLUMNS
        )
        for method, recs in zip(
            METHODS, (collaborative_recs, content_recs, hybrid_recs)
        )
    )
