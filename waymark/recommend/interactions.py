"""User-item interactions for collaborative filtering: aggregation and minimum-support filters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from waymark.operators.joins import join_lookups
from waymark.operators.sizing import materialize_if_large
from waymark.operators.tallies import mean_rating, aggregate_visits
from waymark.sources.scratch import materialize

USER_ITEM_KEY = ["user_id", "attraction_id"]


class SupportThresholds(NamedTuple):
    """Minimum visit counts for a user and an attraction to be considered active."""

    user: int
    attraction: int


MIN_SUPPORT = SupportThresholds(user=3, attraction=5)


def aggregate_user_item_pairs(valid_visits: DataFrame) -> DataFrame:
    """Aggregate visits per user and attraction, keeping null ids. This feeds all recommenders."""
    return aggregate_visits(valid_visits, *USER_ITEM_KEY)


def get_active_ids(visits: DataFrame, key: str, min_visits: int) -> DataFrame:
    """Return the non-null user or attraction ids with at least ``min_visits`` visits."""
    counts = aggregate_visits(visits.filter(isnotnull(key)), key)
    return counts.filter(col("visit_count") >= min_visits).select(key)


def _filter_by_ids(
    visits: DataFrame, users: DataFrame, attractions: DataFrame
) -> DataFrame:
    filtered = join_lookups(
        visits,
        "left_semi",
        user_id=materialize_if_large(users),
        attraction_id=materialize_if_large(attractions),
    )
    return filtered.select(visits.columns)


def active_interactions(
    visits: DataFrame, support: SupportThresholds = MIN_SUPPORT
) -> DataFrame:
    """Keep raw or aggregated visits whose user and attraction meet ``support`` before filtering."""
    active_users = get_active_ids(visits, "user_id", support.user)
    return _filter_by_ids(
        visits,
        active_users,
        get_active_ids(visits, "attraction_id", support.attraction),
    )


def compute_k_core(
    visits: DataFrame, support: SupportThresholds = MIN_SUPPORT
) -> DataFrame:
    """Return the largest subset of visits in which every user and attraction meets ``support``.

    Dropping users can push attractions below their threshold and vice versa, so pruning repeats
    until convergence. Counts are updated incrementally: each iteration joins only the newly dropped
    ids. The pairs table is compacted whenever a quarter of its visits have been dropped.
    """
    min_visits = dict(zip(USER_ITEM_KEY, support))

    def is_below_support(key: str) -> Column:
        return col("visit_count") < min_visits[key]

    def materialize_counts(key: str, counts: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized counts and the total visits of ids below the threshold."""
        observation = Observation()
        visits_to_drop = F.sum(when(is_below_support(key), col("visit_count"))).alias(
            "leaving"
        )
        materialized = materialize(
            counts.select(key, "visit_count").observe(observation, visits_to_drop)
        )
        return materialized, observation.get["leaving"] or 0

    # Duplicate pairs are rare, so pre-aggregating would need a hash table as large as the input.
    weight = col("visit_count") if "rating_sum" in visits.columns else lit(1)
    active_visits = active_interactions(visits, support)
    pairs = materialize(
        active_visits.select(*USER_ITEM_KEY, weight.alias("visit_count"))
    )
    visit_sum = F.sum("visit_count").alias("visit_count")
    counts, visits_to_drop = {}, {}
    for key in USER_ITEM_KEY:
        counts[key], visits_to_drop[key] = materialize_counts(
            key, pairs.groupBy(key).agg(visit_sum)
        )
    total_visits = pairs.agg(visit_sum).first().visit_count
    dropped_visits = 0
    while any(visits_to_drop.values()):
        key, other_key = sorted(USER_ITEM_KEY, key=visits_to_drop.get, reverse=True)
        dropped_ids = materialize(counts[key].filter(is_below_support(key)))
        dropped_groups = join_lookups(pairs, "left_semi", **{key: dropped_ids}).groupBy(
            other_key
        )
        joined_counts = counts[other_key].join(
            dropped_groups.agg(F.sum("visit_count").alias("lost")), other_key, "left"
        )
        count_update = {"visit_count": col("visit_count") - coalesce("lost", lit(0))}
        dropped_visits += visits_to_drop[key]
        counts[key], visits_to_drop[key] = counts[key].filter(~is_below_support(key)), 0
        counts[other_key], visits_to_drop[other_key] = materialize_counts(
            other_key, joined_counts.withColumns(count_update)
        )
        if 4 * dropped_visits >= total_visits and visits_to_drop[other_key]:
            pairs = materialize(
                _filter_by_ids(pairs, *(counts[id_col] for id_col in USER_ITEM_KEY))
            )
            total_visits = total_visits - dropped_visits
            dropped_visits = 0
    return _filter_by_ids(visits, *(counts[key] for key in USER_ITEM_KEY))


def build_rating_matrix(
    active_visits: DataFrame, is_aggregated: bool = False
) -> DataFrame:
    """Build the rating matrix in long format: the mean rating per user and attraction.

    Set ``is_aggregated`` if the input comes from ``aggregate_user_item_pairs`` to skip aggregation.
    """
    pairs = active_visits if is_aggregated else aggregate_user_item_pairs(active_visits)
    return pairs.select(*USER_ITEM_KEY, mean_rating().alias("avg_rating"))
