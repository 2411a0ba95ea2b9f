"""Content-based filtering: recommend attractions similar to those a user has rated."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sqrt

from waymark.functions.numbers import rank_key, ratio_or_zero
from waymark.functions.ratings import MAX_RATING
from waymark.operators.encoding import apply_encoding, fit_vocabularies, minmax_scale
from waymark.operators.joins import join_lookups
from waymark.operators.ranking import top_n_per_group
from waymark.operators.sizing import materialize_if_large
from waymark.operators.tallies import to_entity_stats
from waymark.recommend.interactions import USER_ITEM_KEY
from waymark.recommend.lists import (
    LIST_LENGTH,
    cold_start_recommend,
    exclude_visited,
    rank_top_n,
)
from waymark.recommend.vector_search import top_dot_products

PROFILE_VECTOR_COLUMNS = ("type_code", "scaled_visits", "scaled_rating")


class ContentModel(NamedTuple):
    """Visit aggregates per known user and attraction, and the materialized item profiles."""

    history: DataFrame
    profiles: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame, profiles: DataFrame) -> ContentModel:
        """Build the model from ``aggregate_user_item_pairs`` output, dropping null-id rows."""
        return cls(pairs.dropna(subset=USER_ITEM_KEY), profiles)


def build_item_profiles(attractions: DataFrame) -> DataFrame:
    """Build a profile per visited attraction: type code, scaled visit count and scaled mean rating.

    ``attractions`` holds visit aggregates per attraction, with its name and type. Visit count and
    mean rating are min-max scaled to 0-1; the type code is not scaled.
    """
    stats = materialize_if_large(
        to_entity_stats(attractions, "attraction").drop("attraction_address")
    )
    type_labels = stats.select(
        lit("attraction_type").alias("column_name"),
        col("attraction_type").alias("label"),
    )
    scaled = minmax_scale(
        stats,
        scaled_visits="attraction_visit_count",
        scaled_rating="attraction_avg_rating",
    )
    vocabulary = materialize_if_large(fit_vocabularies(type_labels.distinct()))
    return apply_encoding(scaled, vocabulary, ["attraction_type"]).select(
        "attraction_id",
        "attraction_name",
        "attraction_type",
        "attraction_visit_count",
        "attraction_avg_rating",
        col("attraction_type_encoded").alias("type_code"),
        "scaled_visits",
        "scaled_rating",
    )


def unit_vector() -> Column:
    """L2-normalize a profile so dot products are cosine similarities. Zero vectors stay zero."""
    components = [col(name).cast("double") for name in PROFILE_VECTOR_COLUMNS]
    norm = sqrt(sum(component * component for component in components))
    return array(*(ratio_or_zero(component, norm) for component in components))


def _unit_vectors(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        col("attraction_id").alias("id"), unit_vector().alias("vector")
    )


def find_similar_attractions(profiles: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` other attractions for each attraction by profile cosine similarity."""
    vectors = _unit_vectors(profiles)
    hits = top_dot_products(vectors.withColumn("wanted", lit(n + 1)), vectors)
    neighbours = hits.filter(col("id") != col("member_id"))
    neighbours = neighbours.toDF("attraction_id", "other_attraction_id", "similarity")
    order_by = [rank_key("similarity").desc(), "other_attraction_id"]
    return top_n_per_group(neighbours, ["attraction_id"], order_by, n).select(
        "attraction_id", "ranking", "other_attraction_id", "similarity"
    )


def recommend_from_history(
    model: ContentModel, n: int = LIST_LENGTH, tolerance: float = 0.0
) -> DataFrame:
    """Return the top ``n`` recommendations for every user in the model's history.

    A candidate's score is the sum, over the user's visits, of its cosine similarity to the visited
    attraction weighted by ``rating / MAX_RATING``. This equals its dot product with one preference
    vector per user, which avoids joining visits to candidates. Each score is within ``tolerance``
    of the optimum.
    """
    vectors = _unit_vectors(model.profiles)
    weight = col("rating_sum") / MAX_RATING
    preference_vector = array(
        *(
            F.sum(weight * col("vector")[dim])
            for dim in range(len(PROFILE_VECTOR_COLUMNS))
        )
    )
    user_vectors = (
        join_lookups(
            model.history,
            "inner",
            attraction_id=vectors.toDF("attraction_id", "vector"),
        )
        .groupBy(col("user_id").alias("id"))
        .agg(preference_vector.alias("vector"), (count("*") + n).alias("wanted"))
    )
    hits = top_dot_products(user_vectors, vectors, tolerance).toDF(
        "user_id", "attraction_id", "score"
    )
    return rank_top_n(exclude_visited(hits, model.history), n)


def recommend_content(
    model: ContentModel, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` recommendations per user. ``users`` must be deduplicated.

    Users with no history fall back to the top-rated attractions.
    """
    history = materialize_if_large(
        join_lookups(model.history, "left_semi", user_id=users)
    )
    cold_start_users = users.join(
        history.select("user_id").distinct(), "user_id", "left_anti"
    )
    recs = recommend_from_history(model._replace(history=history), n)
    return recs.unionByName(cold_start_recommend(model.profiles, cold_start_users, n))
