"""Ranked recommendation lists: ``user_id``, ``ranking``, ``attraction_id`` and ``score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, inline, isnull, lit, struct

from waymark.functions.numbers import rank_key
from waymark.operators.joins import join_lookups_materialized
from waymark.operators.ranking import top_n_rows, top_n_per_group
from waymark.operators.sizing import partition_by
from waymark.recommend.interactions import USER_ITEM_KEY

LIST_LENGTH = 10
RECOMMENDATION_COLUMNS = ["user_id", "ranking", "attraction_id", "score"]


def order_by_score() -> list[Column]:
    """Return the sort order for recommendations: score descending, then attraction id ascending."""
    return [rank_key("score").desc(), asc("attraction_id")]


def get_requesting_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values in ``requests``."""
    return requests.select("user_id").dropna().distinct()


def exclude_visited(scores: DataFrame, visited: DataFrame) -> DataFrame:
    """Drop scores for attractions that the user has already visited.

    Scores and visits are unioned and shuffled once by user, so the downstream ranking can reuse
    the partitioning.
    """
    visited_flags = (
        visited.select(USER_ITEM_KEY).dropna().withColumn("_visited", lit(True))
    )
    combined = partition_by(
        scores.unionByName(visited_flags, allowMissingColumns=True), "user_id"
    )
    flagged = combined.withColumn(
        "_visited", F.max("_visited").over(Window.partitionBy(*USER_ITEM_KEY))
    )
    return flagged.filter(isnull("_visited")).select(scores.columns)


def rank_top_n(scores: DataFrame, n: int) -> DataFrame:
    """Rank attractions by score and return the top ``n`` per user."""
    return top_n_per_group(scores, ["user_id"], order_by_score(), n).select(
        RECOMMENDATION_COLUMNS
    )


def cold_start_recommend(
    candidates: DataFrame, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the same top ``n`` candidates by ``attraction_avg_rating`` to every user."""
    top_rated = top_n_rows(
        candidates.withColumn("score", col("attraction_avg_rating")),
        order_by_score(),
        n,
    )
    shared_recs = top_rated.agg(
        collect_list(struct("ranking", "attraction_id", "score"))
    ).scalar()
    return users.withColumn("list", shared_recs).select("user_id", inline("list"))


def with_attraction_details(recs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each attraction's name, type and mean rating. Cold-start results are hot join keys."""
    detail_cols = ["attraction_name", "attraction_type", "attraction_avg_rating"]
    return join_lookups_materialized(recs, "inner", attraction_id=profiles).select(
        *recs.columns, *detail_cols
    )
