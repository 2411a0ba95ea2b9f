"""Visit counts and rating sums per key.

These aggregates can be rolled up to fewer keys. Reports use this to pre-aggregate visits to one
row per user or attraction before joining, which also reduces skew from hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from waymark.operators.joins import join_lookups
from waymark.operators.sizing import materialize_if_large


def aggregate_visits(visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``visit_count`` and ``rating_sum`` per key from row-level or aggregated visits."""
    if "rating_sum" in visits.columns:
        visit_count = F.sum("visit_count")
        rating_sum = F.sum("rating_sum")
    else:
        visit_count = count("*")
        rating_sum = F.sum("rating")
    return visits.groupBy(*keys).agg(
        visit_count.alias("visit_count"), rating_sum.alias("rating_sum")
    )


def mean_rating() -> Column:
    """Return the mean rating of an aggregated row, or null if it has no visits."""
    return try_divide("rating_sum", "visit_count")


def to_entity_stats(aggregates: DataFrame, entity: str) -> DataFrame:
    """Derive ``<entity>_avg_rating`` and ``<entity>_visit_count``, dropping rows with null ids."""
    stats = {
        f"{entity}_avg_rating": mean_rating(),
        f"{entity}_visit_count": col("visit_count"),
    }
    valid_aggregates = aggregates.filter(col(f"{entity}_id").isNotNull())
    return valid_aggregates.withColumns(stats).drop("visit_count", "rating_sum")


def compute_attraction_stats(visits: DataFrame) -> DataFrame:
    """Compute the mean rating and visit count per attraction."""
    return to_entity_stats(aggregate_visits(visits, "attraction_id"), "attraction")


def compute_user_stats(visits: DataFrame) -> DataFrame:
    """Compute the mean rating and visit count per user."""
    return to_entity_stats(aggregate_visits(visits, "user_id"), "user")


def attach_entity_stats(visits: DataFrame, source: DataFrame) -> DataFrame:
    """Join user and attraction statistics computed from ``source`` onto each visit."""
    return join_lookups(
        visits,
        attraction_id=materialize_if_large(compute_attraction_stats(source)),
        user_id=materialize_if_large(compute_user_stats(source)),
    )


def label_counts(visits: DataFrame, *columns: str) -> DataFrame:
    """Count visits per value of the given categorical columns.

    The output columns are ``column_name``, ``label`` and ``visit_count``.
    """
    aggregates = aggregate_visits(visits, *columns)
    unpivoted = aggregates.unpivot("visit_count", list(columns), "column_name", "label")
    return unpivoted.groupBy("column_name", "label").agg(
        F.sum("visit_count").alias("visit_count")
    )
