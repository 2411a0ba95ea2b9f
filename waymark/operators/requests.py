"""Request validation against the allowed values and ranges of the request forms.

Bounds are inclusive, strings must match exactly, and null and NaN always fail. Retried requests
are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, to_json, when

from waymark.functions.ratings import MAX_RATING, MIN_RATING
from waymark.operators.joins import join_lookups
from waymark.operators.reports import (
    KPI_CATEGORY_ALIASES,
    category_domains,
    regions_by_continent,
)
from waymark.recommend.hybrid import METHODS
from waymark.recommend.serving import MAX_LIST_LENGTH, MIN_LIST_LENGTH
from waymark.sources.master import Master
from waymark.sources.scratch import materialize

TRIP_YEAR_RANGE = (2015, 2025)


def _failed_fields(checks: Mapping[str, Column]) -> Column:
    failures = (when(~checks[name].eqNullSafe(True), name) for name in sorted(checks))
    return concat_ws(",", *failures).alias("failed_fields")


def validate_trip_requests(requests: DataFrame, master: Master) -> DataFrame:
    """Validate trip requests and add a ``failed_fields`` column.

    Categorical values must exist in the master table, as must the (continent, region) pair.
    """
    domains = category_domains(master.vocabularies)
    region_key = to_json(array("user_continent", "user_region")).alias("home")

    def match_flag(column: str) -> Column:
        return lit(True).alias(f"{column}_is_listed")

    category_lookups = {
        column: domains.filter(col("column_name") == column).select(
            col("label").alias(column), match_flag(column)
        )
        for column in KPI_CATEGORY_ALIASES
    }
    region_lookup = materialize(
        regions_by_continent(master.rows).select(region_key, match_flag("user_region"))
    )
    checks = {
        name: col(f"{name}_is_listed") for name in (*category_lookups, "user_region")
    } | {
        "visit_year": col("visit_year").between(*TRIP_YEAR_RANGE),
        "visit_month": col("visit_month").between(1, 12),
        "attraction_avg_rating": col("attraction_avg_rating").between(
            MIN_RATING, MAX_RATING
        ),
        "user_avg_rating": col("user_avg_rating").between(MIN_RATING, MAX_RATING),
        "attraction_visit_count": col("attraction_visit_count") >= 1,
        "user_visit_count": col("user_visit_count") >= 1,
    }
    flagged_requests = join_lookups(
        requests.distinct().select("*", region_key),
        home=region_lookup,
        **category_lookups,
    )
    return flagged_requests.select(*requests.columns, _failed_fields(checks))


def validate_recommendation_requests(requests: DataFrame, master: Master) -> DataFrame:
    """Validate recommendation requests and add a ``failed_fields`` column.

    The user id need not exist in the master table, but must fall within its user id range.
    """
    user_id_range = master.rows.agg(array(F.min("user_id"), F.max("user_id"))).scalar()
    checks = {
        "user_id": col("user_id").between(user_id_range[0], user_id_range[1]),
        "top_n": col("top_n").between(MIN_LIST_LENGTH, MAX_LIST_LENGTH),
        "recommender": col("recommender").isin(*METHODS),
    }
    return requests.distinct().select("*", _failed_fields(checks))
