"""Build rating and visit mode features from the master table and from planned trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from waymark.functions.numbers import finite_or_zero
from waymark.operators.cleaning import with_seasons
from waymark.operators.encoding import apply_encoding

# Ordered features of the rating and mode models. Label-encoded columns are treated as numeric.
RATING_FEATURES = (
    "visit_year",
    "visit_month",
    "is_peak_season",
    "visit_mode_name_encoded",
    "user_continent_encoded",
    "user_region_encoded",
    "attraction_type_encoded",
    "attraction_avg_rating",
    "attraction_visit_count",
    "user_avg_rating",
    "user_visit_count",
    "season_encoded",
)
MODE_FEATURES = (
    "rating",
    "visit_year",
    "visit_month",
    "is_peak_season",
    "season_encoded",
    "user_continent_encoded",
    "user_region_encoded",
    "attraction_type_encoded",
    "attraction_avg_rating",
    "attraction_visit_count",
    "user_avg_rating",
    "user_visit_count",
)
RATING_TARGET = "rating"
MODE_TARGET = "visit_mode_name_encoded"
ALL_FEATURES = (*MODE_FEATURES, MODE_TARGET)

# User-supplied numeric fields of a trip request, and the default if it has no expected rating.
NUMERIC_INPUT_COLUMNS = (
    "visit_year",
    "visit_month",
    "attraction_avg_rating",
    "attraction_visit_count",
    "user_avg_rating",
    "user_visit_count",
)
NEUTRAL_RATING = 3


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the given columns into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(col(name).cast("double"), lit(0.0)) for name in features))


def build_feature_matrix(master: DataFrame) -> DataFrame:
    """Return the features and targets of both prediction tasks for every master row."""
    return master.select(
        "transaction_id",
        feature_array(RATING_FEATURES).alias("rating_features"),
        RATING_TARGET,
        feature_array(MODE_FEATURES).alias("mode_features"),
        MODE_TARGET,
    )


def build_trip_features(trips: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add the feature columns of both models to planned trips, filling any nulls."""
    numeric_features = {
        name: finite_or_zero(col(name)) for name in NUMERIC_INPUT_COLUMNS
    }
    encoded = apply_encoding(with_seasons(trips), vocabularies)
    return encoded.withColumns(numeric_features).fillna({"rating": NEUTRAL_RATING})


def build_request_features(requests: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Build the model features for each trip request, deduplicating retried requests."""
    return (
        build_trip_features(requests, vocabularies)
        .select("request_id", *ALL_FEATURES)
        .distinct()
    )
