"""Validate visits and fill missing values."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from waymark.functions.ratings import MAX_RATING, MIN_RATING
from waymark.functions.seasons import is_peak_season, season
from waymark.operators.dimensions import (
    PLACEHOLDER_ID,
    decode_visit_mode,
    join_visit_dimensions,
)
from waymark.sources import schemas
from waymark.sources.tables import Tables

Ranges = Mapping[str, tuple[int, int]]

# Inclusive bounds for a valid visit.
VALID_RANGES: Ranges = {
    "rating": (MIN_RATING, MAX_RATING),
    "visit_year": (2000, 2025),
    "visit_month": (1, 12),
}

# Columns whose nulls are filled with UNKNOWN or the placeholder id.
UNKNOWN = "Unknown"
FILLNA_TEXT_COLUMNS = (
    "user_city",
    "user_country",
    "user_region",
    "user_continent",
    "attraction_name",
    "attraction_type",
    "attraction_address",
)
FILLNA_ID_COLUMNS = (
    "city_id",
    "country_id",
    "region_id",
    "continent_id",
    "user_country_id",
    "user_region_id",
    "user_continent_id",
    "attraction_type_id",
)


def _build_validation_rules(ranges: Ranges) -> dict[str, Column]:
    """Return the conditions a valid visit must satisfy, keyed by rejection reason."""
    return {
        "missing_rating": col("rating").isNotNull(),
        "missing_mode": col("visit_mode_name").isNotNull(),
        "bad_rating": col("rating").between(*ranges["rating"]),
        "bad_year": col("visit_year").between(*ranges["visit_year"]),
        "bad_month": col("visit_month").between(*ranges["visit_month"]),
    }


def filter_visits_in_range(
    visits: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Filter visits by every validation rule except the visit mode check."""
    checks = (
        condition
        for reason, condition in _build_validation_rules(ranges).items()
        if reason != "missing_mode"
    )
    return visits.filter(reduce(operator.and_, checks))


def filter_valid_visits(
    visits: DataFrame, visit_modes: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Add the mode name and keep visits with a known mode and a rating, year and month in range."""
    is_valid = reduce(operator.and_, _build_validation_rules(ranges).values())
    return decode_visit_mode(visits, visit_modes).filter(is_valid)


def get_rejected_visits(
    visits: DataFrame, visit_modes: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Return invalid visits, with the first failed validation rule as ``reason``."""
    failures = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in _build_validation_rules(ranges).items()
    ]
    return (
        decode_visit_mode(visits, visit_modes)
        .select(*visits.columns, coalesce(*failures).alias("reason"))
        .filter(col("reason").isNotNull())
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null names with 'Unknown' and null location and type ids with 0; skip absent columns."""
    defaults = dict.fromkeys(FILLNA_TEXT_COLUMNS, UNKNOWN) | dict.fromkeys(
        FILLNA_ID_COLUMNS, PLACEHOLDER_ID
    )
    return df.fillna(
        {column: defaults[column] for column in df.columns if column in defaults}
    )


def with_seasons(df: DataFrame) -> DataFrame:
    """Add ``season`` and ``is_peak_season``, derived from ``visit_month``."""
    month = col("visit_month")
    return df.withColumns(
        {"season": season(month), "is_peak_season": is_peak_season(month)}
    )


def enrich_valid_visits(valid_visits: DataFrame, tables: Tables) -> DataFrame:
    """Join valid visits to their dimensions, fill missing values and add season columns."""
    return with_seasons(fill_missing(join_visit_dimensions(valid_visits, tables)))


def clean_visits(tables: Tables, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Validate and enrich visits. Invalid visits are dropped before the enrichment joins."""
    valid_visits = filter_valid_visits(tables.visits, tables.visit_modes, ranges)
    return enrich_valid_visits(valid_visits, tables).select(
        schemas.CLEAN_VISITS_SCHEMA.names
    )
