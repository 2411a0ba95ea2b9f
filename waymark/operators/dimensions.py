"""Join visits to the visit mode, attraction, user and geography dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waymark.operators.joins import join_lookups
from waymark.sources import schemas
from waymark.sources.tables import Tables

# Sentinel for an unspecified mode or location. It is a regular id for users, attractions and types.
PLACEHOLDER_ID = 0


def drop_placeholders(dimension: DataFrame, key: str) -> DataFrame:
    """Remove the placeholder row, so that foreign keys referencing it have no match."""
    return dimension.filter(col(key) != PLACEHOLDER_ID)


def alias_dimension(dimension: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename columns in a single projection, given as ``alias="column"``."""
    return dimension.select(
        *(col(column).alias(alias) for alias, column in aliases.items())
    )


def decode_visit_mode(visits: DataFrame, visit_modes: DataFrame) -> DataFrame:
    """Add ``visit_mode_name``, which is null if the mode is unspecified or has no match."""
    return join_lookups(
        visits, visit_mode_id=drop_placeholders(visit_modes, "visit_mode_id")
    )


def build_city_geography(tables: Tables) -> DataFrame:
    """Join each city to its country, region and continent, using ``user_*`` column names."""
    cities = alias_dimension(
        drop_placeholders(tables.cities, "city_id"),
        city_id="city_id",
        user_city="city_name",
        user_country_id="country_id",
    )
    countries = alias_dimension(
        drop_placeholders(tables.countries, "country_id"),
        user_country_id="country_id",
        user_country="country_name",
        user_region_id="region_id",
    )
    regions = alias_dimension(
        drop_placeholders(tables.regions, "region_id"),
        user_region_id="region_id",
        user_region="region_name",
        user_continent_id="continent_id",
    )
    continents = alias_dimension(
        drop_placeholders(tables.continents, "continent_id"),
        user_continent_id="continent_id",
        user_continent="continent_name",
    )
    return (
        cities.join(countries, "user_country_id", "left")
        .join(regions, "user_region_id", "left")
        .join(continents, "user_continent_id", "left")
    )


def resolve_geography(df: DataFrame, tables: Tables) -> DataFrame:
    """Join user geography on ``city_id``. A user's other location ids never resolve names."""
    return join_lookups(df, city_id=build_city_geography(tables))


def join_visit_dimensions(visits: DataFrame, tables: Tables) -> DataFrame:
    """Left join visits to the user, attraction, attraction type and user geography dimensions.

    Users are joined first and the lookup tables last, to avoid shuffling the added string columns.
    """
    df = join_lookups(visits, user_id=tables.users, attraction_id=tables.attractions)
    return resolve_geography(
        join_lookups(df, attraction_type_id=tables.attraction_types), tables
    )


def denormalize_visits(tables: Tables) -> DataFrame:
    """Join every raw visit to all dimension tables, without any cleaning."""
    visits = decode_visit_mode(tables.visits, tables.visit_modes)
    return join_visit_dimensions(visits, tables).select(
        schemas.JOINED_VISITS_SCHEMA.names
    )
