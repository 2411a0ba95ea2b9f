"""Build the master table: one row per valid visit, with statistics and encoded labels."""

from dataclasses import replace

from pyspark.sql import DataFrame

from waymark.operators.cleaning import (
    VALID_RANGES,
    Ranges,
    enrich_valid_visits,
    fill_missing,
    filter_valid_visits,
    filter_visits_in_range,
    with_seasons,
)
from waymark.operators.dimensions import resolve_geography
from waymark.operators.encoding import apply_encoding, fit_vocabularies
from waymark.operators.joins import join_lookups, union_all
from waymark.operators.sizing import materialize_if_large, repartition_if_small
from waymark.operators.tallies import (
    to_entity_stats,
    compute_attraction_stats,
    label_counts,
    aggregate_visits,
    compute_user_stats,
)
from waymark.sources import schemas
from waymark.sources.master import Master
from waymark.sources.scratch import materialize, materialize_all
from waymark.sources.tables import Tables

PREVIEW_COLUMNS = (
    "transaction_id",
    "user_id",
    "attraction_id",
    "rating",
    "visit_mode_name",
    "user_continent",
    "attraction_type",
    "season",
    "attraction_avg_rating",
    "user_avg_rating",
)


def _aggregate_and_join(
    valid_visits: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    return aggregate_visits(valid_visits, key).join(dimension, key, "left")


def _with_user_geography(users: DataFrame, tables: Tables) -> DataFrame:
    return fill_missing(resolve_geography(users, tables))


def _with_attraction_types(
    attractions: DataFrame, attraction_types: DataFrame
) -> DataFrame:
    return fill_missing(join_lookups(attractions, attraction_type_id=attraction_types))


def _labels(visits: DataFrame, users: DataFrame, attractions: DataFrame) -> DataFrame:
    return union_all(
        [
            label_counts(with_seasons(visits), "visit_mode_name", "season"),
            label_counts(users, "user_continent", "user_region"),
            label_counts(attractions, "attraction_type"),
        ]
    )


def aggregate_visits_by_user(valid_visits: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate visits by ``user_id`` and add user geography, filling missing values.

    Null and unmatched ids are included.
    """
    return _with_user_geography(
        _aggregate_and_join(valid_visits, tables.users, "user_id"), tables
    )


def aggregate_visits_by_attraction(
    valid_visits: DataFrame, attractions: DataFrame, attraction_types: DataFrame
) -> DataFrame:
    """Aggregate visits by ``attraction_id`` and add attraction attributes, filling missing values.

    Null and unmatched ids are included.
    """
    return _with_attraction_types(
        _aggregate_and_join(valid_visits, attractions, "attraction_id"),
        attraction_types,
    )


def count_visits_by_category(
    tables: Tables, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Count valid visits per label of the five categorical columns, aggregating before joining."""
    valid_visits = filter_valid_visits(tables.visits, tables.visit_modes, ranges)
    attractions = aggregate_visits_by_attraction(
        valid_visits, tables.attractions, tables.attraction_types
    )
    return _labels(
        valid_visits, aggregate_visits_by_user(valid_visits, tables), attractions
    )


def build_master(tables: Tables, ranges: Ranges = VALID_RANGES) -> Master:
    """Join and clean the raw tables, and add seasons, statistics and encoded labels.

    Visits are aggregated once per user and once per attraction. The vocabularies are fitted on
    those aggregates, and the statistics are added in the same joins as the user and attraction
    dimensions. Regardless of table size, visit rows are shuffled at most twice, and without string
    columns: even the mode name is joined afterwards.
    """
    valid_visits = filter_valid_visits(tables.visits, tables.visit_modes, ranges)
    mode_month_counts, users, attractions = materialize_all(
        aggregate_visits(valid_visits, "visit_mode_name", "visit_month"),
        _aggregate_and_join(valid_visits, tables.users, "user_id"),
        _aggregate_and_join(valid_visits, tables.attractions, "attraction_id"),
    )
    enriched_users = _with_user_geography(users, tables)
    enriched_attractions = _with_attraction_types(attractions, tables.attraction_types)
    vocabularies = materialize(
        fit_vocabularies(
            _labels(mode_month_counts, enriched_users, enriched_attractions)
        )
    )
    tables_with_stats = replace(
        tables,
        users=to_entity_stats(users, "user"),
        attractions=to_entity_stats(attractions, "attraction"),
    )
    visits_in_range = repartition_if_small(
        filter_visits_in_range(tables.visits, ranges)
    )
    df = filter_valid_visits(
        enrich_valid_visits(visits_in_range, tables_with_stats),
        tables.visit_modes,
        ranges,
    )
    df = apply_encoding(df, vocabularies)
    return Master(df.select(schemas.MASTER_SCHEMA.names), vocabularies)


def preview_master(
    tables: Tables, n: int = 3, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Return the main columns of the first ``n`` master rows by id, without a full build."""
    valid_visits = filter_valid_visits(tables.visits, tables.visit_modes, ranges)
    preview_visits = materialize(valid_visits.orderBy("transaction_id").limit(n))

    def get_matching_visits(key: str) -> DataFrame:
        return join_lookups(valid_visits, "left_semi", **{key: preview_visits})

    df = join_lookups(
        enrich_valid_visits(preview_visits, tables),
        attraction_id=materialize_if_large(
            compute_attraction_stats(get_matching_visits("attraction_id"))
        ),
        user_id=materialize_if_large(
            compute_user_stats(get_matching_visits("user_id"))
        ),
    )
    return df.select(*PREVIEW_COLUMNS)
