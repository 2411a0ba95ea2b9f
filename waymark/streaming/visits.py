"""Streaming queries over visits. No watermarks are used, so late data is never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waymark.operators.cleaning import clean_visits, fill_missing, filter_valid_visits
from waymark.operators.dimensions import resolve_geography
from waymark.operators.joins import join_lookups
from waymark.operators.sizing import repartition_if_small
from waymark.operators.tallies import mean_rating, aggregate_visits
from waymark.sources.folders import Folder
from waymark.sources.keyed import MergeOnReadTable
from waymark.sources.schemas import CLEAN_VISITS_SCHEMA, INT, LONG, TEXT, schema
from waymark.sources.tables import Tables
from waymark.streaming.sinks import AppendTable, Stream, start_batches

ENTITY_KEYS = schema(entity=TEXT, entity_id=LONG)
DASHBOARD_KEYS = schema(
    visit_year=INT, visit_month=INT, user_continent=TEXT, visit_mode_name=TEXT
)


def _create_aggregate_table(folder: Folder, key_schema: StructType) -> MergeOnReadTable:
    return MergeOnReadTable(
        folder / "table",
        schema(key_schema, visit_count=LONG, rating_sum=LONG),
        key_schema.names,
    )


def _read_with_avg_rating(table: MergeOnReadTable) -> DataFrame:
    return table.read().select(
        *table.keys, "visit_count", mean_rating().alias("avg_rating")
    )


def stream_clean_visits(
    tables: Tables, workspace: Folder, interval: str | None = None
) -> Stream:
    """Join and clean the ``tables.visits`` stream, and append the results to a table."""
    folder = workspace / "streams/clean_visits"
    table = AppendTable(folder / "table", CLEAN_VISITS_SCHEMA)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            clean_visits(replace(tables, visits=repartition_if_small(batch_df))),
            batch_id,
        )

    return Stream(
        start_batches(tables.visits, append_batch, folder, interval), table.read
    )


def stream_entity_stats(
    visits: DataFrame,
    visit_modes: DataFrame,
    workspace: Folder,
    interval: str | None = None,
) -> Stream:
    """Maintain the visit count and average rating for each user and each attraction.

    Running totals are kept in Spark's state store, and each micro-batch upserts only changed rows.
    """
    folder = workspace / "streams/entity_stats"
    table = _create_aggregate_table(folder, ENTITY_KEYS)
    entity_ratings = (
        filter_valid_visits(visits, visit_modes)
        .withColumnsRenamed({"user_id": "user", "attraction_id": "attraction"})
        .unpivot("rating", ["user", "attraction"], *ENTITY_KEYS.names)
        .dropna()
    )
    query = start_batches(
        aggregate_visits(entity_ratings, *table.keys),
        table.upsert,
        folder,
        interval,
        "update",
    )
    return Stream(query, lambda: _read_with_avg_rating(table))


def stream_dashboard(
    tables: Tables, workspace: Folder, interval: str | None = None
) -> Stream:
    """Maintain counts and average ratings of ``tables.visits`` by month, continent and visit mode.

    The grouping keys have low cardinality, so each micro-batch is merged into the stored totals.
    This keeps the users join in a batch query, where skewed user keys are salted.
    """
    folder = workspace / "streams/dashboard"
    table = _create_aggregate_table(folder, DASHBOARD_KEYS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = join_lookups(
            filter_valid_visits(batch_df, tables.visit_modes), user_id=tables.users
        )
        batch_totals = aggregate_visits(
            fill_missing(resolve_geography(visits, tables)), *table.keys
        )
        table.replace(
            aggregate_visits(batch_totals.unionByName(table.read()), *table.keys),
            batch_id,
        )

    return Stream(
        start_batches(tables.visits, merge_batch, folder, interval),
        lambda: _read_with_avg_rating(table),
    )
