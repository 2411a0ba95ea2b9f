"""Deduplicate delivered records and upsert them into a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct, when

from waymark.operators.ranking import first_per_key

# Among delivered records with the same key, the last in this sort order takes precedence.
DELIVERY_ORDER = ("modified_at", "file_path", "member_path", "sheet_row")


def deduplicate_deliveries(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the latest record per non-null key, without filling its nulls from older records."""
    keyed_records = deliveries.filter(isnotnull(key))
    return first_per_key(
        keyed_records, [key], [desc(column) for column in DELIVERY_ORDER]
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update or insert rows by key. If ``changes`` is small, ``target`` is not shuffled."""
    unmatched = target.join(changes, list(keys), "left_anti")
    return unmatched.select(target.columns).unionByName(changes.select(target.columns))


def classify_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Classify each change as 'inserted', 'updated' or 'unchanged' relative to ``target``."""
    row_struct = struct(*target.columns)
    versions = changes.select(key, row_struct.alias("new")).join(
        target.select(key, row_struct.alias("old")), key, "left"
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return versions.select(key, outcome.alias("outcome"))
