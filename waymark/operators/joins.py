"""Skew-aware joins between a large DataFrame and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from waymark.operators.sizing import fits_broadcast, choose_shuffle_partitions
from waymark.session import task_count
from waymark.sources.scratch import materialize

# Maximum number of salted keys per column. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 1000


def join_lookups(rows: DataFrame, how: str = "left", **lookups: DataFrame) -> DataFrame:
    """Join lookup tables to ``rows``, using each keyword as the join key.

    ``join_lookups(visits, user_id=users)`` adds the columns of ``users`` to every visit. Tables
    within the session's broadcast threshold are broadcast. Larger ones use a shuffle join with the
    hot keys of ``rows`` salted; one extra pass finds those keys for all tables. ``how`` is 'left',
    'inner', 'left_semi' or 'left_anti'.
    """
    if rows.isStreaming:
        # A stream cannot be scanned for hot keys up front, so let Spark choose the join strategy.
        return reduce(
            lambda joined, key: joined.join(lookups[key], key, how), lookups, rows
        )
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys = find_hot_keys(rows, shuffle_keys) if shuffle_keys else {}
    for key, lookup in lookups.items():
        if key in shuffle_keys:
            rows = salted_join(
                rows, lookup, key, hot_keys[key], how, choose_shuffle_partitions(rows)
            )
        else:
            rows = rows.join(broadcast(lookup), key, how)
    return rows


def join_lookups_materialized(
    rows: DataFrame, how: str = "left", **lookups: DataFrame
) -> DataFrame:
    """Run ``join_lookups`` on an expensive input, materializing it if it would be read twice."""
    is_read_once = all(map(fits_broadcast, lookups.values()))
    return join_lookups(rows if is_read_once else materialize(rows), how, **lookups)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Find each column's non-null values frequent enough to skew a task; may over-report."""
    support = 1 / min(4 * task_count(rows.sparkSession), MAX_HOT_KEYS)
    frequent_items = rows.freqItems(list(columns), support).first()
    return {
        column: [value for value in values if value is not None]
        for column, values in zip(columns, frequent_items)
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: list,
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot and null keys to spread their rows across all tasks.

    The salt is derived from a row's source partition id, so it can spread even exact duplicates
    and is stable across task retries. If ``num_partitions`` is omitted, Spark chooses it from the
    compressed size of the data.
    """
    num_salts = task_count(rows.sparkSession)
    is_hot = col(key).isin(hot_keys)
    salt = when(is_hot | col(key).isNull(), spark_partition_id() % num_salts).otherwise(
        0
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", explode(salt_values))
    rows = rows.withColumn("_salt", salt)
    join_keys = [key, "_salt"]
    if num_partitions:
        rows = rows.repartition(num_partitions, *join_keys)
        replicated = replicated.repartition(num_partitions, *join_keys)
    return rows.join(replicated, join_keys, how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
