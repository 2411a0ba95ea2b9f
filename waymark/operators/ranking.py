"""Ranking operators that avoid shuffling an entire large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from waymark.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
ROW_BITS = 33


def with_ranking(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``ranking``. Only for small inputs, such as a lookup table."""
    return df.withColumn("ranking", row_number().over(Window.orderBy(*order_by)))


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows of a DataFrame of any size, with their ``ranking``."""
    return with_ranking(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``ranking``.

    Spark pushes a constant limit down before the shuffle, so each task sends at most ``n`` rows
    per group, even for a skewed group.
    """
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("ranking", ranking).filter(col("ranking") <= n)


def first_per_key(df: DataFrame, keys: SortOrder, order_by: SortOrder) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_n_per_group(df, keys, order_by, 1).drop("ranking")


def with_position(df: DataFrame, key: str) -> DataFrame:
    """Add ``position``, a global 1-based row number ordered by a unique key.

    To scale to any input size, each range partition is numbered independently and then offset by
    the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    row_id = col("_serial")
    numbered = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", shiftright(row_id, ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        numbered.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    position = col("_offset") + row_id.bitwiseAND((1 << ROW_BITS) - 1) + 1
    # Small enough to broadcast: one offset per shuffle partition.
    return numbered.join(broadcast(offsets), "_range").select(
        *df.columns, position.alias("position")
    )
