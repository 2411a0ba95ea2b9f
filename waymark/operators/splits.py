"""Deterministic train/test splits.

Rows are assigned by a hash of their id. Duplicates always fall in the same split, and the result
is independent of row order and partitioning.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    floor,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from waymark.operators.joins import join_lookups
from waymark.operators.sizing import (
    estimate_input_bytes,
    materialize_if_large,
    repartition_if_small,
)
from waymark.sources.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

# Hashes are bucketed by hex prefix, with up to 16^5 buckets per label.
MAX_RANGE_DIGITS = 5


def _hash_key(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def filter_train_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return rows.filter(col("side") == TRAIN)


def filter_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return rows.filter(col("side") == TEST)


def holdout_split(
    rows: DataFrame,
    key: str = "transaction_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``side`` column that is 'test' for approximately ``test_fraction`` of the ids.

    Each row is assigned independently of the others.
    """
    threshold = f"{min(int(test_fraction * 16**8), 16**8 - 1):08x}"
    return rows.withColumn("side", _split_label(_hash_key(key, seed) < threshold))


def stratified_split(
    rows: DataFrame,
    label: str = "visit_mode_name",
    key: str = "transaction_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``side`` column that is 'test' for exactly ``test_fraction`` of each label's ids.

    The test count is rounded, and the ids with the lowest hashes are selected. To avoid sorting a
    whole label in one task, ids are counted per hash-prefix bucket and only the bucket containing
    the cutoff is sorted. The number of buckets roughly equals the number of ids per bucket.
    """
    prefix_length = min(
        int(math.log(max(estimate_input_bytes(rows), 16**2), 16) / 2), MAX_RANGE_DIGITS
    )
    sort_key = struct(_hash_key(key, seed).alias("digest"), col(key).alias("id"))
    bucketed_ids = repartition_if_small(rows.select(label, key)).withColumn(
        "range", _hash_key(key, seed).substr(1, prefix_length)
    )

    label_window = Window.partitionBy(label)
    test_count = floor(F.sum("size").over(label_window) * test_fraction + 0.5)
    preceding_count = F.sum("size").over(label_window.orderBy("range")) - col("size")
    cutoff_buckets = (
        bucketed_ids.groupBy(label, "range")
        .agg(count_distinct(key).alias("size"))
        .withColumn("remaining", test_count - preceding_count)
        .filter(col("remaining").between(1, col("size")))
        .select(label, col("range").alias("last_range"), "remaining")
    )
    cutoffs = (
        join_lookups(
            bucketed_ids, "inner", **{label: materialize_if_large(cutoff_buckets)}
        )
        .filter(col("range") == col("last_range"))
        .distinct()
        .withColumn("number", row_number().over(label_window.orderBy(sort_key)))
        .filter(col("number") == col("remaining"))
        .select(label, sort_key.alias("cutoff"))
    )
    split_label = _split_label(sort_key <= col("cutoff"))
    return join_lookups(rows, **{label: materialize(cutoffs)}).select(
        *rows.columns, split_label.alias("side")
    )
