"""Helpers for multi-stage jobs: materialize intermediate results and detect skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode

from waymark.operators.joins import MAX_HOT_KEYS
from waymark.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Minimum row count for a key to be worth salting.
HOT_ROWS = 256


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and clean up their shuffle files immediately.

    Spark would otherwise keep the obsolete shuffle files until the next garbage collection, so disk
    usage would accumulate across all stages of a job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def find_skewed_keys(rows: DataFrame, *columns: str) -> list:
    """Return the most frequent keys across ``columns`` that meet the salting threshold."""
    key_counts = (
        rows.select(explode(array(*columns)).alias("key")).groupBy("key").count()
    )
    skewed_keys = key_counts.filter(col("count") >= HOT_ROWS).orderBy(
        desc("count"), "key"
    )
    return [row.key for row in skewed_keys.take(MAX_HOT_KEYS)]
