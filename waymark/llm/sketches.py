"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically. Sketches merge by summing their
counts, so the result is independent of partitioning, and a group of any size takes at most a few
thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this fall into bucket 0 and are treated as zero.
RESOLUTION = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``count`` of non-negative values in each ``bucket``, grouped by ``keys``.

    Null values are ignored. Null keys form their own group.
    """
    log_value = log(greatest(col(value_column) / RESOLUTION, lit(1.0))) / math.log(
        BUCKET_GROWTH_FACTOR
    )
    return (
        df.filter(isnotnull(value_column))
        .groupBy(*keys, ceil(log_value).alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and a column per named quantile, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    bucket_estimate = F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        2 * RESOLUTION / (1 + BUCKET_GROWTH_FACTOR)
    )
    value = when(col("bucket") > 0, bucket_estimate).otherwise(0.0)
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(col("rank") >= probability * col("total"), value)).alias(name)
            for name, probability in probabilities.items()
        ),
    )
