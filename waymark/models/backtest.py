"""Expanding-window backtest of the rating model: train on prior years and evaluate on the next.

Least squares needs only the moments of the training data, and yearly moments can be merged. Two
passes therefore fit the models for all years, and a third scores each year with its own model.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    isnull,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from waymark.functions.ratings import clip_rating
from waymark.operators.features import RATING_FEATURES, RATING_TARGET, feature_array
from waymark.operators.joins import find_hot_keys
from waymark.operators.metrics import regression_figures
from waymark.operators.sizing import partition_by
from waymark.operators.tallies import aggregate_visits
from waymark.sources.scratch import materialize

# Default mean rating for a user or attraction with no earlier visits.
PRIOR_RATING = 4.0

COLUMNS = (*RATING_FEATURES, RATING_TARGET)

# Features are linearly dependent if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Summary statistics of ``COLUMNS``: row count, means, minima, maxima and scatter matrix."""

    size: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both samples."""
        size = self.size + other.size
        delta = other.mean - self.mean
        return Moments(
            size,
            self.mean + delta * (other.size / size),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.size * other.size / size),
        )

    def least_squares(self) -> list[float] | None:
        """Return the feature weights followed by the intercept; None if the system is singular."""
        varying = np.flatnonzero(self.low[:-1] < self.high[:-1])
        scale = np.sqrt(self.scatter.diagonal()[varying])
        correlations = self.scatter[np.ix_(varying, varying)] / np.outer(scale, scale)
        if (np.linalg.eigvalsh(correlations) < SINGULARITY_TOLERANCE).any():
            return None
        weights = np.zeros(len(RATING_FEATURES))
        weights[varying] = (
            np.linalg.solve(correlations, self.scatter[varying, -1] / scale) / scale
        )
        return np.append(weights, self.mean[-1] - weights @ self.mean[:-1]).tolist()


def _with_history(
    df: DataFrame, master: DataFrame, entity: str, hot_keys: list
) -> DataFrame:
    """Add an entity's historical statistics. Hot keys are salted and use a broadcast lookup."""
    key = f"{entity}_id"
    month_columns = ["visit_year", "visit_month"]

    def history_window(*keys: str) -> WindowSpec:
        month = col("visit_year") * 12 + col("visit_month")
        return (
            Window.partitionBy(*keys)
            .orderBy(month)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    is_salted = col(key).isin(hot_keys) | isnull(key)
    salt = when(is_salted, spark_partition_id()).otherwise(0)
    count, total = (
        agg_fn("rating").over(history_window(key, "_salt"))
        for agg_fn in (F.count, F.sum)
    )
    # Small enough to broadcast: one row per hot key and month.
    history = aggregate_visits(
        master.filter(col(key).isin(hot_keys)), key, *month_columns
    ).withColumns(
        {
            name: F.sum(name).over(history_window(key))
            for name in ("visit_count", "rating_sum")
        }
    )
    joined = (
        partition_by(df.withColumn("_salt", salt), key, "_salt")
        .withColumns({"_count": count, "_total": total})
        .join(broadcast(materialize(history)), [key, *month_columns], "left")
    )
    count = when(is_salted, col("visit_count")).otherwise(col("_count"))
    total = when(is_salted, col("rating_sum")).otherwise(col("_total"))
    return joined.select(
        *df.columns,
        coalesce(count, lit(0)).alias(f"{entity}_visit_count"),
        coalesce(try_divide(total, count), lit(PRIOR_RATING)).alias(
            f"{entity}_avg_rating"
        ),
    )


def with_historical_stats(master: DataFrame) -> DataFrame:
    """Recompute each row's user and attraction statistics from strictly earlier months."""
    entities = ("user", "attraction")
    hot_keys = find_hot_keys(master, [f"{entity}_id" for entity in entities])
    df = master.drop(
        *(f"{e}_{name}" for e in entities for name in ("visit_count", "avg_rating"))
    )
    for entity in entities:
        df = _with_history(df, master, entity, hot_keys[f"{entity}_id"])
    return df.select(master.columns)


def _lookup_by_year(values: Mapping[int, object], data_type: str) -> Column:
    """Look up each row's ``visit_year`` in ``values``, returning null if it is absent."""
    entries = (lit(part) for entry in values.items() for part in entry)
    return (
        create_map(*entries)[col("visit_year")] if values else lit(None).cast(data_type)
    )


def _compute_yearly_moments(examples: DataFrame) -> dict[int, Moments]:
    """Compute the moments per year. The collected result is bounded by the valid year range."""
    values = [col("values")[index] for index in range(len(COLUMNS))]
    agg_exprs = (array(*map(agg_fn, values)) for agg_fn in (avg, F.min, F.max))
    yearly_stats = sorted(
        examples.groupBy("visit_year").agg(F.count("*"), *agg_exprs).collect()
    )

    means = _lookup_by_year(
        {year: mean for year, _, mean, *_ in yearly_stats}, "array<double>"
    )
    centred = [value - col("means")[index] for index, value in enumerate(values)]
    upper_indices = np.triu_indices(len(COLUMNS))
    products = array(*(F.sum(centred[i] * centred[j]) for i, j in zip(*upper_indices)))
    sums = dict(
        examples.withColumn("means", means)
        .groupBy("visit_year")
        .agg(products)
        .collect()
    )

    def build_moments(year: int, size: int, *vectors: list[float]) -> Moments:
        scatter = np.empty((len(COLUMNS), len(COLUMNS)))
        scatter[upper_indices] = scatter.T[upper_indices] = sums[year]
        return Moments(size, *map(np.array, vectors), scatter)

    return {row.visit_year: build_moments(*row) for row in yearly_stats}


def backtest_rating_model(master: DataFrame) -> DataFrame:
    """Evaluate each year after the first with a least-squares model trained on all prior years.

    The model's metrics are null if the non-constant training features are linearly dependent.
    ``baseline_rmse`` is the RMSE of always predicting the mean training rating.
    """
    examples = materialize(with_historical_stats(master).select(*COLUMNS)).select(
        "visit_year",
        RATING_TARGET,
        "user_visit_count",
        feature_array(COLUMNS).alias("values"),
    )
    yearly_moments = _compute_yearly_moments(examples)
    train_moments = dict(
        zip(
            list(yearly_moments)[1:], accumulate(yearly_moments.values(), Moments.merge)
        )
    )
    weights_by_year = {
        year: weights
        for year, moments in train_moments.items()
        if (weights := moments.least_squares())
    }
    train_size = _lookup_by_year(
        {year: moments.size for year, moments in train_moments.items()}, "long"
    )
    baseline = _lookup_by_year(
        {year: float(moments.mean[-1]) for year, moments in train_moments.items()},
        "double",
    )

    weights, num_features = col("fit"), len(RATING_FEATURES)
    prediction = (
        sum(weights[index] * col("values")[index] for index in range(num_features))
        + weights[num_features]
    )
    return (
        examples.filter(col("visit_year").isin(list(train_moments)))
        .withColumn("fit", _lookup_by_year(weights_by_year, "array<double>"))
        .withColumn("predicted_rating", clip_rating(prediction))
        .groupBy("visit_year", train_size.cast("long").alias("train_rows"))
        .agg(
            F.count("*").alias("test_rows"),
            count_if(col("user_visit_count") == 0).alias("new_user_rows"),
            *regression_figures(),
            sqrt(avg((col(RATING_TARGET) - baseline) ** 2)).alias("baseline_rmse"),
        )
    )
