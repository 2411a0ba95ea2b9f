"""Label encoding and min-max scaling for model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct

from waymark.functions.numbers import ratio_or_zero
from waymark.operators.joins import join_lookups

ENCODED_COLUMNS = (
    "visit_mode_name",
    "user_continent",
    "user_region",
    "season",
    "attraction_type",
)


def fit_vocabularies(labels: DataFrame) -> DataFrame:
    """Assign a 0-based ``code`` per ``column_name`` in ``label`` order. Labels must be distinct."""
    code = row_number().over(Window.partitionBy("column_name").orderBy("label")) - 1
    return labels.select("column_name", "label", code.alias("code"))


def apply_encoding(
    df: DataFrame, vocabularies: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Add ``<column>_encoded`` columns. Null and unseen labels share code 0 with the first label."""
    codes = {
        column: vocabularies.filter(col("column_name") == column).select(
            col("label").alias(column), col("code").alias(f"{column}_encoded")
        )
        for column in columns
    }
    return join_lookups(df, **codes).fillna(
        0, [f"{column}_encoded" for column in columns]
    )


def minmax_scale(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns min-max scaled to [0, 1], given as ``scaled_name="column"``.

    Nulls are treated as 0, and a constant column scales to 0.
    """
    values = {name: coalesce(column, lit(0)) for name, column in columns.items()}
    bounds = df.agg(
        struct(
            *(F.min(value).alias(f"min_{name}") for name, value in values.items()),
            *(F.max(value).alias(f"max_{name}") for name, value in values.items()),
        )
    ).scalar()
    scaled = {}
    for name, value in values.items():
        min_value = bounds[f"min_{name}"]
        max_value = bounds[f"max_{name}"]
        scaled[name] = ratio_or_zero(value - min_value, max_value - min_value)
    return df.withColumns(scaled)
