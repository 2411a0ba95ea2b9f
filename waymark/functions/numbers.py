"""Numeric expressions with explicit handling of ties, division by zero and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

# Compare scores at nine decimal places so floating-point summation order does not affect rankings.
RANK_SCALE = 1e9

# Scores that differ by at least this much cannot tie.
TIE_TOLERANCE = 2 / RANK_SCALE


def rank_key(score: Column | str) -> Column:
    """Return the quantized sort key for a score. Scores with equal keys tie."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * RANK_SCALE)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled double to match NumPy. ``bround`` rounds its decimal string instead."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0, preserving the data type."""
    return when(F.abs(value.cast("double")) < float("inf"), value).otherwise(0)
