"""Rating scale bounds and display expressions for predicted ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

MIN_RATING = 1
MAX_RATING = 5


def clip_rating(
    rating: Column, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clamp a prediction to the rating scale, preserving nulls."""
    return (
        when(rating < low, float(low))
        .when(rating > high, float(high))
        .otherwise(rating)
    )


def rating_stars(rating: Column) -> Column:
    """Convert a rating to whole stars, rounding half to even (4.5 becomes 4)."""
    return rint(rating).cast("int")


def rating_verdict(rating: Column) -> Column:
    """Map a predicted rating to a descriptive label."""
    return (
        when(rating >= 4.5, "Excellent")
        .when(rating >= 3.5, "Good")
        .when(rating >= 2.5, "Average")
        .otherwise("Poor")
    )
