"""Calendar features derived from the visit month."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

# Northern hemisphere seasons, in report display order.
SEASONS = ("Spring", "Summer", "Autumn", "Winter")
PEAK_MONTHS = (6, 7, 8, 12)
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def season(month: Column) -> Column:
    """Map a month to its season. Null or invalid months default to autumn."""
    return (
        when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.isin(12, 1, 2), "Winter")
        .otherwise("Autumn")
    )


def is_peak_season(month: Column) -> Column:
    """Return 1 for summer months and December, otherwise 0."""
    return when(month.isin(*PEAK_MONTHS), 1).otherwise(0)


def month_name(month: Column) -> Column:
    """Return the abbreviated month name ('Jan' to 'Dec'), or null for a month outside 1-12."""
    return get(lit(list(MONTH_NAMES)), month - 1)
