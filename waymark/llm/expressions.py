"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
    zip_with,
)

# Java regexes treat only the space and ASCII control characters 9 to 13 as whitespace.
WORD_PATTERN = r"\S+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced in a lambda for every array element, which would
    make processing a text quadratic in its length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def sliding_reduce(
    values: Column, window_size: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Aggregate each sliding window of ``window_size`` values in a logarithmic number of passes.

    ``combine(left, right, offset)`` merges the aggregates of two windows that start ``offset``
    apart. They overlap only in the last pass, and never if ``window_size`` is a power of two.
    """

    def merge_windows(partials: Column) -> Column:
        count = greatest(size(partials) - offset, lit(0))
        slices = F.slice(partials, 1, count), F.slice(partials, offset + 1, count)
        return zip_with(*slices, lambda left, right: combine(left, right, offset))

    current_size = 1
    while offset := min(current_size, window_size - current_size):
        values = let(values, merge_windows)
        current_size = current_size + offset
    return values


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the text's UTF-8 bytes, treating null as empty."""
    return sha2(or_empty(text), 256)
