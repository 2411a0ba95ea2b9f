import math

from pyspark.sql.functions import lit

from waymark.functions.numbers import (
    finite_or_zero,
    rank_key,
    ratio_or_zero,
    round_half_even,
)
from waymark.functions.ratings import clip_rating, rating_stars, rating_verdict
from waymark.functions.seasons import is_peak_season, month_name, season


def apply_to_values(spark, column_fn, values, data_type="double"):
    return list(
        spark.range(1)
        .select(*(column_fn(lit(v).cast(data_type)) for v in values))
        .first()
    )


def test_season_defaults_to_autumn(spark):
    months = [12, 2, 3, 5, 6, 8, 9, 11, 0, 13, None]
    expected = ["Winter"] * 2 + ["Spring"] * 2 + ["Summer"] * 2 + ["Autumn"] * 5
    assert apply_to_values(spark, season, months, "int") == expected


def test_peak_season_includes_december(spark):
    assert apply_to_values(spark, is_peak_season, [1, 5, 6, 8, 9, 12, None], "int") == [
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_month_name_is_null_for_out_of_range_months(spark):
    assert apply_to_values(spark, month_name, [0, 1, 12, 13], "int") == [
        None,
        "Jan",
        "Dec",
        None,
    ]


def test_clip_rating_preserves_null(spark):
    assert apply_to_values(spark, clip_rating, [0.5, 3.3, 5.5, None]) == [
        1.0,
        3.3,
        5.0,
        None,
    ]


def test_rating_stars_and_verdict_at_half_point_boundaries(spark):
    ratings = [4.5, 3.5, 2.5, 2.49]
    assert apply_to_values(spark, rating_stars, ratings) == [4, 4, 2, 2]
    assert apply_to_values(spark, rating_verdict, ratings) == [
        "Excellent",
        "Good",
        "Average",
        "Poor",
    ]


def test_round_half_even_uses_scaled_double(spark):
    rounded = apply_to_values(
        spark, lambda x: round_half_even(x, 2), [4.015, 4.125, 4.375]
    )
    assert rounded == [4.01, 4.12, 4.38]


def test_rank_key_rounds_to_nine_decimal_places(spark):
    noisy, exact, higher = apply_to_values(
        spark, rank_key, [0.1 + 0.2, 0.3, 0.300000002]
    )
    assert noisy == exact < higher


def test_non_finite_values_and_undefined_ratios_default_to_zero(spark):
    values = [None, math.nan, math.inf, -math.inf, -2.5]
    assert apply_to_values(spark, finite_or_zero, values) == [0, 0, 0, 0, -2.5]
    assert apply_to_values(spark, lambda x: ratio_or_zero(lit(1), x), [0, None, 4]) == [
        0,
        0,
        0.25,
    ]
