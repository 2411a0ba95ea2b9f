"""Tests against hand-calculated results, validating both the code and its reference SQL."""

import numpy as np
import pytest
from pytest import approx

from tests.compare import collect_sorted_rows
from waymark.operators.reports import rating_box_stats, top_attractions, user_history
from waymark.plans import inputs, recommendations, reports
from waymark.recommend.collaborative import recommend_collaborative
from waymark.recommend.content import recommend_content
from waymark.recommend.hybrid import fit_recommender, recommend_hybrid
from waymark.recommend.interactions import SupportThresholds


def test_kpi_summary(spark, worked_dir):
    summary_df = reports.kpi_summary(spark, worked_dir)
    assert collect_sorted_rows(summary_df) == [
        (12, 6, 5, 3.75, "Couples", "Beach", "Europe")
    ]


def test_quartiles_are_interpolated(spark, worked_dir):
    box_stats_df = reports.rating_box_stats(spark, worked_dir)
    assert collect_sorted_rows(box_stats_df, "visit_mode_name", "q1", "q2", "q3") == [
        ("Business", 5, 5, 5),
        ("Couples", 4, 4.5, 5),
        ("Family", 3.5, 4, 4.5),
        ("Friends", 2.5, 3, 3.5),
        ("Solo", 1.5, 2, 2.5),
    ]


def test_whiskers_end_at_most_extreme_non_outlier_ratings(spark):
    ratings = [("a", n) for n in (1, 2, 3, 4, 4, 4, 4, 4, 4, 5, 5, 5, 5)]
    ratings += [("b", n) for n in (1, 4, 4, 4, 5)]
    box_stats_df = rating_box_stats(
        spark.createDataFrame(ratings, "visit_mode_name string, rating int")
    )
    assert collect_sorted_rows(box_stats_df) == [
        ("a", 13, 4, 4, 5, 3, 5, 2),
        ("b", 5, 4, 4, 4, 4, 4, 2),
    ]


def test_correlations(spark, worked_dir):
    ratings = [5, 3, 5, 4, 4, 5, 2, 4, 3, 5, 1, 4]
    feature_values = {
        "is_peak_season": [0, 1, 1, 0, 1, 0, 1, 0, 0, 1, 0, 0],
        "user_visit_count": [3] * 9 + [1] * 3,
        "attraction_visit_count": [3, 4, 4, 3, 4, 2, 4, 2, 2, 2, 1, 3],
    }
    correlations = {
        row[:2]: row[2]
        for row in collect_sorted_rows(reports.correlation_matrix(spark, worked_dir))
    }
    for name, values in feature_values.items():
        assert correlations[name, "rating"] == approx(
            np.corrcoef(values, ratings)[0, 1]
        )


def test_top_attractions_groups_by_name(spark, worked_dir):
    top_df = top_attractions(
        inputs.load_attraction_aggregates(spark, worked_dir), min_visits=4
    )
    assert collect_sorted_rows(top_df) == [
        ("Gallery", 3.5, 4, 2),
        ("Garden", 4.25, 4, 1),
    ]


def test_item_profiles(spark, worked_dir):
    profiles_df = recommendations.item_profiles(spark, worked_dir)
    assert collect_sorted_rows(
        profiles_df, "attraction_id", "type_code", "scaled_visits", "scaled_rating"
    ) == [
        approx((10, 0, 2 / 3, 20 / 21)),
        approx((20, 1, 1, 5 / 7)),
        approx((30, 2, 1 / 3, 1)),
        approx((40, 2, 1 / 3, 6 / 7)),
        (50, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def model(spark, worked_dir):
    visits_df = inputs.load_valid_visits(spark, worked_dir)
    attractions_df = inputs.load_attraction_aggregates(spark, worked_dir)
    return fit_recommender(
        visits_df, attractions_df, support=SupportThresholds(user=3, attraction=2)
    )


@pytest.fixture(scope="module")
def askers(spark):
    """Return the target users: an active user, a single-visit user and an unknown user."""
    return spark.createDataFrame([(1,), (4,), (99,)], "user_id long")


def assert_recommendations(actual_df, expected):
    assert collect_sorted_rows(
        actual_df, "user_id", "ranking", "attraction_id", "score"
    ) == [
        approx((user_id, ranking, *entry), abs=1e-6)
        for user_id, scores in expected.items()
        for ranking, entry in enumerate(scores.items(), start=1)
    ]


def test_collaborative_recommendations(model, askers):
    cold_start_scores = {10: 4.5, 30: 4.5, 20: 3.5}
    expected = {
        1: {30: 4.762457, 40: 0.712628},
        4: cold_start_scores,
        99: cold_start_scores,
    }
    assert_recommendations(
        recommend_collaborative(model.collaborative, askers, n=3), expected
    )


def test_content_based_recommendations(model, askers):
    expected = {
        1: {30: 1.808266, 40: 1.757130, 50: 0},
        4: {30: 0.998305, 20: 0.844565, 10: 0.405826},
        99: {30: 4.5, 10: 4.333333, 40: 4},
    }
    assert_recommendations(recommend_content(model.content, askers, n=3), expected)


def test_hybrid_recommendations(model, askers):
    expected = {
        1: {30: 1, 40: 0.478469, 50: 0},
        4: {30: 1, 20: 0.805066, 10: 0.762606},
        99: {30: 1, 10: 0.985185, 20: 0.777778},
    }
    assert_recommendations(recommend_hybrid(model, askers, n=3), expected)
