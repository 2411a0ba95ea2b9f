"""Tests for training, persistence and inference of individual models."""

import numpy as np
import pytest
from pytest import approx

from tests import least_squares, tables
from tests.compare import assert_same_rows, run_sql
from waymark.plans import (
    preparation_sql,
    recommendations,
    recommendations_sql,
)
from waymark.sources.schemas import VISITS_SCHEMA


def write_edge_case_variant(folder, **overrides):
    """Write the edge-case tables with the given visit columns set to constant values."""
    edge_case_tables = tables.generate_edge_case_tables()
    visits = [
        tuple((dict(zip(VISITS_SCHEMA.names, visit)) | overrides).values())
        for visit in edge_case_tables["visits"]
    ]
    return tables.write_tables(folder, edge_case_tables | {"visits": visits})


def test_recommendations_include_predicted_rating_per_user(spark, odd_dir):
    feature_table = run_sql(
        f"""
        WITH codes AS ({preparation_sql.LABEL_VOCABULARIES}),
        travellers AS (
          SELECT user_id, visit_mode_name_encoded, user_continent_encoded, user_region_encoded,
                 user_avg_rating, user_visit_count
          FROM ({preparation_sql.MASTER}) GROUP BY 1, 2, 3, 4, 5, 6
          QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY count(*) DESC, visit_mode_name_encoded) = 1)
        SELECT *, 2023 AS visit_year, 6 AS visit_month, 1 AS is_peak_season,
               (SELECT code FROM codes WHERE label = 'Summer') AS season_encoded,
               (SELECT code FROM codes WHERE column_name = 'attraction_type'
                                         AND label = attraction_type) AS attraction_type_encoded
        FROM (SELECT user_id, ranking, attraction_id, score
              FROM ({recommendations_sql.HYBRID_RECOMMENDATIONS}))
        JOIN ({recommendations_sql.ITEM_PROFILES}) USING (attraction_id)
        LEFT JOIN travellers USING (user_id)
        """,
        odd_dir,
    )
    features = feature_table.to_pandas().fillna(
        {"user_avg_rating": 4.0, "user_visit_count": 5}
    )
    predictions = least_squares.fit(least_squares.split_master(odd_dir))(features)
    expected = feature_table.select(range(4)).append_column(
        "predicted_rating", [predictions]
    )
    actual_df = recommendations.recommendations_with_predicted_rating(spark, odd_dir)
    assert_same_rows(actual_df, expected)
