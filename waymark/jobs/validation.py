"""Validate requests against their input form constraints and quarantine invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waymark.operators.joins import union_all
from waymark.operators.requests import (
    validate_recommendation_requests,
    validate_trip_requests,
)
from waymark.sources.folders import Folder
from waymark.sources.master import load_master
from waymark.sources.scratch import create_scratch_folder


def validate_requests(
    trips_df: DataFrame, recommendations_df: DataFrame, workspace: Folder
) -> DataFrame:
    """Validate requests against the saved master table and return one result per request.

    Invalid requests are quarantined with their field values.
    """
    master = load_master(workspace)
    is_valid = col("failed_fields") == ""
    validated_dfs = create_scratch_folder(workspace.spark).write_all(
        {
            "trip": validate_trip_requests(trips_df, master),
            "recommendation": validate_recommendation_requests(
                recommendations_df, master
            ),
        }
    )
    invalid_dfs = {
        f"{kind}_requests": df.filter(~is_valid) for kind, df in validated_dfs.items()
    }
    (workspace / "quarantine").write_all(invalid_dfs)
    result_cols = ["request_id", is_valid.alias("is_valid"), "failed_fields"]
    return union_all(
        df.select(lit(kind).alias("request_kind"), *result_cols)
        for kind, df in validated_dfs.items()
    )
