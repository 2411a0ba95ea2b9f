"""Input loaders and workspace setup shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs.recommender import save_recommender
from waymark.operators.cleaning import filter_valid_visits
from waymark.operators.master import (
    build_master,
    aggregate_visits_by_attraction,
    aggregate_visits_by_user,
)
from waymark.operators.sizing import materialize_if_large
from waymark.recommend.lists import get_requesting_users
from waymark.sources.folders import Folder
from waymark.sources.master import Master, save_master
from waymark.sources.scratch import open_workspace
from waymark.sources.tables import read_table, read_tables


def load_valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid visits with their visit mode name, without joining any other table."""
    visits, modes = (
        read_table(spark, data_dir, name) for name in ("visits", "visit_modes")
    )
    return filter_valid_visits(visits, modes)


def load_user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid visits aggregated per user, with the user's location."""
    tables = read_tables(spark, data_dir)
    return aggregate_visits_by_user(
        filter_valid_visits(tables.visits, tables.visit_modes), tables
    )


def load_attraction_aggregates(
    spark: SparkSession, data_dir: str, visits: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``visits`` (default: all valid visits) per attraction, with its name and type."""
    return aggregate_visits_by_attraction(
        load_valid_visits(spark, data_dir) if visits is None else visits,
        read_table(spark, data_dir, "attractions"),
        read_table(spark, data_dir, "attraction_types"),
    )


def load_requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users who requested recommendations."""
    return materialize_if_large(
        get_requesting_users(read_table(spark, data_dir, "recommendation_requests"))
    )


def master(spark: SparkSession, data_dir: str) -> Master:
    """Build the master table from the raw tables without saving it."""
    return build_master(read_tables(spark, data_dir))


def prepare_master_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Folder:
    """Build the master table from the raw tables, save it and return its workspace."""
    workspace = open_workspace(spark, output_dir)
    save_master(master(spark, data_dir), workspace)
    return workspace


def prepare_recommender_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Folder:
    """Build the recommender from the raw tables, save it and return its workspace."""
    workspace = open_workspace(spark, output_dir)
    save_recommender(
        load_valid_visits(spark, data_dir),
        load_attraction_aggregates(spark, data_dir),
        workspace,
    )
    return workspace
