"""Descriptive report queries over valid visits. Each joins only the tables that it needs."""

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import exploration
from waymark.operators import correlation, reports
from waymark.operators.cleaning import fill_missing, with_seasons
from waymark.operators.encoding import fit_vocabularies
from waymark.operators.joins import join_lookups
from waymark.operators.master import count_visits_by_category
from waymark.operators.sizing import repartition_if_small
from waymark.operators.tallies import attach_entity_stats
from waymark.plans import inputs
from waymark.sources.tables import read_table, read_tables


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all descriptive reports for the saved master table and return them in long format."""
    return exploration.exploration_report(
        inputs.prepare_master_workspace(spark, data_dir, output_dir)
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return KPIs, five distributions and the top 10 attractions from the saved master table."""
    return exploration.dashboard_snapshot(
        inputs.prepare_master_workspace(spark, data_dir, output_dir)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and percentage per rating."""
    return reports.rating_distribution(inputs.load_valid_visits(spark, data_dir))


def visit_mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and percentage per visit mode (the mode models' class balance)."""
    return reports.visit_mode_distribution(inputs.load_valid_visits(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the ratings per visit mode."""
    return reports.rating_box_stats(inputs.load_valid_visits(spark, data_dir))


def visits_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by the user's home continent."""
    return reports.visits_by_continent(inputs.load_user_aggregates(spark, data_dir))


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per calendar month across all years."""
    return reports.monthly_visits(inputs.load_valid_visits(spark, data_dir))


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per season."""
    return reports.season_ratings(inputs.load_valid_visits(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the rating, time columns and user and attraction stats."""
    valid_visits = inputs.load_valid_visits(spark, data_dir)
    return correlation.correlation_matrix(
        with_seasons(
            attach_entity_stats(repartition_if_small(valid_visits), valid_visits)
        )
    )


def modal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent visit mode, attraction type and continent, with visit counts."""
    return reports.modal_categories(
        count_visits_by_category(read_tables(spark, data_dir))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit count, distinct user and attraction counts, mean rating and modal categories."""
    loaders = (
        inputs.load_valid_visits,
        inputs.load_user_aggregates,
        inputs.load_attraction_aggregates,
    )
    return reports.kpi_summary(
        reports.ReportAggregates.of(*(loader(spark, data_dir) for loader in loaders))
    )


def approx_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per year and overall, with approximate distinct user and attraction counts."""
    return reports.approx_kpi_summary(inputs.load_valid_visits(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 home countries by visit count."""
    return reports.top_countries(inputs.load_user_aggregates(spark, data_dir))


def top_types_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 attraction types by visit count."""
    return reports.top_types_by_visits(
        inputs.load_attraction_aggregates(spark, data_dir)
    )


def top_types_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 attraction types by mean rating."""
    return reports.top_types_by_rating(
        inputs.load_attraction_aggregates(spark, data_dir)
    )


def top_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 top-rated attractions among those with at least 50 visits."""
    return reports.top_attractions(inputs.load_attraction_aggregates(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed continents, attraction types and visit modes for a trip request."""
    category_counts = count_visits_by_category(read_tables(spark, data_dir))
    return reports.category_domains(fit_vocabularies(category_counts))


def regions_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct home regions of visitors from each continent."""
    return reports.regions_by_continent(inputs.load_user_aggregates(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID range and the most active user."""
    return reports.user_activity_summary(inputs.load_valid_visits(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first 10 entries of each requesting user's rating history."""
    attractions = read_table(spark, data_dir, "attractions")
    attraction_types = read_table(spark, data_dir, "attraction_types")
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    visits = join_lookups(
        inputs.load_valid_visits(spark, data_dir), "left_semi", user_id=requesting_users
    )
    enriched_visits = join_lookups(
        join_lookups(visits, attraction_id=attractions),
        attraction_type_id=attraction_types,
    )
    return reports.user_history(fill_missing(enriched_visits))
