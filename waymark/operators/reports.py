"""Descriptive reports.

Unless stated otherwise, ``visits`` is the master table or any DataFrame of valid visits, row-level
or pre-aggregated, that contains the report's grouping columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    desc,
    element_at,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from waymark.functions.numbers import rank_key
from waymark.functions.seasons import MONTH_NAMES, SEASONS, month_name, season
from waymark.operators.joins import union_all
from waymark.operators.ranking import (
    first_per_key,
    with_ranking,
    top_n_rows,
    top_n_per_group,
)
from waymark.operators.tallies import label_counts, mean_rating, aggregate_visits
from waymark.sources.scratch import materialize_all

# Maps the categorical columns of a trip request to the KPI column for their most frequent label.
KPI_CATEGORY_ALIASES = {
    "visit_mode_name": "top_visit_mode",
    "attraction_type": "top_attraction_type",
    "user_continent": "top_continent",
}

# Minimum visit count for an attraction to qualify for the top-rated list.
MIN_VISITS = 50

# Box plot whiskers extend at most this many interquartile ranges beyond the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def _visit_counts(visits: DataFrame, column: str) -> DataFrame:
    return aggregate_visits(visits, column).drop("rating_sum")


def _order_by_visit_count(column: str) -> list[Column]:
    return [desc("visit_count"), asc(column)]


def _order_by_avg_rating(column: str) -> list[Column]:
    return [rank_key("avg_rating").desc(), asc(column)]


def _with_share(counts: DataFrame) -> DataFrame:
    total = F.sum("visit_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", 100.0 * col("visit_count") / total)


def rating_distribution(visits: DataFrame) -> DataFrame:
    """Return the visit count and percentage share per rating."""
    return _with_share(_visit_counts(visits, "rating"))


def visit_mode_distribution(visits: DataFrame) -> DataFrame:
    """Return the visit count and percentage share per visit mode, ranked by visit count."""
    shares = _with_share(_visit_counts(visits, "visit_mode_name"))
    return with_ranking(shares, _order_by_visit_count("visit_mode_name"))


def rating_box_stats(visits: DataFrame, by: str = "visit_mode_name") -> DataFrame:
    """Compute exact rating quartiles, whiskers and outlier counts per group.

    All statistics come from each group's rating histogram, which avoids sorting individual visits.
    """
    group_window = Window.partitionBy(by)
    rating = col("rating")
    count = col("visit_count")
    histogram = aggregate_visits(visits, by, "rating").withColumns(
        {
            "so_far": F.sum(count).over(group_window.orderBy(rating)),
            "size": F.sum(count).over(group_window),
        }
    )

    def rating_at(index: Column) -> Column:
        return F.min(when(col("so_far") > index, rating)).over(group_window)

    def quantile(probability: float) -> Column:
        position = probability * (col("size") - 1)
        lower = rating_at(floor(position))
        upper = rating_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    q1, q3 = col("q1"), col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = rating.between(q1 - max_whisker_length, q3 + max_whisker_length)
    box_stats = (
        histogram.withColumns(
            {"q1": quantile(0.25), "q2": quantile(0.5), "q3": quantile(0.75)}
        )
        .groupBy(by, "size", "q1", "q2", "q3")
        .agg(
            least(F.min(when(is_inlier, rating)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, rating)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(count)).alias("outlier_count"),
        )
    )
    return box_stats.withColumnRenamed("size", "visit_count")


def visits_by_continent(visits: DataFrame) -> DataFrame:
    """Return ranked visit counts per user continent."""
    return with_ranking(
        _visit_counts(visits, "user_continent"), _order_by_visit_count("user_continent")
    )


def monthly_visits(visits: DataFrame) -> DataFrame:
    """Return the visit count for each of the twelve calendar months, summed across years."""
    months = visits.sparkSession.range(1, len(MONTH_NAMES) + 1, numPartitions=1)
    month = col("id").cast("int")
    return (
        months.select(month.alias("visit_month"), month_name(month).alias("month_name"))
        .join(_visit_counts(visits, "visit_month"), "visit_month", "left")
        .fillna(0, ["visit_count"])
    )


def season_ratings(visits: DataFrame) -> DataFrame:
    """Return the mean rating for each of the four seasons, or null if a season has no visits."""
    season_order = col("id").cast("int")
    seasons = visits.sparkSession.range(1, len(SEASONS) + 1, numPartitions=1).select(
        element_at(lit(list(SEASONS)), season_order).alias("season"),
        season_order.alias("season_order"),
    )
    season_aggregates = aggregate_visits(
        visits, season(col("visit_month")).alias("season")
    )
    return seasons.join(season_aggregates, "season", "left").select(
        "season", "season_order", mean_rating().alias("avg_rating")
    )


def top_countries(visits: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` user countries by visit count."""
    return top_n_rows(
        _visit_counts(visits, "user_country"), _order_by_visit_count("user_country"), k
    )


def top_types_by_visits(visits: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` attraction types by visit count."""
    return top_n_rows(
        _visit_counts(visits, "attraction_type"),
        _order_by_visit_count("attraction_type"),
        k,
    )


def top_types_by_rating(visits: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` attraction types by mean rating, with no minimum visit count."""
    type_aggregates = aggregate_visits(visits, "attraction_type")
    avg_ratings = type_aggregates.select(
        "attraction_type", mean_rating().alias("avg_rating")
    )
    return top_n_rows(avg_ratings, _order_by_avg_rating("attraction_type"), k)


def popular_attraction_ratings(
    visits: DataFrame, min_visits: int = MIN_VISITS
) -> DataFrame:
    """Return the mean rating of each attraction with at least ``min_visits`` visits.

    The threshold excludes unreliable means. Attractions with the same name are grouped together.
    """
    return (
        aggregate_visits(visits, "attraction_name")
        .filter(col("visit_count") >= min_visits)
        .select("attraction_name", mean_rating().alias("avg_rating"), "visit_count")
    )


def top_attractions(
    visits: DataFrame, min_visits: int = MIN_VISITS, k: int = 15
) -> DataFrame:
    """Return the ``k`` highest-rated attractions with at least ``min_visits`` visits."""
    return top_n_rows(
        popular_attraction_ratings(visits, min_visits),
        _order_by_avg_rating("attraction_name"),
        k,
    )


class ReportAggregates(NamedTuple):
    """Three aggregates of the valid visits that feed every report except the correlations.

    Attributes:
        calendar: Grouped by visit mode, month and rating.
        homes: Grouped by user country and continent, with the user count in ``id_count``.
        places: Grouped by attraction name and type, with the attraction count in ``id_count``.
    """

    calendar: DataFrame
    homes: DataFrame
    places: DataFrame

    @classmethod
    def of(
        cls, visits: DataFrame, user_visits: DataFrame, attraction_visits: DataFrame
    ) -> ReportAggregates:
        """Build and materialize the aggregates.

        ``user_visits`` and ``attraction_visits`` cover the same visits as ``visits``, enriched
        with user and attraction labels respectively.
        """

        def aggregate_by_labels(df: DataFrame, key: str, *labels: str) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in ("visit_count", "rating_sum"))
            id_count = F.count(key).alias("id_count")
            return (
                aggregate_visits(df, key, *labels).groupBy(*labels).agg(*sums, id_count)
            )

        aggregates = materialize_all(
            aggregate_visits(visits, "visit_mode_name", "visit_month", "rating"),
            aggregate_by_labels(
                user_visits, "user_id", "user_country", "user_continent"
            ),
            aggregate_by_labels(
                attraction_visits, "attraction_id", "attraction_name", "attraction_type"
            ),
        )
        return cls(*aggregates)

    def label_counts(self) -> DataFrame:
        """Return the visit count per label for each KPI category."""
        return union_all(
            label_counts(aggregate, column)
            for aggregate, column in zip(
                self, ("visit_mode_name", "user_continent", "attraction_type")
            )
        )


def kpi_metrics(aggregates: ReportAggregates) -> DataFrame:
    """Return the visit count, distinct user and attraction counts, and mean rating."""

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return aggregates.homes.agg(
        sum_or_zero("visit_count").alias("visit_count"),
        sum_or_zero("id_count").alias("user_count"),
        aggregates.places.agg(sum_or_zero("id_count"))
        .scalar()
        .alias("attraction_count"),
        try_divide(sum_or_zero("rating_sum"), sum_or_zero("visit_count")).alias(
            "avg_rating"
        ),
    )


def modal_categories(counts: DataFrame) -> DataFrame:
    """Return the most frequent visit mode, attraction type and continent, with visit counts."""
    kpi_counts = counts.filter(col("column_name").isin(*KPI_CATEGORY_ALIASES))
    return first_per_key(kpi_counts, ["column_name"], _order_by_visit_count("label"))


def kpi_summary(aggregates: ReportAggregates) -> DataFrame:
    """Return one row combining ``kpi_metrics`` with the labels from ``modal_categories``."""
    label_columns = [
        F.max(when(col("column_name") == column, col("label"))).alias(alias)
        for column, alias in KPI_CATEGORY_ALIASES.items()
    ]
    metrics = kpi_metrics(aggregates)
    top_labels = (
        modal_categories(aggregates.label_counts()).agg(struct(*label_columns)).scalar()
    )
    return metrics.withColumn("commonest", top_labels).select(
        *metrics.columns, "commonest.*"
    )


def approx_kpi_summary(visits: DataFrame) -> DataFrame:
    """Compute KPIs per year and overall ('all'), with approximate distinct counts.

    Requires row-level visits. One scan builds HyperLogLog sketches per year, which are then
    merged for the overall row.
    """
    yearly_sketches = visits.groupBy("visit_year").agg(
        F.count("*").alias("visit_count"),
        F.sum("rating").alias("rating_sum"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        hll_sketch_agg("attraction_id", SKETCH_PRECISION).alias("attractions"),
    )
    kpi_columns = [
        coalesce(F.sum("visit_count"), lit(0)).alias("visit_count"),
        try_divide(F.sum("rating_sum"), F.sum("visit_count")).alias("avg_rating"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("attractions")).alias("approx_attractions"),
    ]
    yearly_kpis = yearly_sketches.groupBy(
        col("visit_year").cast("string").alias("year_label")
    ).agg(*kpi_columns)
    return yearly_kpis.unionByName(
        yearly_sketches.agg(lit("all").alias("year_label"), *kpi_columns)
    )


def category_domains(vocabularies: DataFrame) -> DataFrame:
    """List the modes, attraction types and continents allowed in trip requests, numbered from 1."""
    allowed_values = vocabularies.filter(col("column_name").isin(*KPI_CATEGORY_ALIASES))
    return allowed_values.select(
        "column_name", "label", (col("code") + 1).alias("slot")
    )


def regions_by_continent(visits: DataFrame) -> DataFrame:
    """List the distinct user regions per continent, numbered from 1 in lexicographic order."""
    row_number = F.row_number().over(
        Window.partitionBy("user_continent").orderBy("user_region")
    )
    return (
        visits.select("user_continent", "user_region")
        .distinct()
        .withColumn("slot", row_number)
    )


def user_activity_summary(visits: DataFrame) -> DataFrame:
    """Return the user id range and the user with the most visits, breaking ties by lowest id."""
    user_aggregates = aggregate_visits(
        visits.filter(col("user_id").isNotNull()), "user_id"
    )
    return user_aggregates.agg(
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
        min_by("user_id", struct(-col("visit_count"), "user_id")).alias("top_user_id"),
        F.max("visit_count").alias("top_user_visits"),
    )


def user_history(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's first ``n`` rating history entries and total entry count.

    Requires row-level visits. Entries are deduplicated on attraction name, type and rating, so an
    attraction given two different ratings has two entries.
    """
    entry_columns = ["attraction_name", "attraction_type", "rating"]
    entries = visits.groupBy("user_id", *entry_columns).agg(
        F.min("transaction_id").alias("first_seen")
    )
    history_sizes = entries.groupBy("user_id").agg(
        F.count("first_seen").alias("history_size")
    )
    return (
        top_n_per_group(entries, ["user_id"], ["first_seen"], n)
        .join(history_sizes, "user_id")
        .select("user_id", col("ranking").alias("slot"), *entry_columns, "history_size")
    )
