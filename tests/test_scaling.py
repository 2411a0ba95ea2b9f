"""Tests for the properties needed to scale to large and skewed datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when, xxhash64

from tests.compare import assert_same_rows, collect_sorted_rows
from waymark import session
from waymark.jobs import training
from waymark.operators import sizing
from waymark.operators.joins import MAX_HOT_KEYS, find_hot_keys, join_lookups
from waymark.operators.ranking import top_n_per_group, with_position
from waymark.operators.splits import holdout_split, stratified_split
from waymark.plans import (
    features,
    inputs,
    recommendations,
    reports,
)
from waymark.recommend import collaborative
from waymark.recommend.hybrid import fit_recommender
from waymark.recommend.lists import with_attraction_details
from waymark.sources.scratch import materialize


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    bucket = col("id") % 6
    key = when(bucket < 2, 7).when(bucket > 2, col("id"))
    return spark.range(24_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(0, 24_000, 7).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, names, how, no_broadcast):
    assert_same_rows(
        join_lookups(skewed, how, key=names), skewed.join(names, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, names, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = (
            join_lookups(skewed, key=names)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(size for _, size in partition_sizes) < 24_000 / 4


def test_hot_keys_are_detected_and_capped(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])["key"]
    assert 7 in hot_keys and len(hot_keys) <= MAX_HOT_KEYS


def test_table_of_unknown_size_is_not_broadcast(spark, skewed, capsys):
    unknown_size_df = spark.sparkContext.parallelize([(7, "a")]).toDF(
        "key long, name string"
    )
    assert "Broadcast" not in get_query_plan(
        join_lookups(skewed, key=unknown_size_df), capsys
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    ranked_df = top_n_per_group(
        skewed.withColumn("value", rand(1)), ["key"], ["value"], 20
    )
    assert "20, Partial" in get_query_plan(ranked_df, capsys)


def test_task_memory_is_heap_divided_by_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    assert session.task_memory_mb(spark) * cores == pytest.approx(6 * 1024, rel=0.15)
    monkeypatch.setattr(session, "is_local", lambda spark: False)
    assert session.task_memory_mb(spark) == 1024


def test_positions_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_position(
            spark.range(3000).select(xxhash64("id").alias("key")), "key"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [position for _, position in collect_sorted_rows(numbered_df)] == list(
        range(1, 3001)
    )


@pytest.mark.parametrize("split", [holdout_split, stratified_split])
def test_split_is_independent_of_row_order_and_partitioning(spark, odd_dir, split):
    visits_df = inputs.load_valid_visits(spark, odd_dir)
    assert_same_rows(
        split(visits_df.repartition(5).sortWithinPartitions("rating")), split(visits_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_summary,
        reports.correlation_matrix,
        features.residual_histogram,
        features.confusion_matrix,
        recommendations.item_profiles,
        recommendations.cold_start_recommend,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, query, capsys):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    plan = get_query_plan(reports.rating_distribution(spark, odd_dir), capsys)
    assert "GreaterThanOrEqual(visit_year,2000)" in plan
    assert (
        "struct<visit_year:int,visit_month:int,visit_mode_id:bigint,rating:int>" in plan
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "no_visits_dir"])
def test_approximate_kpis_are_within_tolerance(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    visits = inputs.load_valid_visits(spark, data_dir).collect()
    groups = {"all": visits}
    for visit in visits:
        groups.setdefault(str(visit.visit_year), []).append(visit)

    estimates = reports.approx_kpi_summary(spark, data_dir).collect()
    assert sorted(row.year_label for row in estimates) == sorted(groups)
    for year_label, visit_count, avg_rating, user_count, attraction_count in estimates:
        group = groups[year_label]
        assert visit_count == len(group)
        assert avg_rating == (
            pytest.approx(sum(v.rating for v in group) / visit_count) if group else None
        )
        for estimate, column in (
            (user_count, "user_id"),
            (attraction_count, "attraction_id"),
        ):
            assert estimate == pytest.approx(
                len({v[column] for v in group} - {None}), 0.05, 2
            )


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return fit_recommender(
        inputs.load_valid_visits(spark, odd_dir),
        inputs.load_attraction_aggregates(spark, odd_dir),
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Evaluates all columns."""
    arrow_table = df.withColumn("partition", spark_partition_id()).toArrow()
    return np.bincount(arrow_table["partition"]).max() / len(arrow_table)


def test_attraction_details_join_distributes_hot_key(
    spark, model, no_broadcast, fixed_partitions
):
    attraction_id = (
        when(col("id") % 10 > 0, 3).otherwise(col("id") % 7).alias("attraction_id")
    )
    recommendations_df = spark.range(8000, numPartitions=8).select(
        col("id").alias("user_id"), attraction_id
    )
    enriched_df = with_attraction_details(recommendations_df, model.content.profiles)
    assert_same_rows(
        enriched_df,
        recommendations_df.join(model.content.profiles, "attraction_id").select(
            enriched_df.columns
        ),
    )
    assert max_partition_fraction(enriched_df) < 0.5


def test_long_list_threshold_does_not_change_recommendations(model, request):
    users_df = materialize(model.collaborative.lengths.select("user_id"))
    expected = collaborative.recommend_collaborative(
        model.collaborative, users_df, n=2
    ).toArrow()
    request.getfixturevalue("no_broadcast")
    actual_df = collaborative.recommend_collaborative(
        model.collaborative, users_df, n=2, long_list=5
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("tasks", [150, 300])
def test_lookup_join_partition_count_scales_with_input_size(
    skewed, names, no_broadcast, monkeypatch, tasks
):
    monkeypatch.setattr(
        sizing, "SHUFFLE_TASK_BYTES", sizing.estimate_input_bytes(skewed) // tasks
    )
    joined_df = join_lookups(skewed, key=names)
    assert joined_df.rdd.getNumPartitions() == tasks
    assert_same_rows(joined_df, skewed.join(names, "key", "left"))


def test_fit_collaborative_evaluates_active_interactions_once(
    spark, worked_dir, monkeypatch, no_broadcast
):
    row_counter = spark.sparkContext.accumulator(0)
    original_active_interactions = collaborative.active_interactions

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def spy_active_interactions(visits_df, support):
        return original_active_interactions(visits_df, support).mapInArrow(
            count_rows, visits_df.schema
        )

    monkeypatch.setattr(collaborative, "active_interactions", spy_active_interactions)
    monkeypatch.setattr(collaborative, "nearest_users", lambda ratings, _: ratings)
    visits_df = materialize(
        inputs.load_valid_visits(spark, worked_dir).dropna(
            subset=collaborative.USER_ITEM_KEY
        )
    )
    collaborative.fit_collaborative(
        visits_df, support=collaborative.SupportThresholds(1, 1)
    )
    assert 0 < row_counter.value == visits_df.count()


def test_leakage_check_does_not_rematerialize_id_columns(spark, odd_dir, monkeypatch):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(training, "materialize", spy_materialize)
    training.check_rating_leakage(inputs.master(spark, odd_dir).rows)
    assert "user_avg_rating" in materialized_columns and not any(
        name.endswith("_id") for name in materialized_columns
    )
