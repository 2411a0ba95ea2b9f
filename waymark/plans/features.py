"""Queries for train/test splits, feature engineering and baseline evaluation."""

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import validation
from waymark.operators import baselines, features, metrics, splits
from waymark.operators.encoding import fit_vocabularies
from waymark.operators.master import count_visits_by_category
from waymark.plans import inputs
from waymark.sources.scratch import materialize
from waymark.sources.tables import read_table, read_tables


def _split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(inputs.load_valid_visits(spark, data_dir))


def _predict_baseline_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_visits = inputs.load_valid_visits(spark, data_dir)
    return baselines.usual_mode_predictions(splits.stratified_split(valid_visits))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid visit to train or test in a deterministic, approximately 80/20 split."""
    return splits.holdout_split(
        inputs.load_valid_visits(spark, data_dir).select("transaction_id").distinct()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid visit to train or test in an exact 80/20 split stratified by visit mode."""
    labeled_ids = inputs.load_valid_visits(spark, data_dir).select(
        "transaction_id", "visit_mode_name"
    )
    return splits.stratified_split(labeled_ids).distinct()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vectors and targets of both prediction tasks for every master row."""
    return features.build_feature_matrix(inputs.master(spark, data_dir).rows)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the thirteen features for each trip request using the master table's label encoding."""
    label_counts = count_visits_by_category(read_tables(spark, data_dir))
    requests = read_table(spark, data_dir, "trip_requests")
    return features.build_request_features(
        requests, materialize(fit_vocabularies(label_counts))
    )


def train_only_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid visit with user and attraction statistics from the training set only."""
    return baselines.train_only_entity_stats(_split_ratings(spark, data_dir)).select(
        "transaction_id",
        "side",
        "rating",
        "attraction_avg_rating",
        "attraction_visit_count",
        "user_avg_rating",
        "user_visit_count",
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attraction-mean baseline's residual, stars and verdict for each test visit."""
    predictions = baselines.attraction_mean_predictions(_split_ratings(spark, data_dir))
    return metrics.prediction_residuals(predictions)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ``prediction_residuals`` with 40 equal-width bins."""
    return metrics.residual_histogram(prediction_residuals(spark, data_dir))


def compare_rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the attraction-mean, user-mean and additive rating baselines."""
    predictions = baselines.rating_baseline_predictions(_split_ratings(spark, data_dir))
    scores = metrics.regression_metrics(predictions)
    return metrics.select_best_model(scores, "r2", baselines.RATING_BASELINES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set confusion matrix when predicting each user's most frequent visit mode."""
    return metrics.confusion_matrix(_predict_baseline_modes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's precision, recall and F1 per visit mode and overall.

    The baseline predicts each user's most frequent visit mode.
    """
    return metrics.classification_report(_predict_baseline_modes(spark, data_dir))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all requests against their allowed values and ranges, and quarantine failures."""
    trip_requests = read_table(spark, data_dir, "trip_requests")
    recommendation_requests = read_table(spark, data_dir, "recommendation_requests")
    workspace = inputs.prepare_master_workspace(spark, data_dir, output_dir)
    return validation.validate_requests(
        trip_requests, recommendation_requests, workspace
    )
