"""Train candidate models for each prediction task on the master table and save the best one.

The reported metrics are optimistic: the master table's mean features include each row's own rating
(target leakage), and model selection uses the test set. ``check_rating_leakage`` measures the
target leakage, which is the larger effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waymark.models import mode, rating
from waymark.models.predictor import (
    Predictor,
    TrainingSet,
    feature_importance,
    save_model,
)
from waymark.operators import metrics
from waymark.operators.baselines import leak_free_stats
from waymark.operators.joins import union_all
from waymark.operators.splits import filter_test_rows
from waymark.session import in_parallel
from waymark.sources.folders import Folder
from waymark.sources.master import load_master
from waymark.sources.scratch import materialize

FitFn = Callable[[TrainingSet], Predictor]
PredictFn = Callable[[Predictor, DataFrame], DataFrame]

RATING_MODEL = "rating_model"
MODE_MODEL = "visit_mode_model"

# Candidate models for each task. Ties go to the one listed first.
RATING_TRAINERS = (
    rating.fit_linear_regression,
    rating.fit_forest_regressor,
    rating.fit_boosted_regressor,
)
MODE_TRAINERS = (
    mode.fit_logistic_classifier,
    mode.fit_forest_classifier,
    mode.fit_boosted_classifier,
)


def _fit_candidates(
    trainers: Sequence[FitFn],
    train: TrainingSet,
    predict: PredictFn,
    test_df: DataFrame,
) -> tuple[dict[str, Predictor], dict[str, DataFrame]]:
    """Fit candidates in parallel and return the models and materialized predictions by name."""

    def fit_and_predict(fit: FitFn) -> tuple[Predictor, DataFrame]:
        predictor = fit(train)
        return predictor, materialize(predict(predictor, test_df).drop(*train.features))

    results = in_parallel(
        test_df.sparkSession, [partial(fit_and_predict, fit) for fit in trainers]
    )
    return (
        {predictor.name: predictor for predictor, _ in results},
        {predictor.name: predictions for predictor, predictions in results},
    )


def _write_comparison(
    scores_df: DataFrame,
    metric: str,
    model_names: Sequence[str],
    train: TrainingSet,
    reports: Folder,
) -> tuple[DataFrame, str]:
    """Write the model comparison and return it with the name of the best model.

    The comparison has one row per candidate, even if the test set is empty.
    """
    candidates_df = reports.spark.tvf.explode(lit(list(model_names))).select(
        col("col").alias("model_name"), lit(train.size).cast("long").alias("train_rows")
    )
    scored_df = candidates_df.join(scores_df, "model_name", "left").fillna(
        0, ["test_rows"]
    )
    comparison_df = reports.write(
        "model_comparison", metrics.select_best_model(scored_df, metric, model_names)
    )
    return comparison_df, comparison_df.filter("is_best").first().model_name


def train_rating_models(
    workspace: Folder, trainers: Sequence[FitFn] = RATING_TRAINERS
) -> DataFrame:
    """Train rating models, save the best by held-out R squared, and return the comparison.

    Also reports the best model's residuals and residual histogram, and the random forest's feature
    importances.
    """
    master = load_master(workspace)
    reports = workspace / "reports" / RATING_MODEL
    examples_df = rating.rating_examples(master.rows)
    train = rating.rating_training_set(examples_df)
    test_df = filter_test_rows(examples_df)
    models, predictions = _fit_candidates(
        trainers, train, rating.predict_ratings, test_df
    )
    scores_df = metrics.regression_metrics(union_all(predictions.values()))
    comparison_df, best_name = _write_comparison(
        scores_df, "r2", list(models), train, reports
    )

    diagnostics = {
        "prediction_residuals": metrics.prediction_residuals(predictions[best_name]),
        "residual_histogram": metrics.residual_histogram(predictions[best_name]),
        "feature_importance": feature_importance(
            workspace.spark, models.get("Random Forest", models[best_name])
        ),
    }
    reports.write_all(diagnostics)
    save_model(models[best_name], master.vocabularies, workspace / RATING_MODEL)
    return comparison_df


def train_visit_mode_models(
    workspace: Folder, trainers: Sequence[FitFn] = MODE_TRAINERS
) -> DataFrame:
    """Train visit mode models, save the best by held-out weighted F1, and return the comparison.

    Also reports the best model's confusion matrix, per-class metrics and feature importances.
    The logistic model has no feature importances.
    """
    master = load_master(workspace)
    reports = workspace / "reports" / MODE_MODEL
    examples_df = mode.mode_examples(master.rows)
    train = mode.mode_training_set(examples_df, master.vocabularies)
    test_df = filter_test_rows(examples_df)
    models, predictions = _fit_candidates(
        trainers, train, mode.predict_visit_modes, test_df
    )
    scores_df = metrics.classification_metrics(union_all(predictions.values()))
    comparison_df, best_name = _write_comparison(
        scores_df, "weighted_f1", list(models), train, reports
    )

    diagnostics = {
        "confusion_matrix": metrics.confusion_matrix(predictions[best_name]),
        "classification_report": metrics.classification_report(predictions[best_name]),
        "feature_importance": feature_importance(workspace.spark, models[best_name]),
    }
    reports.write_all(diagnostics)
    save_model(models[best_name], master.vocabularies, workspace / MODE_MODEL)
    return comparison_df


def check_rating_leakage(master: DataFrame) -> DataFrame:
    """Measure target leakage by evaluating linear regression with all-row and train-only stats."""
    examples_df = rating.rating_examples(master)

    def fit_and_predict(variant: str, df: DataFrame) -> DataFrame:
        model = rating.fit_linear_regression(rating.rating_training_set(df))
        predictions_df = rating.predict_ratings(model, filter_test_rows(df))
        return predictions_df.select(
            lit(variant).alias("variant"), "rating", "predicted_rating"
        )

    def build_leak_free_examples() -> DataFrame:
        # Id columns dominate the stored row size, so drop each as soon as it is no longer needed.
        df = leak_free_stats(examples_df.drop("transaction_id"))
        return materialize(df.drop("user_id", "attraction_id"))

    variants = [
        lambda: fit_and_predict("all_rows", examples_df),
        lambda: fit_and_predict("train_only", build_leak_free_examples()),
    ]
    all_predictions_df = union_all(in_parallel(master.sparkSession, variants))
    return metrics.regression_metrics(all_predictions_df, "variant")
