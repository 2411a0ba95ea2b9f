"""Queries that build, run and evaluate the recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waymark.jobs import recommender
from waymark.models.predictor import Predictor
from waymark.models.rating import (
    fit_linear_regression,
    rating_examples,
    rating_training_set,
)
from waymark.operators.joins import union_all
from waymark.operators.sizing import materialize_if_large, repartition_if_small
from waymark.operators.splits import holdout_split, filter_train_rows
from waymark.operators.tallies import compute_attraction_stats, aggregate_visits
from waymark.plans import inputs
from waymark.recommend import (
    collaborative,
    content,
    evaluation,
    factors,
    hybrid,
    interactions,
    lists,
    neighbours,
    reasons,
)
from waymark.recommend.expected_rating import TRAVELLER_LABELS, with_predicted_rating
from waymark.session import in_parallel
from waymark.sources.master import Master
from waymark.sources.scratch import materialize, materialize_all, open_workspace
from waymark.sources.tables import read_table

# Maximum relative error of an approximate content score against the best possible score.
CONTENT_TOLERANCE = 5e-5

# Maximum raters per band of a popular attraction that approximate neighbour search considers.
APPROXIMATE_BAND_LIMIT = 256


def _build_rating_matrix(visits: DataFrame) -> DataFrame:
    return interactions.build_rating_matrix(interactions.active_interactions(visits))


def _build_content_model(spark: SparkSession, data_dir: str) -> content.ContentModel:
    pairs = interactions.aggregate_user_item_pairs(
        inputs.load_valid_visits(spark, data_dir)
    )
    return content.ContentModel.of(
        *materialize_all(pairs, item_profiles(spark, data_dir))
    )


def _build_recommender(
    spark: SparkSession, data_dir: str, users: DataFrame | None
) -> hybrid.Recommender:
    valid_visits = inputs.load_valid_visits(spark, data_dir)
    attractions = inputs.load_attraction_aggregates(spark, data_dir)
    return hybrid.fit_recommender(valid_visits, attractions, users)


def active_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter valid visits to users with at least 3 visits and attractions with at least 5."""
    visits = inputs.load_valid_visits(spark, data_dir).select(
        "transaction_id", *interactions.USER_ITEM_KEY, "rating"
    )
    return interactions.active_interactions(visits)


def active_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core, in which every user has at least 3 visits and every attraction 5."""
    visits = inputs.load_valid_visits(spark, data_dir).select(
        "transaction_id", *interactions.USER_ITEM_KEY, "rating"
    )
    return interactions.compute_k_core(visits)


def user_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix of active users and attractions in long format."""
    return _build_rating_matrix(inputs.load_valid_visits(spark, data_dir))


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 20 nearest neighbours of each user in the rating matrix."""
    return neighbours.nearest_users(materialize(user_item_ratings(spark, data_dir)))


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours per user, at a bounded cost per rating."""
    ratings = materialize(user_item_ratings(spark, data_dir))
    return neighbours.nearest_users(ratings, band_limit=APPROXIMATE_BAND_LIMIT)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visited attraction's type code, scaled popularity and scaled mean rating."""
    return content.build_item_profiles(
        inputs.load_attraction_aggregates(spark, data_dir)
    )


def similar_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbours of each attraction."""
    return content.find_similar_attractions(materialize(item_profiles(spark, data_dir)))


def cold_start_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top-rated attractions to requesting users with no history in a recommender."""
    valid_visits = inputs.load_valid_visits(spark, data_dir)
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    visits_by_method = {
        hybrid.COLLABORATIVE: interactions.active_interactions(valid_visits),
        hybrid.CONTENT: valid_visits.dropna(subset="attraction_id"),
    }

    def recommend_for_cold_users(method: str, visits: DataFrame) -> DataFrame:
        cold_users = requesting_users.join(
            visits.select("user_id").distinct(), "user_id", "left_anti"
        )
        return lists.cold_start_recommend(
            compute_attraction_stats(visits), cold_users
        ).select(
            "user_id",
            lit(method).alias("recommender"),
            "ranking",
            "attraction_id",
            "score",
        )

    return union_all(
        recommend_for_cold_users(method, visits)
        for method, visits in visits_by_method.items()
    )


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 attractions per requesting user from their 20 nearest neighbours' ratings."""
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    model = collaborative.fit_collaborative(
        inputs.load_valid_visits(spark, data_dir), requesting_users
    )
    return collaborative.recommend_collaborative(model, requesting_users)


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 attractions per requesting user by similarity to those the user rated."""
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    return content.recommend_content(
        _build_content_model(spark, data_dir), requesting_users
    )


def approx_recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 content recommendations for each user with a visit history."""
    return content.recommend_from_history(
        _build_content_model(spark, data_dir), tolerance=CONTENT_TOLERANCE
    )


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 hybrid recommendations per requesting user, with attraction details.

    Scores are weighted 60% collaborative and 40% content-based.
    """
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    model = _build_recommender(spark, data_dir, requesting_users)
    recommendations = hybrid.recommend_hybrid(model, requesting_users)
    return lists.with_attraction_details(recommendations, model.content.profiles)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each hybrid recommendation.

    Report the count and mean rating of the neighbours who rated it, and the attraction in the
    user's history that contributes most to its content score.
    """
    requesting_users = inputs.load_requesting_users(spark, data_dir)
    model = _build_recommender(spark, data_dir, requesting_users)
    return reasons.explain_recommendations(
        model, hybrid.recommend_hybrid(model, requesting_users)
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return 10 hybrid recommendations per user in the users table or valid visits."""
    visitors = inputs.load_valid_visits(spark, data_dir).select("user_id")
    registered_users = read_table(spark, data_dir, "users").select("user_id")
    users = lists.get_requesting_users(registered_users.union(visitors))
    model, users = in_parallel(
        spark,
        [lambda: _build_recommender(spark, data_dir, None), lambda: materialize(users)],
    )
    recommendations = hybrid.recommend_hybrid(model, users).select(
        lists.RECOMMENDATION_COLUMNS
    )
    return open_workspace(spark, output_dir).write("recommendations", recommendations)


def build_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the recommender and return each method's top 5 results for the most active user."""
    return recommender.build_recommender(
        inputs.prepare_master_workspace(spark, data_dir, output_dir)
    )


def serve_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the recommender and serve all requests from the saved model, formatted for display."""
    workspace = inputs.prepare_recommender_workspace(spark, data_dir, output_dir)
    requests = read_table(spark, data_dir, "recommendation_requests")
    return recommender.serve_recommendations(requests, workspace)


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each method on the training visits only and evaluate it on the holdout set."""
    split = holdout_split(
        repartition_if_small(inputs.load_valid_visits(spark, data_dir))
    )
    visits = materialize(aggregate_visits(split, *interactions.USER_ITEM_KEY, "side"))
    train = filter_train_rows(visits)
    targets = materialize(evaluation.held_out_targets(visits))
    users = materialize_if_large(lists.get_requesting_users(targets))
    model = hybrid.fit_recommender(
        train, inputs.load_attraction_aggregates(spark, data_dir, train), users
    )
    return evaluation.evaluate_lists(
        hybrid.recommend_all_methods(model, users), targets
    )


def recommendations_with_predicted_rating(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each requesting user's hybrid recommendations with predicted ratings."""
    requesting_users = inputs.load_requesting_users(spark, data_dir)

    def fit_rating_model() -> tuple[Master, Predictor]:
        master = inputs.master(spark, data_dir)
        examples = rating_examples(master.rows, *TRAVELLER_LABELS)
        return master._replace(rows=examples), fit_linear_regression(
            rating_training_set(examples)
        )

    model, (master, predictor) = in_parallel(
        spark,
        [
            lambda: _build_recommender(spark, data_dir, requesting_users),
            fit_rating_model,
        ],
    )
    recommendations = hybrid.recommend_hybrid(model, requesting_users).select(
        lists.RECOMMENDATION_COLUMNS
    )
    return with_predicted_rating(
        recommendations, model.content.profiles, master, predictor
    )


def recommend_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 attractions per active user from latent factors fitted on training visits."""
    train = filter_train_rows(holdout_split(inputs.load_valid_visits(spark, data_dir)))
    pairs = materialize(interactions.aggregate_user_item_pairs(train))
    return factors.recommend_latent_factors(materialize(_build_rating_matrix(pairs)))
