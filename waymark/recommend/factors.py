"""Latent-factor recommendation with ALS. Training cost is linear in the number of ratings."""

from __future__ import annotations

from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waymark.operators.joins import join_lookups
from waymark.operators.ranking import with_position
from waymark.operators.splits import SEED
from waymark.recommend.interactions import USER_ITEM_KEY
from waymark.recommend.lists import LIST_LENGTH, exclude_visited, rank_top_n
from waymark.recommend.vector_search import top_dot_products
from waymark.session import in_parallel
from waymark.sources.scratch import materialize_all

# Factor vectors are high-dimensional and vary widely in norm, so the search needs small cells and
# a tight initial pruning threshold.
CELL_SIZE = 64
PILOTS = 512

RATINGS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 8

# MLlib frees the shuffle files of past iterations only when it checkpoints the factors.
CHECKPOINT_INTERVAL = 2


def fit_factors(
    ratings: DataFrame,
    rank: int = 32,
    iterations: int = 10,
    regularization: float = 0.5,
    confidence: float = 3.0,
) -> list[DataFrame]:
    """Fit user and attraction factor vectors on a materialized rating matrix.

    Ratings are treated as implicit feedback (Hu, Koren and Volinsky, 2008): the model predicts
    visits, and a higher rating means higher confidence. Factors are non-negative, which makes them
    sparse and lets the search prune most of the catalogue. Each returned table has an ``id``, a
    ``vector`` and the rating ``count``. MLlib requires 32-bit ids, so users and attractions are
    mapped to integer indices first.
    """
    spark = ratings.sparkSession

    def build_id_index(key: str) -> DataFrame:
        return with_position(ratings.groupBy(col(key).alias("id")).count(), "id")

    user_index, item_index = in_parallel(
        spark, [partial(build_id_index, key) for key in USER_ITEM_KEY]
    )
    indexed_ratings = join_lookups(
        ratings,
        user_id=user_index.select("id", "position").toDF("user_id", "user"),
        attraction_id=item_index.select("id", "position").toDF("attraction_id", "item"),
    )
    estimator = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=regularization,
        implicitPrefs=True,
        nonnegative=True,
        alpha=confidence,
        ratingCol="avg_rating",
        seed=SEED,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )
    num_blocks = max(ratings.count() // RATINGS_PER_BLOCK, MIN_BLOCKS)
    model = estimator.setNumBlocks(num_blocks).fit(indexed_ratings)

    def build_vector_table(id_index: DataFrame, factors: DataFrame) -> DataFrame:
        joined = id_index.join(factors.withColumnRenamed("id", "position"), "position")
        vector = col("features").cast("array<double>")
        return joined.select("id", vector.alias("vector"), "count")

    return materialize_all(
        build_vector_table(user_index, model.userFactors),
        build_vector_table(item_index, model.itemFactors),
    )


def recommend_latent_factors(ratings: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` unrated attractions for every user in a materialized rating matrix."""
    if ratings.isEmpty():
        return rank_top_n(ratings.withColumnRenamed("avg_rating", "score"), n)
    user_factors, item_factors = fit_factors(ratings)
    queries = user_factors.withColumn("wanted", col("count") + n)
    hits = top_dot_products(queries, item_factors, cell_size=CELL_SIZE, pilots=PILOTS)
    return rank_top_n(
        exclude_visited(hits.toDF("user_id", "attraction_id", "score"), ratings), n
    )
