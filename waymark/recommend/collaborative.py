"""User-based collaborative filtering: recommend attractions that similar users rated highly."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
)

from waymark.operators.joins import join_lookups, join_lookups_materialized, union_all
from waymark.operators.ranking import top_n_per_group, with_position
from waymark.operators.sizing import partition_by, materialize_if_large
from waymark.operators.tallies import compute_attraction_stats
from waymark.recommend.interactions import (
    MIN_SUPPORT,
    USER_ITEM_KEY,
    SupportThresholds,
    active_interactions,
    build_rating_matrix,
)
from waymark.recommend.lists import LIST_LENGTH, cold_start_recommend, rank_top_n
from waymark.recommend.neighbours import nearest_users
from waymark.session import in_parallel
from waymark.sources.folders import Folder
from waymark.sources.scratch import materialize, create_scratch_folder

# Above this count, a neighbour's ratings are looked up per candidate to limit join fan-out.
PROLIFIC_USER_THRESHOLD = 1000

# Approximate size of the weighted votes relative to their materialized input tables.
VOTE_EXPANSION_FACTOR = 3


class CollaborativeModel(NamedTuple):
    """The rating matrix and the derived tables needed for serving.

    ``lengths`` holds the rating count per user. ``items`` holds each attraction's mean rating and
    its ``position`` when sorted by id.
    """

    ratings: DataFrame
    neighbours: DataFrame
    lengths: DataFrame
    items: DataFrame


def fit_collaborative(
    visits: DataFrame,
    users: DataFrame | None = None,
    store: Folder | None = None,
    support: SupportThresholds = MIN_SUPPORT,
    are_pairs: bool = False,
) -> CollaborativeModel:
    """Fit the model on valid visits (raw or aggregated) and write it to ``store`` or scratch.

    If ``users`` is given, neighbours are computed only for them and the model cannot serve others.
    Set ``are_pairs`` if ``visits`` comes from ``aggregate_user_item_pairs`` to skip a shuffle.
    """
    store = store or create_scratch_folder(visits.sparkSession)
    metric_cols = (
        ("visit_count", "rating_sum") if "rating_sum" in visits.columns else ("rating",)
    )
    active_visits = materialize_if_large(
        active_interactions(visits.select(*USER_ITEM_KEY, *metric_cols), support)
    )
    ratings = store.write(
        "user_item_ratings", build_rating_matrix(active_visits, are_pairs)
    )
    rating_counts = ratings.groupBy("user_id").agg(count("*").alias("length"))
    item_stats = compute_attraction_stats(active_visits)
    write_actions = [
        lambda: store.write("nearest_users", nearest_users(ratings, users)),
        lambda: store.write("matrix_users", rating_counts),
        lambda: store.write(
            "matrix_attractions", with_position(item_stats, "attraction_id")
        ),
    ]
    return CollaborativeModel(ratings, *in_parallel(store.spark, write_actions))


def recommend_collaborative(
    model: CollaborativeModel,
    users: DataFrame,
    n: int = LIST_LENGTH,
    cold_start_pool: DataFrame | None = None,
    long_list: int = PROLIFIC_USER_THRESHOLD,
) -> DataFrame:
    """Return the top ``n`` recommendations per user. ``users`` must be deduplicated.

    Each unrated attraction is scored by the similarity-weighted mean of the neighbours' ratings,
    with missing ratings treated as 0. Users not in the rating matrix get the top-rated attractions
    from ``cold_start_pool``, which defaults to the attractions in the matrix.
    """
    # This many candidates guarantees at least n that the user has not rated.
    candidate_count = (col("length") + n).alias("enough")
    known_users = materialize_if_large(
        users.join(model.lengths, "user_id").select("user_id", candidate_count)
    )
    weight = col("similarity") / F.sum("similarity").over(Window.partitionBy("user_id"))
    neighbours = materialize_if_large(
        model.neighbours.join(known_users, "user_id").withColumn("weight", weight)
    )

    prolific_users = model.lengths.filter(col("length") > long_list).toDF(
        "neighbour_id", "length"
    )
    if prolific_users.isEmpty():
        # Votes per user are bounded, so one shuffle by user covers both aggregation and ranking.
        votes = _compute_weighted_votes(model, known_users, neighbours)
        scores = _scores(partition_by(votes, "user_id", growth=VOTE_EXPANSION_FACTOR))
    else:
        scores = _score_with_prolific_neighbours(
            model,
            known_users,
            neighbours,
            materialize_if_large(prolific_users),
            long_list,
        )

    cold_start_users = users.join(model.lengths, "user_id", "left_anti")
    cold_start_recs = cold_start_recommend(
        model.items if cold_start_pool is None else cold_start_pool, cold_start_users, n
    )
    return rank_top_n(scores, n).unionByName(cold_start_recs)


def _get_neighbour_ratings(model: CollaborativeModel) -> DataFrame:
    return model.ratings.withColumnRenamed("user_id", "neighbour_id")


def _get_padding_candidates(
    model: CollaborativeModel, known_users: DataFrame
) -> DataFrame:
    """Return the lowest-id attractions as padding per user, splitting long ranges across tasks."""
    chunk_start = col("first")
    candidate_count = col("enough")
    positions = (
        known_users.withColumn(
            "first",
            explode(sequence(lit(1), candidate_count, lit(PROLIFIC_USER_THRESHOLD))),
        )
        .repartition("user_id", "first")
        .withColumn(
            "last", least(chunk_start + PROLIFIC_USER_THRESHOLD - 1, candidate_count)
        )
        .withColumn("position", explode(sequence("first", "last")))
    )
    padding_items = model.items.filter(
        col("position") <= known_users.agg(F.max(candidate_count)).scalar()
    )
    return join_lookups(
        positions, "inner", position=materialize_if_large(padding_items)
    )


def _compute_weighted_votes(
    model: CollaborativeModel,
    known_users: DataFrame,
    neighbours: DataFrame,
    *extra_candidates: DataFrame,
) -> DataFrame:
    """Return weighted neighbour ratings per user, plus rows flagging already ``rated`` attractions.

    The lowest-id attractions are added with a score of 0 to pad short recommendation lists. Any
    ``extra_candidates`` are also added with a score of 0.
    """

    def to_votes(df: DataFrame, score: Column, rated: bool = False) -> DataFrame:
        return df.select(
            *USER_ITEM_KEY, score.alias("score"), lit(rated).alias("rated")
        )

    neighbour_ratings = join_lookups(
        neighbours, "inner", neighbour_id=_get_neighbour_ratings(model)
    )
    user_ratings = join_lookups(model.ratings, "left_semi", user_id=known_users)
    vote_dfs = [
        to_votes(neighbour_ratings, col("weight") * col("avg_rating")),
        to_votes(user_ratings, lit(0.0), rated=True),
        *(
            to_votes(candidates, lit(0.0))
            for candidates in (
                _get_padding_candidates(model, known_users),
                *extra_candidates,
            )
        ),
    ]
    return union_all(vote_dfs)


def _scores(votes: DataFrame) -> DataFrame:
    """Sum the votes per user and unrated attraction."""
    return (
        votes.groupBy(*USER_ITEM_KEY)
        .agg(F.sum("score").alias("score"), bool_or("rated").alias("rated"))
        .filter(~col("rated"))
    )


def _score_with_prolific_neighbours(
    model: CollaborativeModel,
    known_users: DataFrame,
    neighbours: DataFrame,
    prolific_users: DataFrame,
    long_list: int,
) -> DataFrame:
    """Compute the same scores as the direct join without fanning out prolific neighbours' ratings.

    A ``panel`` is a user's set of prolific neighbours; ratings are collected once per distinct
    panel. Attractions with identical panel ratings tie unless another neighbour rated them, so only
    the first few of each tie group can reach the top n. These are added as candidates, and the
    panel's ratings are then joined onto all candidates.
    """
    eligible_neighbours = neighbours.filter(col("enough") <= long_list)
    members = sort_array(collect_list(struct("neighbour_id", "weight"))).alias(
        "members"
    )
    user_panels = materialize(
        join_lookups(eligible_neighbours, "left_semi", neighbour_id=prolific_users)
        .groupBy("user_id", "enough")
        .agg(members)
        .withColumn("panel", col("members.neighbour_id").cast("string"))
    )
    panel_members = user_panels.select("*", inline("members"))
    panels = panel_members.groupBy("panel", "neighbour_id").agg(
        F.max("enough").alias("most")
    )
    member_ratings = sort_array(
        collect_list(struct("neighbour_id", "avg_rating"))
    ).alias("given")
    panel_ratings = materialize(
        join_lookups(
            _get_neighbour_ratings(model), "inner", neighbour_id=materialize(panels)
        )
        .groupBy("panel", "most", "attraction_id")
        .agg(member_ratings)
    )
    panel_candidates = top_n_per_group(
        panel_ratings, ["panel", "given"], ["attraction_id"], long_list
    )
    panel_candidates = materialize(
        panel_candidates.filter(col("ranking") <= col("most"))
    )
    user_candidates = join_lookups(user_panels, "inner", panel=panel_candidates)
    other_neighbours = neighbours.join(
        panel_members, ["user_id", "neighbour_id"], "left_anti"
    )
    user_candidates = user_candidates.filter(col("ranking") <= col("enough"))
    partial_scores = _scores(
        _compute_weighted_votes(model, known_users, other_neighbours, user_candidates)
    )

    join_key = concat("panel", "attraction_id").alias("case")
    keyed_scores = partial_scores.join(user_panels, "user_id", "left").select(
        *USER_ITEM_KEY, "score", "members", join_key
    )
    weights = map_from_entries("members")
    panel_score = aggregate(
        "given", lit(0.0), lambda acc, x: acc + weights[x.neighbour_id] * x.avg_rating
    )
    joined = join_lookups_materialized(
        keyed_scores, case=panel_ratings.select(join_key, "given")
    )
    return joined.select(
        *USER_ITEM_KEY, (col("score") + coalesce(panel_score, lit(0.0))).alias("score")
    )
