"""Recommendations and neighbour votes far outnumber visits, so each step may shuffle them only once."""

import re

from pytest import approx

from tests.compare import collect_sorted_rows
from waymark.plans import inputs
from waymark.recommend import collaborative, hybrid


def get_shuffle_keys(df, capsys):
    df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
    )
    return [re.sub(r"#\w+", "", keys) for keys in shuffles]


def test_vote_aggregation_and_ranking_share_one_shuffle(spark, worked_dir, capsys):
    model = collaborative.fit_collaborative(inputs.load_valid_visits(spark, worked_dir))
    recommendations_df = collaborative.recommend_collaborative(
        model, model.lengths.select("user_id")
    )
    shuffle_keys = get_shuffle_keys(recommendations_df, capsys)
    assert "user_id" in shuffle_keys and "user_id, attraction_id" not in shuffle_keys


def test_blend_shuffles_recommendations_once(spark, capsys):
    input_dfs = (
        spark.createDataFrame(rows, ["user_id", "attraction_id", "score"])
        for rows in ([(1, 5, 4.0), (1, 6, 2.0)], [(1, 6, 10.0), (1, 7, 5.0)])
    )
    blended_df = hybrid.blend(*input_dfs, n=2)
    assert get_shuffle_keys(blended_df, capsys) == ["user_id"]
    expected = [(1, 6, approx(0.7)), (2, 5, approx(0.6))]
    assert (
        collect_sorted_rows(blended_df, "ranking", "attraction_id", "score") == expected
    )
