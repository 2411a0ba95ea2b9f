"""NumPy reference implementation of the rating model, fitted on features computed by DuckDB."""

import numpy as np

from tests.compare import run_sql
from waymark.operators.features import RATING_FEATURES
from waymark.plans import features_sql, preparation_sql


def split_master(data_dir):
    sql = f"({preparation_sql.MASTER}) JOIN ({features_sql.HOLDOUT_SPLIT}) USING (transaction_id)"
    return run_sql(f"SELECT * FROM {sql} ORDER BY transaction_id", data_dir).to_pandas()


def fit(master_df):
    """Fit on the training split and return a function that predicts ratings clipped to [1, 5]."""

    def extract_features(df):
        return df[list(RATING_FEATURES)].astype(float).fillna(0).to_numpy()

    train_df = master_df[master_df.side == "train"]
    feature_means = extract_features(train_df).mean(axis=0)
    mean_rating = train_df.rating.mean()
    weights, *_ = np.linalg.lstsq(
        extract_features(train_df) - feature_means, train_df.rating - mean_rating
    )
    return lambda df: np.clip(
        mean_rating + (extract_features(df) - feature_means) @ weights, 1, 5
    )
