"""Synthetic training data with low-cardinality features, so binning preserves every distinct value."""

import numpy as np

FEATURES = ["a", "b", "c", "d"]


def generate_training_rows(spark, label_expr):
    """Generate rows labelled by a SQL expression over the features or their noisy ``signal``."""
    feature_exprs = (
        f"pmod(hash(id, {n}), {n}) AS {name}"
        for name, n in zip(FEATURES, (3, 7, 20, 31))
    )
    df = spark.range(3000, numPartitions=3).selectExpr(
        *feature_exprs, "hash(id) / pow(2, 32) AS noise"
    )
    df = df.selectExpr(
        "*", "1.5 + a * b / 8 + abs(c - 8) / 10 + d / 40 + noise AS signal"
    )
    return df.selectExpr(*FEATURES, f"double({label_expr}) AS label")


def collect_model_output(model, training_data, output_col):
    """Collect one model output column for all training rows as a NumPy array."""
    values = [
        row[0]
        for row in model.transform(training_data.as_vectors())
        .select(output_col)
        .collect()
    ]
    return np.array(
        [value if isinstance(value, float) else value.toArray() for value in values]
    )
