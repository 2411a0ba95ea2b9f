"""Wrappers for fitted models and training data, with feature importance and model persistence."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType

from waymark.operators.features import feature_array
from waymark.operators.joins import union_all
from waymark.operators.ranking import with_ranking
from waymark.session import RefCountedResource, task_memory_mb
from waymark.sources.folders import Folder
from waymark.sources.master import load_vocabularies, save_vocabularies
from waymark.sources.schemas import TEXT, schema
from waymark.sources.versions import open_current_version, write_new_version

# MLlib needs about 100 MB to cache this many 12-feature vectors.
FEATURE_VECTORS_PER_TASK = 1_000_000

# Min and max memory for a forest's node statistics per pass. More memory means fewer passes.
FOREST_MEMORY_MB = (16, 128)

MODEL_METADATA_SCHEMA = schema(
    name=TEXT, features=ArrayType(TEXT), classes=ArrayType(TEXT)
)


def to_mllib_step_size(learning_rate: float) -> float:
    """Convert a conventional gradient boosting learning rate to MLlib's step size.

    Both of MLlib's boosting losses are twice the standard ones, which doubles their gradients.
    """
    return learning_rate / 2


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(feature_array(features)).alias("features")


@dataclass(frozen=True)
class Predictor:
    """A fitted pipeline with its name, ordered features and, for classifiers, class labels."""

    name: str
    features: Sequence[str]
    classes: Sequence[str]
    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``model_name`` and MLlib's output columns to a DataFrame with the feature columns."""
        inputs = df.select("*", _feature_vector(self.features))
        return self.pipeline.transform(inputs).withColumn("model_name", lit(self.name))


@dataclass
class TrainingSet:
    """Materialized training data with a ``label`` column, reusable across estimators.

    ``leading`` names the features on which trees tend to split first.
    """

    rows: DataFrame
    features: Sequence[str]
    leading: Sequence[str]
    classes: Sequence[str] = ()
    size: int = field(init=False)
    bins: RefCountedResource = field(init=False, default_factory=RefCountedResource)

    def __post_init__(self) -> None:
        self.size = self.rows.count()
        if self.size == 0:
            raise ValueError("There are no training rows to fit a model to.")

    def as_vectors(self) -> DataFrame:
        """Return the ``features`` vector and ``label`` columns that MLlib expects."""
        return self.rows.select(_feature_vector(self.features), "label")

    def for_iterations(self) -> DataFrame:
        """Return ``as_vectors`` in bounded partitions, for estimators that cache whole partitions.

        Materialized rows are far smaller than their vectors, so scanning them once per hash bucket
        is cheaper than a shuffle.
        """
        vectors = self.as_vectors()
        num_buckets = math.ceil(
            self.size / vectors.rdd.getNumPartitions() / FEATURE_VECTORS_PER_TASK
        )
        if num_buckets == 1:
            return vectors
        bucket = pmod(xxhash64(*self.rows.columns), lit(num_buckets))
        df = union_all(
            self.rows.filter(bucket == bucket_id) for bucket_id in range(num_buckets)
        )
        return df.select(_feature_vector(self.features), "label")

    def forest_memory(self) -> int:
        """Return the byte budget for forest node statistics: a quarter of task memory, clamped."""
        return (
            int(np.clip(task_memory_mb(self.rows.sparkSession) // 4, *FOREST_MEMORY_MB))
            * 2**20
        )

    def predictor(self, name: str, *models: Model) -> Predictor:
        """Wrap models fitted on this training set in a ``Predictor``."""
        return Predictor(name, self.features, self.classes, PipelineModel(list(models)))


def feature_importance(spark: SparkSession, predictor: Predictor) -> DataFrame:
    """Rank a model's features by normalized impurity-based importance.

    Returns no rows for a model without trees. Per-class ensembles are weighted equally.
    """
    ensembles = [
        stage for stage in predictor.pipeline.stages if hasattr(type(stage), "trees")
    ]
    importances = sum(
        (stage.featureImportances.toArray() for stage in ensembles), np.zeros(1)
    )
    importances = (importances / (importances.sum() or 1)).tolist() if ensembles else []
    index = col("pos")
    df = spark.tvf.posexplode(lit(importances).cast("array<double>")).select(
        get(lit(list(predictor.features)), index).alias("feature"),
        index.alias("feature_index"),
        lit(predictor.name).alias("model_name"),
        col("col").alias("importance"),
    )
    return with_ranking(df, [desc("importance"), "feature_index"])


def save_model(predictor: Predictor, vocabularies: DataFrame, folder: Folder) -> None:
    """Save a new model version with its training vocabularies, so its label encoding is fixed."""
    metadata = folder.spark.range(1, numPartitions=1).select(
        lit(predictor.name).alias("name"),
        lit(list(predictor.features)).alias("features"),
        lit(list(predictor.classes)).cast("array<string>").alias("classes"),
    )
    with write_new_version(folder) as version:
        predictor.pipeline.save((version / "pipeline").path)
        version.write("description", metadata)
        save_vocabularies(vocabularies, version)


def load_model(folder: Folder) -> tuple[Predictor, DataFrame]:
    """Load a saved model and the vocabularies that encode its inputs."""
    with open_current_version(folder, "model") as version:
        name, features, classes = version.read(
            "description", MODEL_METADATA_SCHEMA
        ).first()
        pipeline = PipelineModel.load((version / "pipeline").path)
        predictor = Predictor(name, tuple(features), tuple(classes), pipeline)
        return predictor, load_vocabularies(version)
