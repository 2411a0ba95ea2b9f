"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the optimiser accurate
size statistics. Each scratch folder has a unique random name, and only scratch folders are ever
deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.session import in_parallel, is_local
from waymark.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _create_temp_folder(folder: Folder) -> None:
    file_system, path = folder.hadoop()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, also setting it for MLlib if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="waymark-")
        _create_temp_folder(Folder(spark, root))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    scope_path = _scope.get()
    folder = (
        Folder(spark, scope_path or ensure_checkpoint_root(spark))
        / f"waymark-{uuid.uuid4().hex}"
    )
    if scope_path is None:
        _create_temp_folder(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = folder.hadoop()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return that table, avoiding recomputation."""
    return create_scratch_folder(rows.sparkSession).write("rows", rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel, each to its own scratch table."""
    return in_parallel(dfs[0].sparkSession, [partial(materialize, df) for df in dfs])


def open_workspace(spark: SparkSession, output_dir: str | None = None) -> Folder:
    """Return a job's output folder: ``output_dir`` if provided, otherwise a scratch folder."""
    return (
        create_scratch_folder(spark)
        if output_dir is None
        else Folder(spark, str(output_dir))
    )
