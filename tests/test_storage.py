"""Tests that writes are atomic and scratch tables use the cluster's checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from tests.compare import collect_sorted_rows
from waymark.plans import inputs
from waymark.sources.folders import Folder
from waymark.sources.keyed import MergeOnReadTable
from waymark.sources.master import (
    Master,
    load_master,
    get_master_folder,
    read_master_csv,
    save_master,
)
from waymark.sources.schemas import INT, TEXT, schema
from waymark.sources.scratch import ensure_checkpoint_root, materialize, scratch_scope

NOTES_SCHEMA = schema(key=INT, edition=INT, note=TEXT)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_failed_save_preserves_previous_master_and_vocabularies(
    spark, worked_dir, workspace
):
    master = inputs.master(spark, worked_dir)
    save_master(master, workspace)
    failing_df = master.rows.withColumn("season", raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        save_master(Master(failing_df, master.vocabularies.limit(1)), workspace)

    saved = load_master(workspace)
    assert (saved.rows.count(), saved.vocabularies.count()) == (
        12,
        master.vocabularies.count(),
    )


def test_upserts_replace_whole_rows_across_snapshots(spark, workspace):
    table = MergeOnReadTable(workspace, NOTES_SCHEMA, ["key"], max_changes=2)
    assert collect_sorted_rows(table.read()) == []
    expected = {}
    for edition in range(5):
        changes = [(edition, edition, "new"), (edition - 1, edition, None)]
        table.upsert(spark.createDataFrame(changes, NOTES_SCHEMA))
        expected |= {row[0]: row for row in changes}
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert any(Path(workspace.path).glob("*/snapshot"))


def test_large_table_is_compacted_only_after_large_upserts(spark, workspace):
    def create_notes_df(row_count, edition):
        key = col("id").cast("int")
        df = spark.range(row_count, numPartitions=1)
        return df.select(key, lit(edition), md5(key.cast("string"))).toDF(
            *NOTES_SCHEMA.names
        )

    def get_snapshot_and_edition_counts():
        reader = MergeOnReadTable(
            workspace, NOTES_SCHEMA, ["key"], precedence=["edition"]
        )
        edition_counts = collect_sorted_rows(reader.read().groupBy("edition").count())
        assert (
            collect_sorted_rows(table.read().groupBy("edition").count())
            == edition_counts
        )
        return len(list(Path(workspace.path).glob("*/snapshot"))), dict(edition_counts)

    table = MergeOnReadTable(
        workspace, NOTES_SCHEMA, ["key"], precedence=["edition"], max_changes=2
    )
    table.replace(create_notes_df(5000, 0))
    for row_count, edition in [(4, 1), (1, 7), (3, 2), (2, 3)]:
        table.upsert(create_notes_df(row_count, edition))
    assert get_snapshot_and_edition_counts() == (1, {0: 4996, 1: 1, 2: 1, 3: 1, 7: 1})
    table.upsert(create_notes_df(3000, 4))
    assert get_snapshot_and_edition_counts() == (2, {0: 2000, 4: 2999, 7: 1})


def test_upsert_uses_precedence_over_arrival_order_and_skips_replayed_steps(
    spark, workspace
):
    table = MergeOnReadTable(workspace, NOTES_SCHEMA, ["key"], precedence=["edition"])
    table.replace(
        spark.createDataFrame([(1, 5, "kept"), (2, 5, "replaced")], NOTES_SCHEMA)
    )
    table.upsert(
        spark.createDataFrame([(1, 4, "stale"), (2, 6, None)], NOTES_SCHEMA), step=1
    )
    table.upsert(spark.createDataFrame([(3, 9, "repeated step")], NOTES_SCHEMA), step=1)
    assert collect_sorted_rows(table.read()) == [(1, 5, "kept"), (2, 6, None)]


def test_writer_lists_existing_versions_only_once(spark, workspace, monkeypatch):
    table = MergeOnReadTable(workspace, NOTES_SCHEMA, ["key"], max_changes=1)
    table.upsert(spark.createDataFrame([(0, 0, "first")], NOTES_SCHEMA), step=0)
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for step in (1, 2):
            table.upsert(
                spark.createDataFrame([(1, step, "later")], NOTES_SCHEMA), step
            )
    reader = MergeOnReadTable(workspace, NOTES_SCHEMA, ["key"])
    assert (
        collect_sorted_rows(reader.read())
        == collect_sorted_rows(table.read())
        == [(0, 0, "first"), (1, 2, "later")]
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    [outer_file, *_] = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        [inner_file, *_] = materialize(spark.range(3)).inputFiles()
        assert to_local_path(inner_file).exists()
    assert to_local_path(outer_file).exists() and not to_local_path(inner_file).exists()
    assert to_local_path(outer_file).is_relative_to(
        to_local_path(ensure_checkpoint_root(spark))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
