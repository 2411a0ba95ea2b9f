"""Ingest delivered workbooks as full loads or as upserts into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from waymark.jobs.preparation import rebuild_master
from waymark.operators.deliveries import (
    DELIVERY_ORDER,
    classify_changes,
    deduplicate_deliveries,
    upsert,
)
from waymark.operators.joins import union_all
from waymark.operators.sizing import partition_by
from waymark.session import in_parallel
from waymark.sources.folders import Folder
from waymark.sources.inbox import scan_dataset_files
from waymark.sources.keyed import MergeOnReadTable
from waymark.sources.master import MASTER_CSV, Master, load_master, get_master_folder
from waymark.sources.schemas import RAW_TABLE_SCHEMAS, VISITS_SCHEMA, get_id_column
from waymark.sources.scratch import materialize, create_scratch_folder
from waymark.sources.tables import TABLE_NAMES, Tables
from waymark.sources.versions import has_committed_version
from waymark.sources.workbooks import parse_workbooks, read_workbooks, unreadable_files

REPORTS = "reports/deliveries"

# Marks a master table with unique ids, so the next refresh can skip a full shuffle.
DEDUPLICATED_MARKER = "_WITHOUT_COPIES"


def parse_deliveries(
    inbox_df: DataFrame, table_names: Sequence[str], workspace: Folder
) -> DataFrame:
    """Parse and materialize the workbooks for the given tables, and report unreadable files."""
    sheets_df = materialize(parse_workbooks(scan_dataset_files(inbox_df, table_names)))
    (workspace / REPORTS).write("unreadable_files", unreadable_files(sheets_df))
    return sheets_df


def get_latest_changes(
    inbox_df: DataFrame, table_names: Sequence[str], workspace: Folder
) -> dict[str, DataFrame]:
    """Return the latest delivered row per id for each table, and report rows with a null id."""
    sheets_df = parse_deliveries(inbox_df, table_names, workspace)
    changes, null_id_dfs = {}, []
    for name in table_names:
        df = read_workbooks(sheets_df, name)
        key = get_id_column(name)
        changes[name] = deduplicate_deliveries(df, key).select(
            RAW_TABLE_SCHEMAS[name].names
        )
        locations_df = df.filter(isnull(key)).select(*DELIVERY_ORDER)
        null_id_dfs.append(locations_df.withColumn("table_name", lit(name)))
    writes = [
        lambda: create_scratch_folder(workspace.spark).write_all(changes),
        lambda: (workspace / REPORTS).write("rows_without_id", union_all(null_id_dfs)),
    ]
    return in_parallel(workspace.spark, writes)[0]


def prepare_master_from_workbooks(inbox_df: DataFrame, workspace: Folder) -> Master:
    """Build and save the master table and its CSV export from the nine tables in the inbox."""
    tables = Tables(**get_latest_changes(inbox_df, TABLE_NAMES, workspace))
    return rebuild_master(tables, workspace, with_csv=True)


def get_or_create_table(
    name: str, initial_df: DataFrame, workspace: Folder
) -> MergeOnReadTable:
    """Return the workspace copy of a raw table, seeding it from ``initial_df`` on first use."""
    table = MergeOnReadTable(
        workspace / "tables" / name, RAW_TABLE_SCHEMAS[name], [get_id_column(name)]
    )
    if not has_committed_version(table.folder):
        table.replace(initial_df.distinct() if name == "visits" else initial_df)
    return table


def upsert_deliveries(
    name: str, initial_df: DataFrame, inbox_df: DataFrame, workspace: Folder
) -> DataFrame:
    """Upsert delivered rows into a stored table and return the merged table.

    The ``outcome`` column marks each row as 'inserted', 'updated' or 'unchanged' by this upsert.
    The upsert is atomic and idempotent.
    """
    table, changes_df = in_parallel(
        workspace.spark,
        [
            lambda: get_or_create_table(name, initial_df, workspace),
            lambda: get_latest_changes(inbox_df, [name], workspace)[name],
        ],
    )
    key = get_id_column(name)
    outcomes_df = classify_changes(table.read(), changes_df, key)
    table.upsert(changes_df)
    return table.read().join(outcomes_df, key, "left").fillna({"outcome": "unchanged"})


def refresh_master(tables: Tables, inbox_df: DataFrame, workspace: Folder) -> Master:
    """Apply delivered visits, users and attractions to the saved master table.

    Raw visits are not reread: the lookup tables are unchanged, so a rejected visit can only be
    restored by a correction, which contains the full row. Derived columns are recomputed for all
    rows, since one delivery can change the statistics and label encodings of any of them. An
    interrupted run leaves either the old or the new version, each with a matching CSV export if
    the old version had one.
    """
    previous_folder, existing_df = get_master_folder(workspace), load_master(
        workspace
    ).rows.select(VISITS_SCHEMA.names)
    if not previous_folder.has(DEDUPLICATED_MARKER):
        # Duplicates share an id, so deduplication and the upsert can use the same shuffle.
        existing_df = partition_by(existing_df, "transaction_id").distinct()
    changes = get_latest_changes(
        inbox_df, ["visits", "users", "attractions"], workspace
    )

    def upsert_dimension(name: str) -> DataFrame:
        table = get_or_create_table(name, getattr(tables, name), workspace)
        table.upsert(changes[name])
        return table.read()

    visits_df, users_df, attractions_df = in_parallel(
        workspace.spark,
        [
            lambda: materialize(
                upsert(existing_df, changes["visits"], ["transaction_id"])
            ),
            lambda: upsert_dimension("users"),
            lambda: upsert_dimension("attractions"),
        ],
    )
    updated_tables = replace(
        tables, visits=visits_df, users=users_df, attractions=attractions_df
    )
    master = rebuild_master(
        updated_tables, workspace, with_csv=previous_folder.has(MASTER_CSV)
    )
    get_master_folder(workspace).mark(DEDUPLICATED_MARKER)
    return master
