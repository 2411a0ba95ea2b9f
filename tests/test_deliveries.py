"""Tests that the delivery ingestion jobs produce the same tables as a manual upsert."""

import pytest

from tests import tables
from tests.books import build_zip, day, make_delivery, build_table_workbook
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from waymark.plans import deliveries, inputs, preparation_sql
from waymark.sources import master as saved
from waymark.sources.master import load_master
from waymark.sources.tables import TABLE_NAMES

INITIAL_TABLES = tables.WORKED_EXAMPLE | {
    "visits": tables.WORKED_EXAMPLE["visits"] + tables.WORKED_EXAMPLE["visits"][:4]
}

# The latest row for each delivered key, mapped to its upsert outcome.
EXPECTED_OUTCOMES = {
    "visits": {
        (1, 1, 2022, 1, 3, 10, 5): "unchanged",
        (6, 2, 2023, 9, 1, 30, None): "updated",
        (13, 1, 2023, 4, 5, 30, 4): "updated",
        (19, 7, 2024, 7, 2, 60, 3): "inserted",
        (20, None, 2024, 8, 2, 10, 2): "inserted",
    },
    "users": {(1, 2, 2, 2, 2): "updated", (7, None, None, None, 2): "inserted"},
    "attractions": {
        (10, 1, "bay", "a"): "updated",
        (50, 1, "Cove", None): "unchanged",
        (60, 2, " New\nHall ", None): "inserted",
    },
}


def make_stale_visit(key):
    return (key, 9, 2020, 1, 1, 20, 1)


def make_inbox_rows():
    unchanged, null_rating, corrected, inserted, null_user = EXPECTED_OUTCOMES["visits"]
    members = [
        ("b/" + name, content)
        for name, content in [build_table_workbook("visits", inserted)]
    ]
    members += [
        ("a/" + name, content)
        for name, content in [build_table_workbook("visits", make_stale_visit(19))]
    ]
    return [
        make_delivery(
            "z earlier",
            1,
            "visits",
            make_stale_visit(1),
            make_stale_visit(6),
            make_stale_visit(None),
        ),
        make_delivery(
            "a later",
            2,
            "visits",
            unchanged,
            null_rating,
            make_stale_visit(20),
            null_user,
        ),
        make_delivery("Z same day", 3, "visits", make_stale_visit(13)),
        make_delivery("a same day", 3, "visits", corrected),
        ("batch.zip", day(2), build_zip(*members)),
        make_delivery("people", 1, "users", *EXPECTED_OUTCOMES["users"]),
        make_delivery("places", 1, "attractions", *EXPECTED_OUTCOMES["attractions"]),
        # A deliberately corrupt file.
        ("cut/Transaction.xlsx", day(9), b"PK\x03\x04"),
    ]


def expected_merged_rows(table_name):
    rows_by_key = {row[0]: (*row, "unchanged") for row in INITIAL_TABLES[table_name]}
    rows_by_key |= {
        row[0]: (*row, outcome)
        for row, outcome in EXPECTED_OUTCOMES[table_name].items()
    }
    return sorted(rows_by_key.values())


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_with_inbox = INITIAL_TABLES | {"workbook_files": make_inbox_rows()}
    return tables.write_tables(tmp_path_factory.mktemp("deliveries"), tables_with_inbox)


@pytest.mark.parametrize(
    "name, query",
    [
        ("visits", deliveries.upsert_visit_deliveries),
        ("users", deliveries.upsert_user_deliveries),
        ("attractions", deliveries.upsert_attraction_deliveries),
    ],
)
def test_upsert_keeps_latest_row_and_is_idempotent(
    spark, data_dir, workspace, name, query
):
    assert collect_sorted_rows(
        query(spark, data_dir, workspace.path)
    ) == expected_merged_rows(name)
    rerun_rows = collect_sorted_rows(query(spark, data_dir, workspace.path))
    assert rerun_rows == [
        (*row[:-1], "unchanged") for row in expected_merged_rows(name)
    ]


def test_upsert_reports_unreadable_files_and_rows_without_id(
    spark, data_dir, workspace
):
    deliveries.upsert_visit_deliveries(spark, data_dir, workspace.path)
    unreadable_df, missing_id_df = (
        spark.read.parquet(f"{workspace.path}/reports/deliveries/{name}")
        for name in ("unreadable_files", "rows_without_id")
    )
    assert collect_sorted_rows(unreadable_df, "file_path") == [
        ("cut/Transaction.xlsx",)
    ]
    assert collect_sorted_rows(missing_id_df, "file_path", "sheet_row") == [
        ("z earlier/Transaction.xlsx", 4)
    ]


def test_refreshed_master_matches_full_rebuild(spark, data_dir, workspace, tmp_path):
    merged_tables = {
        name: [row[:-1] for row in expected_merged_rows(name)]
        for name in EXPECTED_OUTCOMES
    }
    merged_dir = tables.write_tables(
        tmp_path / "changed", INITIAL_TABLES | merged_tables
    )
    for _ in range(2):
        refreshed_df = deliveries.refresh_master(spark, data_dir, workspace.path)
        assert_matches_sql(refreshed_df, preparation_sql.MASTER, merged_dir)
    vocabularies_df = load_master(workspace).vocabularies
    assert_matches_sql(vocabularies_df, preparation_sql.LABEL_VOCABULARIES, merged_dir)


def test_csv_export_matches_master_after_interrupted_refresh(
    spark, data_dir, workspace, monkeypatch
):
    def write_partial_then_fail(df, folder, original_write=saved.write_master_csv):
        original_write(df.limit(1), folder)
        raise InterruptedError

    def read_csv_export():
        return saved.read_master_csv(saved.get_master_folder(workspace))

    saved.save_master(inputs.master(spark, data_dir), workspace, with_csv=True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(saved, "write_master_csv", write_partial_then_fail)
        deliveries.refresh_master(spark, data_dir, workspace.path)
    for df in (load_master(workspace).rows, read_csv_export()):
        assert_matches_sql(df, preparation_sql.MASTER, data_dir)
    assert_same_rows(
        deliveries.refresh_master(spark, data_dir, workspace.path), read_csv_export()
    )


def test_master_from_workbooks_matches_master_from_tables(spark, worked_dir, tmp_path):
    workbooks = [
        build_table_workbook(name, *INITIAL_TABLES[name], (None, 1))
        for name in TABLE_NAMES
    ]
    files = [
        (
            "all.zip",
            day(2),
            build_zip(*((f"data set/{name}", content) for name, content in workbooks)),
        ),
        make_delivery(
            "old",
            1,
            "attractions",
            (50, 3, "Old name", "An address that must not return"),
        ),
    ]
    inbox_dir = tables.write_tables(tmp_path, {"workbook_files": files})
    master_df = deliveries.prepare_master_from_workbooks(spark, inbox_dir)
    assert_matches_sql(master_df, preparation_sql.MASTER, worked_dir)


def test_empty_inbox_is_a_no_op(spark, worked_dir, tmp_path):
    data_dir = tables.write_tables(
        tmp_path, tables.WORKED_EXAMPLE | {"workbook_files": []}
    )
    assert deliveries.validate_workbooks(spark, data_dir).isEmpty()
    assert deliveries.prepare_master_from_workbooks(spark, data_dir).isEmpty()
    refreshed_df = deliveries.refresh_master(spark, data_dir)
    assert_matches_sql(refreshed_df, preparation_sql.MASTER, worked_dir)
