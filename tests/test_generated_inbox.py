"""Compare the workbook jobs with a single-machine reference implementation on a generated inbox."""

import io
import re
import shutil
import zipfile
from fractions import Fraction
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from waymark.plans import deliveries, preparation_sql
from waymark.sources.inbox import WORKBOOK_LAYOUTS
from waymark.sources.schemas import INT, RAW_TABLE_SCHEMAS, TEXT

TABLE_BY_FILE_NAME = {
    f"{layout.name}.xlsx": table for table, layout in WORKBOOK_LAYOUTS.items()
}


def get_xml_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_cell_grid(content):
    """Return the non-empty cells of the first sheet as ``{row: {column: (type, text)}}``."""
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(workbook.read(f"xl/{part}")).getElementsByTagName(
            tag
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = (
        find_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in workbook.namelist()
        else []
    )
    sheet_path = targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    grid = {}
    for cell in find_elements(sheet_path.removeprefix("/xl/"), "c"):
        column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        cell_type = cell.getAttribute("t")
        text = get_xml_text(cell, "v") or get_xml_text(cell, "t")
        if text := (
            get_xml_text(shared_strings[int(text)], "t") if cell_type == "s" else text
        ):
            grid.setdefault(int(row), {})[column] = cell_type, text
    return grid


def parse_cell_value(cell, data_type):
    cell_type, text = cell or ("e", None)
    if cell_type == "e" or data_type == TEXT:
        return None if cell_type == "e" else text
    if cell_type and not re.fullmatch(" *-?[0-9]+ *", text):
        return None
    number = Fraction(text)
    limit = 2**31 if data_type == INT else 2**63
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


def extract_workbooks(file):
    if not file["file_path"].endswith(".zip"):
        return {"": file["file_bytes"]}
    archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
    return {name: archive.read(name) for name in archive.namelist()}


def reference_read_workbook(table, content):
    """Return typed rows keyed by row number, the missing column count and the bad cell count."""
    grid = read_cell_grid(content)
    column_by_header = {
        text: column for column, (_, text) in reversed(grid.pop(1, {}).items())
    }
    columns = [column_by_header.get(name) for name in WORKBOOK_LAYOUTS[table].headers]
    rows = {}
    bad_cell_count = 0
    for row_number, row in grid.items():
        if any(cells := [row.get(column) for column in columns]):
            rows[row_number] = tuple(
                parse_cell_value(c, f.dataType)
                for c, f in zip(cells, RAW_TABLE_SCHEMAS[table])
            )
            bad_cell_count += sum(
                bool(cell) and value is None
                for cell, value in zip(cells, rows[row_number])
            )
    return rows, columns.count(None), bad_cell_count


@pytest.fixture(scope="module")
def by_hand(medium_dir):
    """Return expected counts per file and ``(source, row)`` pairs per table, in delivery order."""
    counts = {}
    rows_by_table = {table: [] for table in WORKBOOK_LAYOUTS}
    inbox = pq.read_table(f"{medium_dir}/workbook_files.parquet").to_pylist()
    for file in sorted(
        inbox, key=lambda file: (file["modified_at"], file["file_path"])
    ):
        path = file["file_path"]
        try:
            workbooks = extract_workbooks(file)
        except zipfile.BadZipFile:
            counts[path, ""], workbooks = (None, None, None), {}
        for member, content in sorted(workbooks.items()):
            if table := TABLE_BY_FILE_NAME.get((member or path).split("/")[-1]):
                counts[path, member] = None, None, None
                if zipfile.is_zipfile(io.BytesIO(content)):
                    rows, missing_column_count, bad_cell_count = (
                        reference_read_workbook(table, content)
                    )
                    counts[path, member] = (
                        len(rows),
                        missing_column_count,
                        bad_cell_count,
                    )
                    rows_by_table[table] += [
                        ((path, member, n), row) for n, row in rows.items()
                    ]
    return counts, rows_by_table


def get_latest_rows(delivered_rows):
    return {row[0]: row for _, row in delivered_rows if row[0] is not None}


def test_validate_workbooks_matches_reference(spark, medium_dir, by_hand):
    validation_df = deliveries.validate_workbooks(spark, medium_dir)
    assert {row[:2]: row[4:] for row in collect_sorted_rows(validation_df)} == by_hand[
        0
    ]
    scanned_df = deliveries.scan_dataset_files(spark, medium_dir).drop("byte_count")
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(
        validation_df.dropna(subset="table_name"), *scanned_df.columns
    )


def test_read_visit_workbooks_matches_reference(spark, medium_dir, by_hand):
    expected = sorted((*source, *row) for source, row in by_hand[1]["visits"])
    assert (
        collect_sorted_rows(deliveries.read_visit_workbooks(spark, medium_dir))
        == expected
    )


def test_prepare_master_from_workbooks_matches_reference(
    spark, medium_dir, by_hand, tmp_path
):
    deduplicated_tables = {
        table: list(get_latest_rows(rows).values())
        for table, rows in by_hand[1].items()
    }
    master_df = deliveries.prepare_master_from_workbooks(spark, medium_dir)
    assert_matches_sql(
        master_df,
        preparation_sql.MASTER,
        tables.write_tables(tmp_path, deduplicated_tables),
    )


def test_refresh_master_matches_reference(spark, medium_dir, by_hand, tmp_path):
    for table in WORKBOOK_LAYOUTS:
        shutil.copyfile(f"{medium_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    for table in ("visits", "users", "attractions"):
        existing_rows = zip(
            *pq.read_table(f"{medium_dir}/{table}.parquet").to_pydict().values()
        )
        merged_rows = {row[0]: row for row in existing_rows} | get_latest_rows(
            by_hand[1][table]
        )
        tables.write_table(
            tmp_path / f"{table}.parquet", table, list(merged_rows.values())
        )
    master_df = deliveries.refresh_master(spark, medium_dir)
    assert_matches_sql(master_df, preparation_sql.MASTER, str(tmp_path))
