"""Tests for workbook discovery, parsing and validation. The corrupt files are synthetic."""

import pytest

from tests.books import (
    RawCell,
    build_zip,
    day,
    build_xlsx_package,
    build_table_workbook,
    build_workbook,
)
from tests.compare import collect_sorted_rows
from waymark.sources import inbox, workbooks
from waymark.sources.inbox import WORKBOOK_LAYOUTS, read_inbox, scan_dataset_files
from waymark.sources.schemas import RAW_TABLE_SCHEMAS
from waymark.sources.workbooks import (
    parse_workbooks,
    read_workbooks,
    unreadable_files,
    validate_workbooks,
)

ERROR_CELL = RawCell('t="e"><v>#N/A</v>')
_, MODES = build_table_workbook("visit_modes", (1, "Solo"))


def create_inbox_df(spark, files):
    rows = [(path, day(1), content) for path, content in files.items()]
    return spark.createDataFrame(rows, RAW_TABLE_SCHEMAS["workbook_files"])


def parse_inbox_sheets(spark, files):
    return parse_workbooks(scan_dataset_files(create_inbox_df(spark, files)))


def read_single_workbook(spark, table, content):
    df = read_workbooks(
        parse_inbox_sheets(spark, {f"{WORKBOOK_LAYOUTS[table].name}.xlsx": content}),
        table,
    )
    return collect_sorted_rows(df, "sheet_row", *RAW_TABLE_SCHEMAS[table].names)


def test_scan_finds_workbooks_by_exact_name_at_any_depth(spark):
    files = {
        "Mode.xlsx": MODES,
        "a b/[1]/User.xlsx": b"",
        "a/mode.xlsx": MODES,
        "a/Mode.xlsx ": MODES,
        "a/~$Mode.xlsx": b"lock",
        "a/Mode.xlsx/notes.txt": b"clutter",
        "upper.ZIP": build_zip(("Mode.xlsx", MODES)),
        "cut.zip": build_zip(("Mode.xlsx", MODES))[:-30],
        "batch.zip": build_zip(
            ("deep/er/Item.xlsx", b"first"),
            ("deep/er/Item.xlsx", b"the last"),
            ("__MACOSX/._Item.xlsx", b"fork"),
            ("City.xlsx/", b""),
            ("inner.zip", build_zip(("Mode.xlsx", MODES))),
        ),
    }
    scanned_df = scan_dataset_files(create_inbox_df(spark, files))
    assert collect_sorted_rows(
        scanned_df, "file_path", "member_path", "table_name", "byte_count"
    ) == [
        ("Mode.xlsx", "", "Mode", len(MODES)),
        ("a b/[1]/User.xlsx", "", "User", 0),
        ("batch.zip", "deep/er/Item.xlsx", "Item", 8),
        ("cut.zip", "", None, len(files["cut.zip"])),
    ]


def test_read_inbox_loads_workbooks_from_directory(spark, tmp_path):
    (tmp_path / "office 1/export").mkdir(parents=True)
    (tmp_path / "office 1/export/Mode.xlsx").write_bytes(MODES)
    (tmp_path / "batch.zip").write_bytes(build_zip(("x/Mode.xlsx", MODES)))
    (tmp_path / "notes.txt").write_text("clutter")
    sheets = parse_workbooks(scan_dataset_files(read_inbox(spark, tmp_path)))
    modes_df = read_workbooks(sheets, "visit_modes")
    expected = [("", "Solo"), ("x/Mode.xlsx", "Solo")]
    assert collect_sorted_rows(modes_df, "member_path", "visit_mode_name") == expected


def test_read_inbox_handles_hidden_paths_special_characters_and_empty_files(
    spark, tmp_path
):
    files = {
        ".held/x/Mode.xlsx": (MODES, "ok"),
        "_late/Mode.xlsx": (MODES, "ok"),
        "a=1/{b}*é%41#?/Mode.xlsx": (MODES, "ok"),
        "e/Mode.xlsx": (b"", "unreadable"),
        "z/_empty.zip": (b"", "unreadable"),
    }
    for path, (content, _) in files.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    validation_df = validate_workbooks(
        parse_workbooks(scan_dataset_files(read_inbox(spark, tmp_path)))
    )
    expected = [(f"{tmp_path}/{path}", status) for path, (_, status) in files.items()]
    assert collect_sorted_rows(validation_df, "file_path", "status") == expected


@pytest.mark.parametrize("is_folder", [False, True])
def test_oversized_zip_member_is_read_atomically(
    spark, tmp_path, monkeypatch, is_folder
):
    monkeypatch.setattr(inbox, "UNPACKED_BYTES", 100)
    monkeypatch.setattr(workbooks, "ROWS_PER_BATCH", 7)
    header = '<row><c t="s"><v>0</v></c></row>'
    row = "<row><c><v>1</v></c></row>"
    content = build_zip(
        build_table_workbook("visit_modes", *((key, "Solo") for key in range(50))),
        (
            "broken late/Mode.xlsx",
            build_xlsx_package(header + row * 5000 + "<row><c>", ["VisitModeId"]),
        ),
    )
    (tmp_path / "big.zip").write_bytes(content)
    inbox_df = (
        read_inbox(spark, tmp_path)
        if is_folder
        else create_inbox_df(spark, {"big.zip": content})
    )
    scanned_df = scan_dataset_files(inbox_df)
    assert collect_sorted_rows(scanned_df, "is_packed") == [(True,)] * 2
    sheets = parse_workbooks(scanned_df)
    assert collect_sorted_rows(
        read_workbooks(sheets, "visit_modes"), "visit_mode_id"
    ) == list(zip(range(50)))
    assert collect_sorted_rows(unreadable_files(sheets), "member_path") == [
        ("broken late/Mode.xlsx",)
    ]


def test_integer_cells_are_parsed_and_invalid_values_become_null(spark):
    cases = [
        (4, 4, 4),
        (4.0, 4, 4),
        (-0.0, 0, 0),
        (RawCell("><v>2.024E3</v>"), 2024, 2024),
        (RawCell('t="str"><f>A1</f><v>12</v>'), 12, 12),
        ("  -007 ", -7, -7),
        (2**31, 2**31, None),
        (2**63 - 1, 2**63 - 1, None),
        (RawCell("><v>9007199254740993.0</v>"), 2**53 + 1, None),
        (str(-(2**63)), -(2**63), None),
    ]
    invalid_cells = [2**63, 4.5, 1e-30, 1e30]
    invalid_cells += [str(2**63), "4.0", "+4", "4\n", "\t4", "٤", "1 2", "n/a", " "]
    invalid_cells += [ERROR_CELL, RawCell('t="b"><v>1</v>'), RawCell("><v>NaN</v>")]
    cases += [(cell, None, None) for cell in invalid_cells]
    content = build_workbook(
        ("UserId", "Rating"), *((cell, cell) for cell, _, _ in cases)
    )
    actual = [
        (row[2], row[7]) for row in read_single_workbook(spark, "visits", content)
    ]
    assert actual == [(as_long, as_int) for _, as_long, as_int in cases]


def test_text_cells_are_decoded_without_trimming(spark):
    rich_text = '<r><rPr><b/></rPr><t>Old </t></r><r><t>Fort</t></r><rPh sb="0"><t>hint</t></rPh>'
    cases = {
        " a <b> &\n🎡 ": " a <b> &\n🎡 ",
        RawCell(f't="inlineStr"><is>{rich_text}</is>'): "Old Fort",
        "one_x000D_two_x005F_x000D_": "one\rtwo_x000D_",
        1984: "1984",
        "": None,
        ERROR_CELL: None,
    }
    _, content = build_table_workbook("continents", *enumerate(cases))
    assert [
        name for _, _, name in read_single_workbook(spark, "continents", content)
    ] == list(cases.values())


def test_columns_are_matched_by_header_and_blank_rows_skipped(spark):
    content = build_workbook(
        ("Note", "CountryId", "CityId", "CityId", "cityname"),
        ("x", 7, 1, 2, "ignored"),
        (),
        ("only a note", "", None, 9),
        (None, None, "n/a"),
    )
    assert read_single_workbook(spark, "cities", content) == [
        (2, 1, None, 7),
        (5, None, None, None),
    ]


def test_row_and_cell_references_are_optional(spark):
    header = '<row><c t="s"><v>0</v></c><c/><c t="s"><v>1</v></c></row>'
    body = '<row><c><v>3</v></c><c><v>0</v></c><c t="s"><v>2</v></c></row>'
    content = build_xlsx_package(header + body, ["VisitModeId", "VisitMode", "Solo"])
    assert read_single_workbook(spark, "visit_modes", content) == [(2, 3, "Solo")]


@pytest.fixture(scope="module")
def mixed_sheets(spark):
    valid_prefix = (
        '<row r="1"><c t="s"><v>0</v></c></row><row r="2"><c><v>1</v></c></row>'
    )
    files = {
        "bad/Mode.xlsx": build_table_workbook(
            "visit_modes", (1.5, ERROR_CELL), ("x", 3)
        )[1],
        "broken midway/Mode.xlsx": build_xlsx_package(
            valid_prefix + "<row><c>", ["VisitModeId"]
        ),
        "cut.zip": b"PK",
        "cut/Mode.xlsx": MODES[:100],
        "header only/Mode.xlsx": build_table_workbook("visit_modes")[1],
        "narrow/Mode.xlsx": build_workbook(("VisitModeId",), ("n/a",)),
        "no header/Mode.xlsx": build_workbook(
            (), WORKBOOK_LAYOUTS["visit_modes"].headers
        ),
        "ok/Mode.xlsx": MODES,
    }
    return parse_inbox_sheets(spark, files)


def test_validation_assigns_first_matching_status(mixed_sheets):
    assert collect_sorted_rows(
        validate_workbooks(mixed_sheets).drop("member_path")
    ) == [
        ("bad/Mode.xlsx", "Mode", "bad_cells", 2, 0, 3),
        ("broken midway/Mode.xlsx", "Mode", "unreadable", None, None, None),
        ("cut.zip", None, "unreadable", None, None, None),
        ("cut/Mode.xlsx", "Mode", "unreadable", None, None, None),
        ("header only/Mode.xlsx", "Mode", "empty", 0, 0, 0),
        ("narrow/Mode.xlsx", "Mode", "missing_columns", 1, 1, 1),
        ("no header/Mode.xlsx", "Mode", "missing_columns", 0, 2, 0),
        ("ok/Mode.xlsx", "Mode", "ok", 1, 0, 0),
    ]


def test_unreadable_files_are_reported_and_produce_no_rows(mixed_sheets):
    unreadable_paths = collect_sorted_rows(unreadable_files(mixed_sheets), "file_path")
    assert unreadable_paths == [
        ("broken midway/Mode.xlsx",),
        ("cut.zip",),
        ("cut/Mode.xlsx",),
    ]
    parsed_paths = collect_sorted_rows(
        read_workbooks(mixed_sheets, "visit_modes"), "file_path"
    )
    assert not set(parsed_paths) & set(unreadable_paths)
