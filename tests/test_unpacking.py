"""Tests that unpacking prevents path traversal. Malicious paths and corrupt files are synthetic."""

from tests.books import build_zip, day, build_table_workbook
from tests.compare import collect_sorted_rows
from waymark.jobs.unpacking import find_dataset_folders, unpack_inbox
from waymark.sources.folders import Folder
from waymark.sources.schemas import RAW_TABLE_SCHEMAS
from waymark.sources.tables import TABLE_NAMES

NAME, VISITS = build_table_workbook("visits", (1, 1), (None, 2))
ALL_WORKBOOKS = [build_table_workbook(name) for name in TABLE_NAMES]
MISSING_TABLES = "City,Continent,Country,Item,Mode,Region,Type"

FILES = {
    f"_late/[é] 1/{NAME}": VISITS,
    "_late/[é] 1/User.xlsx": b"broken",
    "_late/[é] 1/item.xlsx": b"another name",
    f".held/{NAME}": b"",
    "no visits/User.xlsx": b"",
    f"../{NAME}": VISITS,
    f"{'long' * 100}/{NAME}": VISITS,
    "cut.zip": b"PK",
    "a.zip": build_zip(
        *((f"deep/set/{name}", content) for name, content in ALL_WORKBOOKS),
        ("folder/", b""),
        (f"../../{NAME}", VISITS),
        (f"/{NAME}", VISITS),
        (NAME, b"replaced by the next"),
        (NAME, VISITS),
    ),
}


def test_unpack_is_idempotent_and_datasets_are_found_under_any_folder_name(
    spark, tmp_path, workspace
):
    inbox_df = spark.createDataFrame(
        [(path, day(1), content) for path, content in FILES.items()],
        RAW_TABLE_SCHEMAS["workbook_files"],
    )
    root = tmp_path / "outer/tree"
    output_folder = Folder(spark, str(root))
    extracted_file = root / "a.zip" / NAME
    errors = collect_sorted_rows(unpack_inbox(inbox_df, output_folder, workspace))
    assert errors == [
        (f"../{NAME}", "", "unsafe_path"),
        ("a.zip", f"../../{NAME}", "unsafe_path"),
        ("a.zip", f"/{NAME}", "unsafe_path"),
        ("cut.zip", "", "unreadable"),
        (f"{'long' * 100}/{NAME}", "", "unstorable_path"),
    ]
    assert list(root.parent.iterdir()) == [root]

    original_mtime = extracted_file.stat().st_mtime_ns
    assert (
        collect_sorted_rows(unpack_inbox(inbox_df, output_folder, workspace)) == errors
    )
    assert extracted_file.stat().st_mtime_ns == original_mtime
    assert collect_sorted_rows(find_dataset_folders(output_folder, workspace)) == [
        (".held", 1, 0, f"{MISSING_TABLES},User", None),
        ("_late/[é] 1", 2, len(VISITS) + 6, MISSING_TABLES, 2),
        ("a.zip", 1, len(VISITS), f"{MISSING_TABLES},User", 2),
        ("a.zip/deep/set", 9, sum(len(content) for _, content in ALL_WORKBOOKS), "", 0),
    ]
