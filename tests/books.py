"""Helpers for building XLSX workbooks and ZIP archives in tests."""

import io
import warnings
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

from waymark.sources.inbox import WORKBOOK_LAYOUTS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """A cell given as the XML that follows its reference, such as ``t="e"><v>#N/A</v>``."""


def day(day_of_month: int) -> datetime:
    return datetime(2026, 1, day_of_month)


def build_zip(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_xlsx_package(sheet_data: str, shared_strings: list[str]) -> bytes:
    """Build a workbook whose first sheet is ``sheet2.xml``; readers must ignore ``sheet1.xml``."""
    return build_zip(
        (
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>",
        ),
        (
            "xl/_rels/workbook.xml.rels",
            "<Relationships>"
            f'<Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>",
        ),
        (
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        ),
        (
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        ),
        (
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si><t>{escape(s)}</t></si>" for s in shared_strings)}</sst>',
        ),
    )


def build_workbook(*rows) -> bytes:
    """Build a workbook from the given rows, starting at row 1. ``None`` omits a cell."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    sheet_data = "".join(
        f'<row r="{row_num}">'
        + "".join(
            render_cell(f"{chr(65 + col_idx)}{row_num}", value)
            for col_idx, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
    )
    return build_xlsx_package(sheet_data, shared_strings)


def build_table_workbook(table: str, *rows) -> tuple[str, bytes]:
    """Return the file name and content of a workbook with the table's expected headers."""
    return f"{WORKBOOK_LAYOUTS[table].name}.xlsx", build_workbook(
        WORKBOOK_LAYOUTS[table].headers, *rows
    )


def make_delivery(
    folder: str, arrival_day: int, table: str, *rows
) -> tuple[str, datetime, bytes]:
    """Build an inbox row for a single workbook delivered outside an archive."""
    file_name, content = build_table_workbook(table, *rows)
    return f"{folder}/{file_name}", day(arrival_day), content
