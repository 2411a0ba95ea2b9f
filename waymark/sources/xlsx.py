"""Parse cell values from an XLSX workbook's first sheet. Runs on executors, one file at a time."""

from __future__ import annotations

import lzma
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions that corrupt input can raise at any stage, from opening the ZIP to decoding a cell.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
)

NUMBER = "n"
STRING = "s"
ERROR = "e"
OTHER = "o"
EMPTY = "-"

# Maps XLSX cell types to the cell kinds used for type conversion.
CELL_KINDS = {"n": NUMBER, "s": STRING, "str": STRING, "inlineStr": STRING, "e": ERROR}

# XLSX uses _xHHHH_ to escape control characters and underscores that could be read as an escape.
ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Cell(NamedTuple):
    """A cell's kind and raw text value."""

    kind: str
    text: str | None


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate and unescape plain or rich text, excluding phonetic annotations."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], ns: str
) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row.findall(f"{ns}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
            or column + 1
        )
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{ns}v")
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = "".join(_extract_text(item, ns) for item in cell.findall(f"{ns}is"))
        if text:
            cells[column] = Cell(CELL_KINDS.get(cell_type, OTHER), text)
    return cells


def iter_first_sheet_rows(file: BinaryIO) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells, keyed by column number."""
    with ZipFile(file) as archive:
        workbook_path = "xl/workbook.xml"
        if workbook_path not in archive.namelist():
            workbook_path = _read_relationships(archive, "")["officeDocument"]
        relationships = _read_relationships(archive, workbook_path)
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        ns = workbook.tag.removesuffix("workbook")
        sheet = workbook.findall(f"{ns}sheets/{ns}sheet")[0]
        [sheet_rel_id] = (
            value for name, value in sheet.items() if name.endswith("}id")
        )

        shared_strings = []
        shared_strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
        if shared_strings_path in archive.namelist():
            items = ElementTree.fromstring(archive.read(shared_strings_path)).findall(
                f"{ns}si"
            )
            shared_strings = [_extract_text(item, ns) for item in items]

        row_number, row_tag = 0, f"{ns}row"
        with archive.open(relationships[sheet_rel_id]) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag == row_tag:
                    row_number = int(element.get("r", row_number + 1))
                    yield row_number, _parse_row_cells(element, shared_strings, ns)
                    element.clear()
