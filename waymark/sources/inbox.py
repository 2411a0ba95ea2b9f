"""Discover source workbooks in an inbox of folders and ZIP archives.

An inbox is a DataFrame of files with columns ``file_path``, ``modified_at`` and ``file_bytes``.
When ``file_bytes`` is null, tasks read from ``file_path``. Files are never skipped based on size.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import BinaryIO, NamedTuple
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, TimestampNTZType

from waymark.sources.files import list_files, open_file
from waymark.sources.folders import Folder
from waymark.sources.schemas import LONG, TEXT, schema
from waymark.sources.xlsx import CORRUPT_FILE_ERRORS


class WorkbookLayout(NamedTuple):
    """A table's workbook base name and expected headers, in schema column order."""

    name: str
    headers: tuple[str, ...]


WORKBOOK_LAYOUTS = {
    "visits": WorkbookLayout(
        "Transaction",
        (
            "TransactionId",
            "UserId",
            "VisitYear",
            "VisitMonth",
            "VisitMode",
            "AttractionId",
            "Rating",
        ),
    ),
    "users": WorkbookLayout(
        "User", ("UserId", "ContinentId", "RegionId", "CountryId", "CityId")
    ),
    "attractions": WorkbookLayout(
        "Item", ("AttractionId", "AttractionTypeId", "Attraction", "AttractionAddress")
    ),
    "attraction_types": WorkbookLayout("Type", ("AttractionTypeId", "AttractionType")),
    "visit_modes": WorkbookLayout("Mode", ("VisitModeId", "VisitMode")),
    "cities": WorkbookLayout("City", ("CityId", "CityName", "CountryId")),
    "countries": WorkbookLayout("Country", ("CountryId", "Country", "RegionId")),
    "regions": WorkbookLayout("Region", ("RegionId", "Region", "ContinentId")),
    "continents": WorkbookLayout("Continent", ("ContinentId", "Continent")),
}

SOURCE_METADATA_SCHEMA = schema(
    file_path=TEXT, member_path=TEXT, modified_at=TimestampNTZType(), table_name=TEXT
)

# ``content`` holds the workbook bytes, or the enclosing archive's bytes if ``is_packed``. It is
# null when the bytes have yet to be read from ``file_path``.
WORKBOOKS_SCHEMA = schema(
    SOURCE_METADATA_SCHEMA,
    byte_count=LONG,
    content=BinaryType(),
    is_packed=BooleanType(),
)

ARCHIVE_SUFFIX = ".zip"
MEMBER_SIGNATURE = b"PK\x03\x04"

# Members above this size are not extracted up front; the parsing task streams them instead.
UNPACKED_BYTES = 2**26
BATCH_BYTES = 2**24


def read_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, including each file's ``byte_count``."""
    return list_files(Folder(spark, str(root))).withColumn(
        "file_bytes", lit(None).cast("binary")
    )


def open_delivered_file(
    path: str, content: bytes | None
) -> AbstractContextManager[BinaryIO]:
    """Open ``content`` as a binary stream, falling back to the file at ``path`` if it is None."""
    return open_file(path) if content is None else io.BytesIO(content)


def open_archive(file: BinaryIO) -> ZipFile | None:
    """Open a ZIP archive, or return None if it is corrupt."""
    try:
        archive = ZipFile(file)
    except CORRUPT_FILE_ERRORS:
        return None
    # Workbooks are also ZIP files, so a truncated archive can be misread as its last workbook.
    first_offset = min(
        (member.header_offset for member in archive.infolist()), default=0
    )
    file.seek(0)
    return (
        None
        if first_offset > 0 and file.read(len(MEMBER_SIGNATURE)) == MEMBER_SIGNATURE
        else archive
    )


def _read_archive_member(archive: ZipFile, member: str) -> bytes:
    """Read an archive member. If it is corrupt, return empty bytes, which later fail to parse."""
    try:
        return archive.read(member)
    except CORRUPT_FILE_ERRORS:
        return b""


def _extract_workbooks(
    path: str, content: bytes | None, table_by_filename: Mapping[str, str]
) -> Iterator[dict]:
    """Yield the per-workbook ``WORKBOOKS_SCHEMA`` fields for each matching workbook in a file."""
    with open_delivered_file(path, content) as file:
        base_record = {
            "member_path": "",
            "byte_count": file.seek(0, io.SEEK_END),
            "is_packed": False,
        }
        if not path.endswith(ARCHIVE_SUFFIX):
            yield base_record | {
                "table_name": table_by_filename[path.rpartition("/")[2]],
                "content": content,
            }
            return
        if (archive := open_archive(file)) is None:
            yield base_record | {"content": b""}
            return
        for member in dict.fromkeys(archive.namelist()):
            if table_name := table_by_filename.get(member.rpartition("/")[2]):
                size = archive.getinfo(member).file_size
                is_packed = size > UNPACKED_BYTES
                yield {
                    "member_path": member,
                    "table_name": table_name,
                    "byte_count": size,
                    "content": (
                        content if is_packed else _read_archive_member(archive, member)
                    ),
                    "is_packed": is_packed,
                }


def scan_dataset_files(
    inbox: DataFrame, tables: Iterable[str] = WORKBOOK_LAYOUTS
) -> DataFrame:
    """Return one row, with content, per standalone or archived workbook of the given tables.

    ``member_path`` is the path within the archive, or '' for a standalone file. An unreadable
    archive produces one row with a null ``table_name``. Nested archives are not extracted.
    """
    table_by_filename = {
        f"{WORKBOOK_LAYOUTS[table].name}.xlsx": WORKBOOK_LAYOUTS[table].name
        for table in tables
    }
    arrow_schema = to_arrow_schema(WORKBOOKS_SCHEMA)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for workbook in _extract_workbooks(
                file["file_path"], file.pop("file_bytes"), table_by_filename
            ):
                rows.append(file | workbook)
                buffered_bytes += len(workbook["content"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    path = col("file_path")
    is_relevant = path.endswith(ARCHIVE_SUFFIX) | substring_index(path, "/", -1).isin(
        *table_by_filename
    )
    return inbox.where(is_relevant).mapInArrow(extract_partition, WORKBOOKS_SCHEMA)
