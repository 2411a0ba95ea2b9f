"""Extract inbox files into a directory tree and discover the datasets in it."""

from __future__ import annotations

import hashlib
import json
import posixpath
import shutil
from collections.abc import Iterator
from typing import BinaryIO
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    collect_set,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema

from waymark.session import task_count
from waymark.sources.files import get_qualified_path, resolve_filesystem
from waymark.sources.folders import Folder
from waymark.sources.inbox import (
    ARCHIVE_SUFFIX,
    WORKBOOK_LAYOUTS,
    open_archive,
    open_delivered_file,
    read_inbox,
    scan_dataset_files,
)
from waymark.sources.schemas import TEXT, schema
from waymark.sources.scratch import materialize
from waymark.sources.workbooks import parse_workbooks, validate_workbooks
from waymark.sources.xlsx import CORRUPT_FILE_ERRORS

REPORTS = "reports/unpacking"
PROBLEMS_SCHEMA = schema(file_path=TEXT, member_path=TEXT, problem=TEXT)

# Subdirectory that holds an error manifest for each fully processed archive.
RECEIPTS = ".unpacked"

COPY_BUFFER_BYTES = 2**20


class _SandboxedWriter:
    """Idempotent file writer restricted to a single root directory."""

    def __init__(self, root_uri: str) -> None:
        self._files, self._root = resolve_filesystem(root_uri)

    def store(self, path: str, source: BinaryIO) -> str | None:
        """Copy a file to ``path`` under the root. Return an error code, or None on success."""
        if {"", ".", ".."} & set(path.split("/")):
            return "unsafe_path"
        try:
            self._files.create_dir(posixpath.dirname(f"{self._root}/{path}"))
            target = self._files.open_output_stream(
                f"{self._root}/{path}", compression=None
            )
        except (OSError, ValueError):
            # The probe write fails the task if the cause is a storage failure, not an invalid path.
            self._files.open_output_stream(f"{self._root}/{RECEIPTS}/probe").close()
            return "unstorable_path"
        with target:
            shutil.copyfileobj(source, target, COPY_BUFFER_BYTES)
        return None

    def unpack(self, path: str, source: BinaryIO) -> list[tuple[str, str | None]]:
        """Copy a file or extract an archive, returning (member path, error code or None) pairs."""
        if not path.endswith(ARCHIVE_SUFFIX):
            return [("", self.store(path, source))]
        digest = hashlib.file_digest(source, lambda: hashlib.sha256(path.encode()))
        manifest_path = f"{self._root}/{RECEIPTS}/{digest.hexdigest()}"
        if not self._files.get_file_info(f"{manifest_path}.done").is_file:
            if (archive := open_archive(source)) is None:
                source.seek(0)
                return [("", self.store(path, source) or "unreadable")]
            members = dict.fromkeys(archive.namelist())
            results = [
                (member, self._member(path, archive, member)) for member in members
            ]
            with self._files.open_output_stream(manifest_path) as target:
                target.write(
                    json.dumps([result for result in results if result[1]]).encode()
                )
            self._files.open_output_stream(f"{manifest_path}.done").close()
        with self._files.open_input_stream(manifest_path) as manifest:
            return json.load(manifest)

    def _member(self, path: str, archive: ZipFile, member: str) -> str | None:
        if member.endswith("/"):
            return None
        try:
            with archive.open(member) as validation_stream:
                while validation_stream.read(COPY_BUFFER_BYTES):
                    pass
        except CORRUPT_FILE_ERRORS:
            return "unreadable"
        with archive.open(member) as source:
            return self.store(f"{path}/{member}", source)


def unpack_inbox(inbox_df: DataFrame, root: Folder, workspace: Folder) -> DataFrame:
    """Write each file to its relative ``file_path`` under ``root`` and report any errors.

    Readable archives are extracted into a directory with the archive's full name. Corrupt members
    are skipped, as are paths that cannot be written or contain an empty, '.' or '..' segment.
    Reruns skip fully processed archives, including after an interruption.
    """
    root_uri = get_qualified_path(root)
    filesystem, root_path = resolve_filesystem(root_uri)
    filesystem.create_dir(f"{root_path}/{RECEIPTS}")

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _SandboxedWriter(root_uri)
        for file in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            with open_delivered_file(file["file_path"], file["file_bytes"]) as source:
                results = writer.unpack(file["file_path"], source)
            error_rows = [
                dict(zip(PROBLEMS_SCHEMA.names, (file["file_path"], *r)))
                for r in results
                if r[1]
            ]
            yield pa.RecordBatch.from_pylist(
                error_rows, to_arrow_schema(PROBLEMS_SCHEMA)
            )

    partitioned_df = inbox_df.select("file_path", "file_bytes").repartition(
        task_count(root.spark), "file_path"
    )
    return (workspace / REPORTS).write(
        "skipped_files", partitioned_df.mapInArrow(unpack_partition, PROBLEMS_SCHEMA)
    )


def find_dataset_folders(root: Folder, workspace: Folder) -> DataFrame:
    """Return one row per folder that directly contains a visits workbook, whatever the folder name.

    Each row has the count and total size of the workbooks for the nine source tables, the names of
    missing tables, and ``visit_rows``. Unreadable visits workbooks have a null ``visit_rows`` and
    are also listed in a report.
    """
    workbook_names = sorted(layout.name for layout in WORKBOOK_LAYOUTS.values())
    visits_name = WORKBOOK_LAYOUTS["visits"].name
    table_name = regexp_extract(
        "file_path", rf"/({'|'.join(workbook_names)})\.xlsx\z", 1
    )
    workbooks_df = read_inbox(root.spark, root.path).where(table_name != "")
    sheets_df = parse_workbooks(scan_dataset_files(workbooks_df, ["visits"]))
    validation_df = materialize(validate_workbooks(sheets_df))
    (workspace / REPORTS).write(
        "unreadable_files", validation_df.where("status = 'unreadable'")
    )

    relative_path = substr("file_path", lit(len(get_qualified_path(root)) + 2))
    present_tables = collect_set(table_name)
    return (
        workbooks_df.join(validation_df, "file_path", "left")
        .groupBy(regexp_replace(relative_path, r"/?[^/]*\z", "").alias("folder_path"))
        .agg(
            count("*").cast("int").alias("workbook_count"),
            F.sum("byte_count").alias("byte_count"),
            array_join(array_except(lit(workbook_names), present_tables), ",").alias(
                "missing_tables"
            ),
            F.max("data_rows").alias("visit_rows"),
            array_contains(present_tables, visits_name).alias("has_visits"),
        )
        .where("has_visits")
        .drop("has_visits")
    )
