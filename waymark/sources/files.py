"""Distributed listing and reading of files on shared storage.

Spark's built-in file sources skip empty files and names starting with '_' or '.', and reject files
over 2 GB. This module includes all files. Tasks access storage through PyArrow, which supports
mounted paths, HDFS and the common object stores.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampNTZType

from waymark.operators.joins import union_all
from waymark.session import task_count
from waymark.sources.folders import Folder
from waymark.sources.schemas import LONG, TEXT, schema
from waymark.sources.scratch import materialize

FILE_LISTING_SCHEMA = schema(
    file_path=TEXT, modified_at=TimestampNTZType(), byte_count=LONG
)
ENTRIES_PER_BATCH = 10_000


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task must be retried."""


def get_qualified_path(folder: Folder) -> str:
    """Return the folder's fully qualified path, which resolves identically on every node."""
    file_system, path = folder.hadoop()
    return file_system.makeQualified(path).toString().removeprefix("file:")


def resolve_filesystem(path_or_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a PyArrow file system and a path within it."""
    if path_or_uri.startswith("/"):
        return fs.LocalFileSystem(), path_or_uri
    return fs.FileSystem.from_uri(quote(path_or_uri, safe=":/@"))


class _StorageReader(io.RawIOBase):
    """A file reader that raises ``StorageError`` to distinguish I/O failures from corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._place = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = max((0, self._place, self._file.size())[whence] + offset, 0)
        return self._place

    def readinto(self, buffer) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._place, self._file.size()))
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


@contextmanager
def open_file(path_or_uri: str) -> Iterator[BinaryIO]:
    """Open a file of any size as a seekable binary input stream."""
    file_system, path = resolve_filesystem(path_or_uri)
    with file_system.open_input_file(path) as file:
        yield io.BufferedReader(_StorageReader(file))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def list_entries(folder: str) -> Iterator[dict]:
        file_system, path = resolve_filesystem(folder)
        for entry in file_system.get_file_info(fs.FileSelector(path)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                size = entry.size if entry.is_file else None
                yield dict(
                    zip(
                        FILE_LISTING_SCHEMA.names,
                        (f"{folder}/{entry.base_name}", entry.mtime, size),
                    )
                )

    folders = (folder for batch in batches for folder in batch["file_path"].to_pylist())
    for entry_batch in batched(
        (entry for f in folders for entry in list_entries(f)), ENTRIES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(
            entry_batch, to_arrow_schema(FILE_LISTING_SCHEMA)
        )


def list_files(root: Folder) -> DataFrame:
    """List all files under ``root`` breadth-first, with path, UTC modification time and size."""
    root_path = lit(get_qualified_path(root)).alias("file_path")
    folders = root.spark.range(1, numPartitions=1).select(root_path)
    listings = []
    while not folders.isEmpty():
        listings.append(
            materialize(folders.mapInArrow(_list_folders, FILE_LISTING_SCHEMA))
        )
        subfolders = listings[-1].where(isnull("byte_count"))
        folders = subfolders.repartition(task_count(root.spark), "file_path")
    return union_all(listings).where(isnotnull("byte_count"))
