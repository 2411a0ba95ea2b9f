"""Atomic, versioned writes for artifacts that consist of several tables or files.

Each write goes to a new numbered folder and ends with a commit marker. Readers use the highest
committed version, so an interrupted job leaves the previous version current. Concurrent writes
to the same artifact are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waymark.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"


class ArtifactError(RuntimeError):
    """Raised when an artifact required by a job is missing or unreadable."""


def get_version_folder(folder: Folder, number: int) -> Folder:
    """Return the folder for the given version number."""
    return folder / f"v{number:010d}"


def list_version_numbers(folder: Folder) -> list[int]:
    """List all version numbers, including uncommitted ones, newest first."""
    numbers = (int(name[1:]) for name in folder.names() if re.fullmatch(r"v\d+", name))
    return sorted(numbers, reverse=True)


def get_next_version_number(folder: Folder) -> int:
    """Return the highest existing version number plus one, or 0 if there are no versions."""
    return max(list_version_numbers(folder), default=-1) + 1


def iter_committed_versions(folder: Folder) -> Iterator[Folder]:
    """Iterate over the committed version folders, newest first."""
    versions = (
        get_version_folder(folder, number) for number in list_version_numbers(folder)
    )
    return (version for version in versions if version.has(COMMIT_MARKER))


def has_committed_version(folder: Folder) -> bool:
    """Return whether a committed version exists."""
    return any(iter_committed_versions(folder))


@contextmanager
def write_new_version(folder: Folder, number: int | None = None) -> Iterator[Folder]:
    """Yield a new version folder for writing, and commit it if the block succeeds."""
    version = get_version_folder(
        folder, get_next_version_number(folder) if number is None else number
    )
    yield version
    version.mark(COMMIT_MARKER)


@contextmanager
def open_current_version(folder: Folder, artifact_name: str) -> Iterator[Folder]:
    """Yield the current version folder, raising ``ArtifactError`` if missing or unreadable."""
    version = next(iter_committed_versions(folder), None)
    if version is None:
        raise ArtifactError(
            f"No finished {artifact_name} in {folder.path}. Run the job that saves it."
        )
    try:
        yield version
    except (PySparkException, Py4JJavaError, ValueError, LookupError) as error:
        message = f"The {artifact_name} in {version.path} is unreadable. Run the job that saves it."
        raise ArtifactError(message) from error


def load_table(version: Folder, name: str, schema: StructType) -> DataFrame:
    """Read a saved table with its declared schema, failing fast on missing files or columns."""
    stored_columns = version.spark.read.parquet((version / name).path).columns
    if missing_columns := [
        column for column in schema.names if column not in stored_columns
    ]:
        raise ValueError(f"The table {name} lacks the columns {missing_columns}.")
    return version.read(name, schema)
