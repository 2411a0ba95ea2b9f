"""Read and write the master table: Parquet for downstream jobs and CSV for export."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

from waymark.operators.sizing import UNKNOWN_BYTES, estimate_input_bytes
from waymark.session import in_parallel
from waymark.sources import schemas
from waymark.sources.folders import Folder
from waymark.sources.versions import (
    has_committed_version,
    load_table,
    open_current_version,
    write_new_version,
)

MASTER, MASTER_CSV = "master", "master_csv"

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}

# Values may contain newlines, so CSV files are not splittable and must be sized for a single task.
ROWS_PER_CSV_FILE = 1_000_000

# Gzip the CSV when the Parquet input exceeds this size, since CSV is roughly ten times larger.
PLAIN_CSV_BYTES = 32 * 2**20


class Master(NamedTuple):
    """The master table and the vocabularies used for its label encoding."""

    rows: DataFrame
    vocabularies: DataFrame


def save_vocabularies(vocabularies: DataFrame, folder: Folder) -> None:
    """Save label vocabularies, overwriting any existing ones."""
    folder.write("label_vocabularies", vocabularies)


def load_vocabularies(folder: Folder) -> DataFrame:
    """Load the label vocabularies saved in a folder."""
    return load_table(folder, "label_vocabularies", schemas.VOCABULARIES_SCHEMA)


def save_master(master: Master, workspace: Folder, with_csv: bool = False) -> None:
    """Atomically replace the master table, its vocabularies and its optional CSV export."""
    with write_new_version(workspace / MASTER) as version:
        writes = [
            lambda: version.write("rows", master.rows),
            lambda: save_vocabularies(master.vocabularies, version),
        ]
        written_df, _ = in_parallel(workspace.spark, writes)
        if with_csv:
            write_master_csv(written_df, version)


def get_master_folder(workspace: Folder) -> Folder:
    """Return the current master version's folder, which also holds its CSV export, if any."""
    with open_current_version(workspace / MASTER, "master table") as version:
        return version


def has_master(workspace: Folder) -> bool:
    """Return whether a committed version of the master table exists."""
    return has_committed_version(workspace / MASTER)


def load_master(workspace: Folder) -> Master:
    """Load the current master table and its vocabularies with their declared schemas."""
    with open_current_version(workspace / MASTER, "master table") as version:
        return Master(
            load_table(version, "rows", schemas.MASTER_SCHEMA),
            load_vocabularies(version),
        )


def write_master_csv(rows: DataFrame, folder: Folder) -> None:
    """Export master rows as CSV, writing nulls as empty fields and empty strings as ``""``.

    Large tables are compressed to ``.csv.gz`` files with the same CSV format.
    """
    is_large = PLAIN_CSV_BYTES < estimate_input_bytes(rows) < UNKNOWN_BYTES
    rows.write.mode("overwrite").option("zlib.compress.level", "BEST_SPEED").options(
        **CSV_DIALECT,
        compression="gzip" if is_large else "none",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv((folder / MASTER_CSV).path)


def read_master_csv(folder: Folder) -> DataFrame:
    """Read a folder's master CSV export, failing on any row that does not match the schema."""
    reader = folder.spark.read.schema(schemas.MASTER_SCHEMA).options(
        **CSV_DIALECT,
        multiLine=True,
        mode="FAILFAST",
        # Empty fields are null regardless of nullValue; the default would also read "" as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv((folder / MASTER_CSV).path)
