"""Streaming ingestion of visit workbooks from the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from waymark.operators.deliveries import DELIVERY_ORDER, deduplicate_deliveries
from waymark.sources.folders import Folder
from waymark.sources.inbox import SOURCE_METADATA_SCHEMA, read_inbox, scan_dataset_files
from waymark.sources.keyed import MergeOnReadTable
from waymark.sources.schemas import INT, RAW_TABLE_SCHEMAS, TEXT, VISITS_SCHEMA, schema
from waymark.sources.scratch import materialize
from waymark.sources.workbooks import parse_workbooks, read_workbooks, unreadable_files
from waymark.streaming.sinks import AppendTable, Stream, start_batches

DELIVERED_VISITS = schema(
    VISITS_SCHEMA,
    file_path=TEXT,
    member_path=TEXT,
    sheet_row=INT,
    modified_at=TimestampNTZType(),
)


class _WorkbookIngestor:
    """Upsert the latest version of each visit and record unreadable files.

    Versions are ranked by ``DELIVERY_ORDER``, so a late-arriving older file cannot overwrite
    newer data.
    """

    def __init__(self, workspace: Folder) -> None:
        self.folder = workspace / "streams/workbook_ingest"
        self._unreadable = AppendTable(
            self.folder / "unreadable_files", SOURCE_METADATA_SCHEMA
        )
        self._table = MergeOnReadTable(
            self.folder / "table", DELIVERED_VISITS, ["transaction_id"], DELIVERY_ORDER
        )

    def take(self, files: DataFrame, batch_id: int) -> None:
        sheets = materialize(parse_workbooks(scan_dataset_files(files, ["visits"])))
        self._unreadable.append(unreadable_files(sheets), batch_id)
        visits = read_workbooks(sheets, "visits")
        self._table.upsert(deduplicate_deliveries(visits, "transaction_id"), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("modified_at")


def stream_workbook_ingest(
    inbox: DataFrame, workspace: Folder, interval: str | None = None
) -> Stream:
    """Ingest a stream of inbox files, keeping the latest version of each visit."""
    ingestor = _WorkbookIngestor(workspace)
    return Stream(
        start_batches(inbox, ingestor.take, ingestor.folder, interval), ingestor.read
    )


def watch_inbox(root: str, workspace: Folder, interval: str | None = None) -> Stream:
    """Poll a folder for existing and new files, keeping the latest version of each visit.

    Each micro-batch lists all files, regardless of name. New or modified files are recorded before
    they are read, so a batch replayed after a restart processes the same files.
    """
    spark = workspace.spark
    ingestor = _WorkbookIngestor(workspace)
    seen_files = AppendTable(
        ingestor.folder / "seen_files", RAW_TABLE_SCHEMAS["workbook_files"]
    )

    def poll_inbox(trigger_df: DataFrame, batch_id: int) -> None:
        if not seen_files.has(batch_id):
            inbox_files = read_inbox(spark, root)
            new_files = materialize(
                inbox_files.join(
                    seen_files.read(), ["file_path", "modified_at"], "left_anti"
                )
            )
            if new_files.isEmpty():
                return
            seen_files.append(new_files, batch_id)
        ingestor.take(seen_files.read(batch_id), batch_id)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return Stream(
        start_batches(trigger_stream, poll_inbox, ingestor.folder, interval),
        ingestor.read,
    )
