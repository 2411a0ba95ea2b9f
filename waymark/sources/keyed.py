"""A merge-on-read Parquet table with one row per key and atomic updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from waymark.operators.deliveries import upsert
from waymark.operators.joins import union_all
from waymark.operators.ranking import first_per_key
from waymark.operators.sizing import estimate_input_bytes
from waymark.sources.folders import Folder
from waymark.sources.scratch import materialize
from waymark.sources.versions import (
    COMMIT_MARKER,
    iter_committed_versions,
    write_new_version,
    get_version_folder,
)

# Rewrite the full table only when the change sets reach this fraction of the snapshot's size.
COMPACTION_THRESHOLD = 0.2


@dataclass
class MergeOnReadTable:
    """A table that merges its latest snapshot with subsequent change sets at read time.

    An upsert writes only a change set, so its cost scales with the batch rather than the table.
    Once ``max_changes`` change sets accumulate, the next upsert compacts them to keep reads cheap:
    into a single change set, or into a new snapshot if they are large relative to the current one.
    For duplicate keys, the row with the highest ``precedence`` values is kept, with ties going to
    the latest write.
    Writes with a ``step`` number, such as a streaming batch ID, are idempotent.
    Only one writer is supported: it lists the versions once and then tracks them in memory.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_changes: int = 16
    _written: tuple[DataFrame, list[DataFrame]] | None = field(
        default=None, init=False, repr=False
    )

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._overlay(*self._parts())

    def replace(self, df: DataFrame, step: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._save("snapshot", df, step)

    def upsert(self, changes: DataFrame, step: int | None = None) -> None:
        """Update or insert rows by key."""
        snapshot, existing_changes = self._parts()
        if len(existing_changes) < self.max_changes:
            self._save("changes", changes, step)
            return
        change_sets = [
            materialize(changes.select(self.schema.names)),
            *existing_changes,
        ]
        snapshot_bytes = estimate_input_bytes(snapshot) if snapshot.inputFiles() else 0
        if (
            sum(map(estimate_input_bytes, change_sets))
            < COMPACTION_THRESHOLD * snapshot_bytes
        ):
            self._save("merged_changes", self._winners(change_sets), step)
        else:
            self.replace(self._overlay(snapshot, change_sets), step)

    def _save(self, kind: str, df: DataFrame, step: int | None) -> None:
        if step is not None and get_version_folder(self.folder, step).has(
            COMMIT_MARKER
        ):
            # A replayed batch must be fully evaluated for the stream to commit its state.
            df.write.format("noop").mode("append").save()
            return
        snapshot, existing_changes = self._parts()
        with write_new_version(self.folder, step) as version:
            written_df = version.write(kind, df.select(self.schema.names))
        change_sets = (
            [written_df, *existing_changes] if kind == "changes" else [written_df]
        )
        self._written = (
            (written_df, []) if kind == "snapshot" else (snapshot, change_sets)
        )

    def _parts(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return the latest snapshot and its subsequent change sets, newest first."""
        if self._written:
            return self._written
        change_sets, is_merged = [], False
        for version in iter_committed_versions(self.folder):
            if version.has("snapshot"):
                return version.read("snapshot", self.schema), change_sets
            if not is_merged:
                is_merged = version.has("merged_changes")
                kind = "merged_changes" if is_merged else "changes"
                change_sets.append(version.read(kind, self.schema))
        return self.folder.spark.createDataFrame([], self.schema).limit(0), change_sets

    def _overlay(self, snapshot: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        if not change_sets:
            return snapshot
        if self.precedence:
            change_sets = [
                *change_sets,
                snapshot.join(union_all(change_sets), list(self.keys), "left_semi"),
            ]
        return upsert(snapshot, self._winners(change_sets), self.keys)

    def _winners(self, change_sets: list[DataFrame]) -> DataFrame:
        candidates = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(change_sets)
        )
        return first_per_key(
            candidates, self.keys, [*map(desc, self.precedence), "_age"]
        )
