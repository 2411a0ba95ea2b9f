"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from tests import least_squares, tables
from tests.compare import assert_matches_sql
from waymark.plans import (
    streams_sql,
)
from waymark.sources.tables import read_table, stream_table
from waymark.streaming.inbox import watch_inbox
from waymark.streaming.visits import stream_entity_stats


def test_stream_with_one_file_per_trigger_matches_batch(
    spark, worked_dir, workspace, tmp_path
):
    visits = tables.WORKED_EXAMPLE["visits"]
    modes_df = read_table(spark, worked_dir, "visit_modes")
    Path(tmp_path, "visits.parquet").mkdir()
    streaming_df = stream_table(spark, tmp_path, "visits", files_per_batch=1)
    stream = stream_entity_stats(
        streaming_df, modes_df, workspace, interval="0 seconds"
    )
    try:
        assert stream.read().isEmpty()
        for part in range(3):
            tables.write_table(tmp_path / "incoming", "visits", visits[part::3])
            (tmp_path / "incoming").rename(tmp_path / f"visits.parquet/{part}.parquet")
        stream.query.processAllAvailable()
        assert_matches_sql(stream.read(), streams_sql.ENTITY_STATS, worked_dir)
    finally:
        stream.query.stop()
