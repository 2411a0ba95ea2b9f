"""Score probes (queries) against the members (candidates) of their block in bounded-size tiles.

Each tile's scores are held in a small matrix within a single task, which emits only the top
members for each probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waymark.functions.numbers import RANK_SCALE
from waymark.operators.joins import join_lookups
from waymark.operators.sizing import (
    fits_broadcast,
    materialize_if_large,
    estimate_partition_count,
)
from waymark.session import task_count
from waymark.sources.scratch import materialize

TILE_PROBES = 4096
TILE_MEMBERS = 1024

TILE_KEY = ["block", "tile_row", "tile_column"]
HITS_SCHEMA = "id long, member_id long, score double"


class Tile(NamedTuple):
    """Row ranges of a tile's probes and members in an Arrow table. Members are sorted by id."""

    probes: slice
    members: slice


class Hits(NamedTuple):
    """Scored probe-member pairs."""

    id: np.ndarray
    member_id: np.ndarray
    score: np.ndarray

    @classmethod
    def concat(cls, parts: Iterable[Hits]) -> Hits:
        """Concatenate hits. ``parts`` must not be empty."""
        return cls(*map(np.concatenate, zip(*parts)))

    def to_batch(self) -> pa.RecordBatch:
        """Convert the hits to an Arrow record batch for Spark."""
        return pa.record_batch(self._asdict())


Scorer = Callable[[pa.Table, list[Tile]], Iterable[Hits]]


def score_tiles(probes: DataFrame, members: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply ``scorer`` once to each probe-member pair in a block, returning ``HITS_SCHEMA`` rows.

    Both inputs need ``block`` and ``id`` columns. A block with too many probes or members is split
    into a grid of tiles by id hash, and the tiles are distributed across tasks.
    """

    def score_table(table: pa.Table, tiles: list[Tile]) -> list[pa.RecordBatch]:
        return [Hits.concat(scorer(table, tiles)).to_batch()]

    return map_tiles(
        probes, members, score_table, HITS_SCHEMA, TILE_PROBES, TILE_MEMBERS
    )


def map_tiles(
    probes: DataFrame,
    members: DataFrame,
    func: Callable[[pa.Table, list[Tile]], Iterable[pa.RecordBatch]],
    schema: str,
    probes_per_tile: int,
    members_per_tile: int,
) -> DataFrame:
    """Apply ``func`` to tiles as in ``score_tiles``, with a custom tile size and output schema."""
    is_probe = col("is_probe")
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
    grids = combined.groupBy("block").agg(
        ceil(count_if(is_probe) / probes_per_tile).alias("grid_rows"),
        ceil(count_if(~is_probe) / members_per_tile).alias("grid_columns"),
    )
    grids = materialize_if_large(grids.filter(least("grid_rows", "grid_columns") > 0))
    if fits_broadcast(grids):
        combined = join_lookups(combined, "inner", block=grids)
    else:
        # Few blocks span multiple tiles, so joining only those avoids shuffling the input.
        multi_tile_grids = materialize(
            grids.filter(greatest("grid_rows", "grid_columns") > 1)
        )
        combined = join_lookups(combined, block=multi_tile_grids).fillna(
            1, ["grid_rows", "grid_columns"]
        )

    def explode_tile_indices(count_col: str, is_hashed: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("id"), col(count_col)))
        return explode(
            when(is_hashed, hash_bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            if tiles := _split_probe_member_tiles(table):
                yield from func(table, tiles)

    num_partitions = max(
        task_count(combined.sparkSession), estimate_partition_count(combined, growth=2)
    )
    return (
        combined.withColumn("tile_row", explode_tile_indices("grid_rows", is_probe))
        .withColumn("tile_column", explode_tile_indices("grid_columns", ~is_probe))
        .drop("grid_rows", "grid_columns")
        # Tiles are small but compute-intensive, so their partitions must not be coalesced.
        .repartition(num_partitions, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, is_probe, "id")
        .mapInArrow(process_partition, schema)
    )


def score_blocks(df: DataFrame, scorer: Scorer, growth: float = 1) -> DataFrame:
    """Score each small block as a single tile whose rows are both probes and members.

    Returns ``HITS_SCHEMA`` rows, only for probes with a non-null ``floor``. ``growth`` is the size
    of ``df`` relative to its input.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            starts = _find_tile_offsets(table)
            has_query = np.logical_or.reduceat(
                table["floor"].is_valid().to_numpy(), starts
            )
            tile_bounds = np.column_stack(
                [starts, np.append(starts[1:], table.num_rows)]
            )[has_query]
            if tiles := [
                Tile(slice(*bounds), slice(*bounds)) for bounds in tile_bounds.tolist()
            ]:
                yield Hits.concat(scorer(table, tiles)).to_batch()

    num_partitions = max(
        task_count(df.sparkSession), estimate_partition_count(df, growth)
    )
    sorted_df = df.repartition(num_partitions, "block").sortWithinPartitions(
        "block", "id"
    )
    return sorted_df.mapInArrow(score_partition, HITS_SCHEMA)


def _find_tile_offsets(table: pa.Table) -> np.ndarray:
    keys = np.column_stack(
        [table[key].to_numpy() for key in TILE_KEY if key in table.column_names]
    )
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Align sorted batches to tile boundaries. Most tiles are too small to justify a call each."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        last_tile_start = _find_tile_offsets(table)[-1]
        pending = [table.slice(last_tile_start)]
        if last_tile_start > 0:
            yield table.slice(0, last_tile_start)
    yield from pending


def _split_probe_member_tiles(table: pa.Table) -> list[Tile]:
    starts = _find_tile_offsets(table)
    ends = np.append(starts[1:], table.num_rows)
    probe_starts = ends - np.add.reduceat(
        table["is_probe"].to_numpy().astype(int), starts
    )
    tile_bounds = np.column_stack([starts, probe_starts, ends]).tolist()
    return [
        Tile(probes=slice(probe_start, end), members=slice(start, probe_start))
        for start, probe_start, end in tile_bounds
        if start < probe_start < end
    ]


def top_k_per_row(
    scores: np.ndarray, k: np.ndarray | int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores above its threshold.

    Ties are broken by the lowest column index.
    """
    mask = scores > thresholds[:, None]
    k = np.broadcast_to(k, len(scores))
    rows_over_k = np.flatnonzero(np.count_nonzero(mask, axis=1) > k)
    if len(rows_over_k):
        rank_keys = np.rint(scores[rows_over_k] * RANK_SCALE)
        k = k[rows_over_k, None]
        cutoff = np.take_along_axis(np.sort(rank_keys, axis=1), -k, axis=1)
        above_cutoff = rank_keys > cutoff
        tied = rank_keys == cutoff
        remaining_slots = k - np.count_nonzero(above_cutoff, axis=1, keepdims=True)
        mask[rows_over_k] &= above_cutoff | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
    return np.divmod(np.flatnonzero(mask), scores.shape[1])
