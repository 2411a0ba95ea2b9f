"""Corpus-wide n-gram counting, with the counts of repeated n-grams sent back to each shard.

Documents are hash-partitioned into shards of a few megabytes. Each shard counts its n-grams locally
and shuffles each distinct one, as a hash, to a bucket. The bucket sums the partial counts and
returns the totals greater than one. A bucket receives an n-gram at most once per shard, however
frequent it is, so there are no hot keys. Hashes are packed into binary blocks to keep per-row
shuffle overhead low.

A hash has two independent 64-bit halves: one selects the bucket and the other identifies the n-gram
within it. The number of buckets grows with the corpus while their size stays constant, so the
collision probability stays near 10^-13. Where occasional overcounting is acceptable, ``SHORT_KEY``
shuffles only 32 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from waymark.llm.arrays import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    find_run_starts,
    utf8_bytes,
)
from waymark.session import task_count

SHARD_BYTES = 6 * 2**20

# Limits how much data a task sorts, and how much is recomputed if the task fails.
SHARDS_PER_TASK = 64

# Odd multipliers for the two halves of the polynomial hash modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

KEY = np.dtype("<i8")
SHORT_KEY = np.dtype("<u4")
COUNT = np.dtype("<i4")
COUNT_BLOCK_SCHEMA = "shard int, bucket int, keys binary, counts binary"


class NGrams(NamedTuple):
    """N-grams as parallel arrays: text index, first word index, and both halves of the hash."""

    owner: np.ndarray
    start: np.ndarray
    key: np.ndarray
    route: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords, n: int, keep_short: bool = False) -> NGrams:
        """Extract each text's word n-grams. With ``keep_short``, a shorter text is one n-gram."""
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - (n - 1), (lengths > 0) & keep_short)
        text_indices = np.arange(len(counts), dtype=np.int32).repeat(counts)
        start = (
            np.arange(len(text_indices))
            + (words.offsets - lengths_to_offsets(counts))[text_indices]
        )
        end = start + np.minimum(lengths, n)[text_indices]
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), "<u8"
        )

        def compute_hashes(half: int) -> np.ndarray:
            base, size = HASH_BASES[half], len(words.ids)
            prefix_sums = np.zeros(size + 1, np.uint64)
            np.cumsum(
                digests[half::2][words.ids] * _powers(base, size), out=prefix_sums[1:]
            )
            inverse_powers = _powers(pow(base, -1, 2**64), size)
            return (
                (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
            ).view(KEY)

        return cls(text_indices, start, compute_hashes(0), compute_hashes(1))

    def take(self, selection: np.ndarray) -> NGrams:
        """Select n-grams by index array or boolean mask."""
        return NGrams(*(column[selection] for column in self))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class ShuffleLayout(NamedTuple):
    """The number of shards (and of buckets), and the dtype of the shuffled keys."""

    count: int
    key_type: np.dtype

    def buckets(self, ngrams: NGrams) -> np.ndarray:
        """Return the bucket that aggregates each n-gram."""
        return (ngrams.route >> 16) % self.count

    def names(self, buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Combine each n-gram's bucket and key into a single integer ID."""
        return (buckets.astype(np.int64) << 32) + keys.astype(self.key_type)


class NGramCounts(NamedTuple):
    """IDs and corpus-wide counts of a shard's n-grams that occur more than once in the corpus."""

    layout: ShuffleLayout
    names: np.ndarray
    counts: np.ndarray

    def of(self, ngrams: NGrams) -> np.ndarray:
        """Look up the corpus-wide count of each n-gram in the shard. Counts agree across shards."""
        ngram_ids = self.layout.names(self.layout.buckets(ngrams), ngrams.key)
        indices = pc.index_in(pa.array(ngram_ids), pa.array(self.names)).fill_null(-1)
        return np.append(self.counts, 1)[indices.to_numpy()]


def _unpack(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(column.cast(pa.large_binary()).combine_chunks())
    return data.view(kind), offsets // kind.itemsize


def _build_count_blocks(
    shard, bucket, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Pack keys and counts into one row per non-empty (shard, bucket) pair."""
    counts = np.minimum(counts, np.iinfo(COUNT).max).astype(COUNT)
    columns = [
        shard,
        bucket,
        to_binary_array(keys, offsets),
        to_binary_array(counts, offsets),
    ]
    return pa.table(columns, ["shard", "bucket", "keys", "counts"]).filter(
        np.diff(offsets) > 0
    )


def _sum_count_blocks(blocks: pa.Table, key_type: np.dtype) -> pa.Table:
    keys, offsets = _unpack(blocks["keys"], key_type)
    codes = pd.factorize(keys)[0]
    totals = np.bincount(codes, _unpack(blocks["counts"], COUNT)[0])[codes]
    is_repeated = totals > 1
    filtered_offsets = lengths_to_offsets(is_repeated)[offsets]
    return _build_count_blocks(
        blocks["shard"],
        blocks["bucket"],
        keys[is_repeated],
        totals[is_repeated],
        filtered_offsets,
    )


def map_with_ngram_counts(
    documents: DataFrame,
    extract_ngrams: Callable[[pa.Table], NGrams],
    process_shard: Callable[[pa.Table, NGramCounts], pa.Table],
    schema: StructType | str,
    shard_bytes: int = SHARD_BYTES,
    key_type: np.dtype = KEY,
) -> DataFrame:
    """Count n-grams across all shards, then call ``process_shard`` with each shard and its totals.

    ``documents`` must have ``doc_id``, ``text`` and any columns that ``process_shard`` needs. Both
    passes share one shuffle of it. Shard assignment is deterministic, so task retries are safe.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_tasks = max(
        task_count(documents.sparkSession),
        math.ceil(total_bytes / shard_bytes / SHARDS_PER_TASK),
    )
    n_shards = n_tasks * math.ceil(total_bytes / shard_bytes / n_tasks)
    layout = ShuffleLayout(n_shards, key_type)

    def repartition_and_group(df: DataFrame, column: str):
        return df.repartitionById(n_tasks, column).groupBy(column)

    def count_shard_ngrams(shard: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(shard)
        buckets = layout.buckets(ngrams).astype(np.min_scalar_type(n_shards))
        codes, unique_ids = pd.factorize(layout.names(buckets, ngrams.key))
        unique_indices = np.empty(len(unique_ids), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        order = np.argsort(buckets[unique_indices], kind="stable")
        sorted_buckets = buckets[unique_indices[order]]
        starts = find_run_starts(sorted_buckets)
        return _build_count_blocks(
            pa.repeat(shard["shard"][0], len(starts)),
            sorted_buckets[starts].astype(np.int32),
            ngrams.key[unique_indices].astype(key_type)[order],
            np.bincount(codes)[order],
            np.append(starts, len(sorted_buckets)),
        )

    def sum_bucket_counts(blocks: pa.Table) -> pa.Table:
        return _sum_count_blocks(blocks, key_type)

    def process_with_totals(shard: pa.Table, totals: pa.Table) -> pa.Table:
        keys, offsets = _unpack(totals["keys"], key_type)
        ngram_ids = layout.names(
            totals["bucket"].to_numpy().repeat(np.diff(offsets)), keys
        )
        return process_shard(
            shard, NGramCounts(layout, ngram_ids, _unpack(totals["counts"], COUNT)[0])
        )

    shard_id = pmod(xxhash64("doc_id", "text"), n_shards).cast("int")
    shards = repartition_and_group(documents.withColumn("shard", shard_id), "shard")
    totals = repartition_and_group(
        shards.applyInArrow(count_shard_ngrams, COUNT_BLOCK_SCHEMA), "bucket"
    ).applyInArrow(sum_bucket_counts, COUNT_BLOCK_SCHEMA)
    return shards.cogroup(repartition_and_group(totals, "shard")).applyInArrow(
        process_with_totals, schema
    )
