"""Pack tokenised documents into training sequences, splitting only those that exceed a sequence.

Pieces are hash-partitioned into groups of bounded size, so all groups have the same length
distribution. One task bin-packs each group using only the lengths, so token ids are shuffled only
once, when they are joined to their sequence assignments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from waymark.llm import bins
from waymark.llm.arrays import to_binary_array, lengths_to_offsets, iter_text_slices
from waymark.llm.byte_pairs import load_encoder
from waymark.llm.memo import TOKEN_DTYPE
from waymark.llm.vocabularies import read_vocabulary
from waymark.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 65_536

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenise_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Only a document's first piece can be shorter than ``capacity``. Each output row has the
    ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its ``length`` and
    its ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing
    only ``eos_id``. Duplicate rows yield duplicate pieces, other columns are ignored, and empty
    input yields empty output. Special token strings in a text are encoded as special tokens unless
    ``special_as_text`` is set.
    """
    tokenizer_definition = read_vocabulary(tokenizer_path, TOKENIZER_FILE)

    def split_into_pieces(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        token_counts = ids.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.arange(len(token_counts)).repeat(piece_counts)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        flat_ids = np.insert(
            ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_id
        ).astype(TOKEN_DTYPE)
        binary_ids = to_binary_array(flat_ids, lengths_to_offsets(length))
        columns = [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            end - length,
            length,
            binary_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or load_encoder(tokenizer_definition, special_as_text)
            for row_slice, texts in iter_text_slices(batch["text"]):
                yield split_into_pieces(batch["doc_id"][row_slice], encode(texts))

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenise_batches, PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Only ``doc_id``, ``piece`` and ``length`` are required, so drop ``ids`` first if you only need
    the packing plan. Every row gets its own position, including duplicates. Pieces of equal length
    are ordered by ``doc_id`` and ``piece``, so the result doesn't depend on the partitioning.
    """
    row = struct("*").alias("row")
    indexed_pieces = materialize(
        pieces.select(row, monotonically_increasing_id().alias("serial"))
    )
    num_groups = max(math.ceil(indexed_pieces.count() / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
        bin_idx, offset = bins.pack_bins(lengths, capacity)
        sequence_id = bin_idx * num_groups + group["group"].to_numpy()
        return pa.table(
            {"serial": group["serial"], "sequence_id": sequence_id, "offset": offset}
        )

    piece_lengths = indexed_pieces.select(
        "serial", "row.doc_id", "row.piece", "row.length"
    )
    group_id = pmod(xxhash64("doc_id", "piece", "length"), num_groups).cast("int")
    assignments = (
        piece_lengths.withColumn("group", group_id)
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "serial long, sequence_id long, offset long")
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    return (
        indexed_pieces.join(assignments, "serial")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that consumers of the sequences can verify each piece."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def plan_sequences(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise, split and pack documents, replacing each piece's ids with their checksum."""
    pieces = with_checksums(tokenise_into_pieces(documents, tokenizer_path, capacity))
    return pack_pieces(pieces.drop("ids"), capacity)
