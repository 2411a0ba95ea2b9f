"""SentencePiece encoding and decoding with weighted finite-state transducers.

A model file is compiled into a cascade: the normaliser, a lexicon of the pieces, and byte fallback
arcs for out-of-vocabulary characters. Composing a text with it gives the lattice of all its
segmentations, and the encoding is the shortest path in the tropical semiring.

In a unigram model, an arc's weight is its piece's negative log probability. A BPE model has only
merge ranks, and minimising their sum does not reproduce BPE. However, a segmentation matches BPE
if and only if re-encoding each adjacent pair leaves it unchanged (cf. Berglund, Martens and van der
Merwe, 2024). The state therefore includes the previous piece, arcs that violate this rule get
infinite weight, and the shortest path reproduces the model's ids for both model types.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from waymark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    utf8_bytes,
)
from waymark.llm.memo import ChunkTokenCache
from waymark.llm.normaliser import SPACE_MARK, Normaliser
from waymark.llm.transducers import Arcs, Lexicon, WeightFn, shortest_path
from waymark.llm.vocabularies import read_vocabulary

MODEL_FILE = "piece_bpe_32k.model"

# The cache of piece-pair weights is cleared once it exceeds this size.
MAX_PAIRS = 500_000

ROWS_PER_DECODE = 500


class _MergeWeights:
    """BPE arc weights: 1 if a piece can follow the previous piece, otherwise infinity.

    States are expanded lazily because few pairs ever occur. ``piece_strings`` holds '' for ids that
    are not involved in merges, and ends with an extra '' for ``NO_LABEL``.
    """

    def __init__(self, piece_strings: list[str], scores: dict[str, float]) -> None:
        self._spellings = piece_strings
        self._scores = scores
        self._known: dict[int, float] = {}

    def __call__(self, prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        if len(self._known) > MAX_PAIRS:
            self._known = {}
        pair_idx, pairs = pd.factorize(prev_label.astype(np.int64) << 32 | label)
        return np.array(
            [self._known.get(pair) or self._weigh(pair) for pair in pairs.tolist()]
        )[pair_idx]

    def _weigh(self, pair: int) -> float:
        left, right = (self._spellings[label] for label in divmod(pair, 2**32))
        is_valid_pair = self._merge(left + right) == [
            piece for piece in (left, right) if piece
        ]
        self._known[pair] = 1.0 if is_valid_pair else math.inf
        return self._known[pair]

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


class PieceTransducer:
    """A compiled model, serialised with tasks so they need neither the file nor SentencePiece."""

    def __init__(
        self,
        normaliser: Normaliser,
        pieces: dict[str, int],
        fallback_ids: list[int],
        weight_fn: WeightFn,
        surfaces: list[bytes],
        unknown_id: int,
    ) -> None:
        self._normaliser = normaliser
        self._weigh = weight_fn
        self._unknown_id = unknown_id
        self._lexicon = Lexicon({piece.encode(): id_ for piece, id_ in pieces.items()})
        self._fallback = np.array(fallback_ids, np.int32)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )

    def encoder(self) -> Callable[[pa.LargeStringArray], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching the results per word."""
        cache = ChunkTokenCache(self._word_starts, self._segment)
        return lambda texts: self._fuse_unknowns(
            cache.encode(self._normaliser.apply(texts))
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text using the inverse transducer, which is deterministic."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, token_offsets = utf8_bytes(self._surfaces.take(ids))
        doc_offsets = token_offsets[
            lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            data[a:b].tobytes().decode(errors="replace")
            for a, b in pairwise(doc_offsets)
        )
        return pa.array(map(self._normaliser.invert, texts), pa.string())

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag the start of each run of space marks, or nothing if any piece spans words."""
        is_mark = np.zeros(len(data), bool)
        if not self._spans_words:
            first, second, third = SPACE_MARK.encode()
            is_mark[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_mark[3:] &= ~is_mark[:-3]
        return is_mark

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(chunks)
        arcs = self._lexicon.compose(data, offsets)
        char_idx = (data & 0xC0 != 0x80).cumsum(dtype=np.int32)
        has_piece = np.zeros(len(data) + 1, bool)
        first_char = char_idx[arcs.start]
        has_piece[first_char[first_char == char_idx[arcs.end - 1]]] = True
        fallback_idx = np.flatnonzero(~has_piece[char_idx])
        lattice = Arcs.concat(
            [
                arcs,
                Arcs(
                    fallback_idx, fallback_idx + 1, self._fallback[data[fallback_idx]]
                ),
            ]
        )
        path = shortest_path(lattice, self._weigh)
        return to_list_array(path.label, path.end.searchsorted(offsets, side="right"))

    def _fuse_unknowns(self, sequences: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids, which occur without byte fallback, into one."""
        ids = sequences.values.to_numpy()
        offsets = sequences.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
        )


def compile_model(path: str | None = None) -> PieceTransducer:
    """Compile a unigram or BPE model file that has no user-defined or unused pieces."""
    model = ModelProto.FromString(read_vocabulary(path, MODEL_FILE))
    spec = model.trainer_spec
    piece_types = ModelProto.SentencePiece
    entries = model.pieces
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in entries
        )
    ):
        raise ValueError(
            "Only unigram and BPE models of ordinary, space-prefixed pieces compile."
        )

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            entry.piece: id_
            for id_, entry in enumerate(entries)
            if entry.type == piece_type
        }

    pieces = get_piece_ids(piece_types.NORMAL)
    byte_ids = get_piece_ids(piece_types.BYTE)
    [unknown_id] = get_piece_ids(piece_types.UNKNOWN).values()
    fallback_ids = [byte_ids.get(f"<0x{byte:02X}>", unknown_id) for byte in range(256)]
    piece_strings = [
        entry.piece if entry.type == piece_types.NORMAL else "" for entry in entries
    ]
    surfaces = [piece.encode() for piece in piece_strings]
    for byte, id_ in enumerate(fallback_ids):
        surfaces[id_] = bytes([byte])
    surfaces[unknown_id] = spec.unk_surface.encode()

    scores = {piece: entries[id_].score for piece, id_ in pieces.items()}
    build_weight_fn = (
        _MergeWeights
        if spec.model_type == TrainerSpec.BPE
        else _build_unigram_weight_fn
    )
    normaliser = Normaliser(model.normalizer_spec)
    return PieceTransducer(
        normaliser,
        pieces,
        fallback_ids,
        build_weight_fn([*piece_strings, ""], scores),
        surfaces,
        unknown_id,
    )


def _build_unigram_weight_fn(
    piece_strings: list[str], scores: dict[str, float]
) -> WeightFn:
    """Weight arcs by negative log probability. Fallback costs 10 more than the rarest piece."""
    fallback_score = min(scores.values()) - 10
    weights = -np.array([scores.get(piece, fallback_score) for piece in piece_strings])
    return lambda prev_label, label: weights[label]


def encode_documents(
    documents: DataFrame, model: PieceTransducer, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, without truncation or BOS/EOS tokens.

    ``with_decoded`` also adds the output of ``decode_documents`` in the same pass. A null or empty
    text has no ids. Rows are processed independently without a shuffle, so duplicates are preserved
    and empty input yields empty output.
    """
    added_fields = StructType.fromDDL("ids array<int>, decoded string")[
        : 1 + with_decoded
    ]
    rows = documents.drop(*added_fields.names)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = model.encoder()
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                encoded = batch[row_slice].append_column("ids", encode(texts))
                if with_decoded:
                    encoded = encoded.append_column(
                        "decoded", model.decode(encoded["ids"])
                    )
                yield encoded

    return rows.mapInArrow(encode_batches, StructType([*rows.schema, *added_fields]))


def decode_documents(encoded: DataFrame, model: PieceTransducer) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    The result is the original text up to normalisation; a literal U+2581 decodes to a space. Null
    lists and control ids produce no text, null and out-of-range ids are treated as the unknown id,
    and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        starts = range(0, max(len(sequences), 1), ROWS_PER_DECODE)
        return pa.concat_arrays(
            [model.decode(sequences.slice(start, ROWS_PER_DECODE)) for start in starts]
        )

    return encoded.withColumn("decoded", decode("ids"))
