"""Encode texts chunk by chunk, caching the token IDs of each distinct chunk within a task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from waymark.llm.arrays import to_list_array, from_utf8_bytes, utf8_bytes

TOKEN_DTYPE = np.dtype("<i4")

# The cache is cleared once it exceeds this size, estimated as payload plus a per-entry overhead.
MEMO_BYTES = 96 * 2**20
ENTRY_BYTES = 150


class ChunkTokenCache:
    """Caching encoder for texts that split into independently encodable chunks, such as words.

    ``find_boundaries`` takes the ``utf8_bytes`` of the texts and returns a mask of the bytes where
    a chunk may start. ``encode_chunks`` returns a list of token IDs for each chunk.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_chunks: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_chunks = encode_chunks
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.append(self._find_cuts(data, offsets), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_utf8_bytes(data, boundaries).dictionary_encode()
        packed, packed_offsets = utf8_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            packed.view(TOKEN_DTYPE),
            packed_offsets[boundaries.searchsorted(offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.LargeBinaryArray:
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            token_ids = self._encode_chunks(pa.array(misses, pa.large_string()))
            packed = token_ids.values.to_numpy().astype(TOKEN_DTYPE).tobytes()
            spans = pairwise(
                (token_ids.offsets.to_numpy() * TOKEN_DTYPE.itemsize).tolist()
            )
            cache.update(zip(misses, (packed[start:end] for start, end in spans)))
            self._size += len(misses) * ENTRY_BYTES + 2 * len(packed)
        return pa.array([cache[chunk] for chunk in chunks], pa.large_binary())
