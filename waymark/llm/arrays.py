"""Arrow and NumPy array helpers used in executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2 * 2**20


def to_string_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert texts to a contiguous string array, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield (row slice, texts) pairs of about ``SLICE_BYTES`` each, without splitting any text."""
    texts = to_string_array(texts)
    starts = utf8_bytes(texts)[1][:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def map_text_slices(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to each slice from ``iter_text_slices`` and concatenate the results."""
    return pa.concat_arrays(
        [func(text_slice) for _, text_slice in iter_text_slices(texts)]
    )


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    buffers = pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(
        values
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored as flat ids with per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts)
        # Leading or trailing whitespace produces an empty string.
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.arange(len(self.offsets) - 1, dtype=np.int32).repeat(
            np.diff(self.offsets)
        )
