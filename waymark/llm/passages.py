"""Remove passages that occur more than once in a corpus.

Corpus-wide n-gram counts identify the repeated word windows. Each document shard then compiles its
own repeated passages into Aho-Corasick automata and scans its documents to locate every occurrence.
Automata are sharded with the documents, which keeps the scan linear in the corpus size. Running
every document through every automaton would not be linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, struct, substring
from pyspark.sql.types import StructType

from waymark.llm.arrays import (
    EncodedWords,
    to_list_array,
    to_string_array,
    from_utf8_bytes,
    lengths_to_offsets,
    utf8_bytes,
)
from waymark.llm.census import SHARD_BYTES, NGrams, NGramCounts, map_with_ngram_counts

WINDOW = 35

# Maximum number of symbols per automaton, which takes about 100 MB.
AUTOMATON_SYMBOLS = 2_000_000

# Bits per symbol of an encoded word. Kept small, as a state's transitions are searched linearly.
SYMBOL_BITS = 5

RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def _encode_fixed_width(words: EncodedWords) -> tuple[str, int]:
    """Encode all words as one string of fixed-width codes and return it with the code width.

    The first symbol of each word uses a separate alphabet, so matches start only at word boundaries.
    """
    width = max(-(-len(words.vocabulary).bit_length() // SYMBOL_BITS), 1)
    symbols = np.empty((len(words.ids), width), np.uint8)
    for pos in range(width):
        symbols[:, pos] = (words.ids >> pos * SYMBOL_BITS) % 2**SYMBOL_BITS + 1
    symbols[:, 0] += 2**SYMBOL_BITS
    return symbols.tobytes().decode("ascii"), width


def _select_phrase_starts(repeated_starts: np.ndarray, window: int) -> np.ndarray:
    """Select every ``window``-th start and the last of each run, covering all repeated words."""
    is_run_start = np.diff(repeated_starts, prepend=-2) > 1
    offset_in_run = repeated_starts - np.maximum.accumulate(
        np.where(is_run_start, repeated_starts, 0)
    )
    return repeated_starts[(offset_in_run % window == 0) | np.roll(is_run_start, -1)]


def _find_occurrences(
    words: EncodedWords, repeated_starts: np.ndarray, window: int
) -> Iterator[int]:
    """Yield the starting word index of every occurrence of a selected repeated phrase."""
    encoded, width = _encode_fixed_width(words)
    phrase_length = window * width
    starts = _select_phrase_starts(repeated_starts, window) * width
    phrases = {encoded[pos : pos + phrase_length] for pos in starts.tolist()}
    doc_offsets = (words.offsets * width).tolist()
    for phrase_batch in batched(phrases, max(AUTOMATON_SYMBOLS // phrase_length, 1)):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrase_batch:
            automaton.add_word(phrase)
        automaton.make_automaton()
        for start, end in zip(doc_offsets, doc_offsets[1:]):
            for match_end, _ in automaton.iter(encoded[start:end]):
                yield (start + match_end + 1 - phrase_length) // width


def _build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return (np.arange(len(lengths)) % 2 == 1).repeat(lengths)


def _merge(
    match_starts: np.ndarray, words: EncodedWords, window: int
) -> tuple[np.ndarray, ...]:
    """Merge each text's overlapping or adjacent windows. Return text indices, starts and ends."""
    match_starts = np.sort(match_starts)
    doc_idx = words.offsets.searchsorted(match_starts, side="right") - 1
    is_span_start = (np.diff(match_starts, prepend=0) > window) | (
        np.diff(doc_idx, prepend=-1) > 0
    )
    return (
        doc_idx[is_span_start],
        match_starts[is_span_start],
        match_starts[np.roll(is_span_start, -1)] + window,
    )


def _remove_word_spans(
    texts: pa.Array, doc_idx: np.ndarray, first: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from the texts."""
    data, offsets = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    starts = word_starts[first]
    ends = np.minimum(word_starts[end], offsets[doc_idx + 1])
    bytes_removed = np.bincount(doc_idx, ends - starts, len(texts))
    return from_utf8_bytes(
        data[~_build_span_mask(starts, ends, len(data))],
        offsets - lengths_to_offsets(bytes_removed),
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each ``text`` every n-gram of ``window`` words that occurs more than once.

    Repeats within the same text count. They are detected on the original input, and all occurrences
    are removed, including the first. Words are compared without normalisation, and the remaining
    text keeps its formatting. Adds ``n_words`` (before removal), ``n_removed``, and the ``removed``
    spans as word offsets.

    A null text stays null and has no words, and a text shorter than the window is unchanged.
    Duplicate rows count as repeats of each other. Empty input yields empty output.
    """

    def extract_ngrams(shard: pa.Table) -> NGrams:
        return NGrams.of(EncodedWords.of(to_string_array(shard["text"])), window)

    def clean_shard(shard: pa.Table, ngram_counts: NGramCounts) -> pa.Table:
        texts = to_string_array(shard["text"])
        words = EncodedWords.of(texts)
        ngrams = NGrams.of(words, window)
        repeated_starts = ngrams.start[ngram_counts.of(ngrams) > 1]
        match_starts = np.fromiter(
            _find_occurrences(words, repeated_starts, window), np.int64
        )
        doc_idx, first, end = _merge(match_starts, words, window)
        spans = [
            (bound - words.offsets[doc_idx]).astype(np.int32) for bound in (first, end)
        ]
        return pa.table(
            {
                "row": shard["row"],
                "text": _remove_word_spans(texts, doc_idx, first, end).cast(
                    pa.string()
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": np.bincount(doc_idx, end - first, len(texts)).astype(
                    np.int64
                ),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                    lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))),
                ),
            }
        )

    # Pass the other columns through in one struct. Its text is emptied and only preserves nulls.
    row = struct("*").withField("text", substring("text", 1, 0))
    rows = documents.select("doc_id", "text", row.alias("row"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(RESULT_SCHEMA)])
    output_row = col("row").withField("text", concat("row.text", "text"))
    for name in ("n_words", "n_removed", "removed"):
        output_row = output_row.withField(name, col(name))
    cleaned = map_with_ngram_counts(
        rows, extract_ngrams, clean_shard, schema, shard_bytes
    )
    return cleaned.select(output_row.alias("row")).select("row.*")
