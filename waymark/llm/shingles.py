"""Build frequency-ordered shingle sets for adaptive prefix filtering.

If two sets must share ``a`` shingles to be similar, their first ``m`` shared shingles lie within
the first ``size - a + m`` of either set. A prefix extended by ``m - 1`` can therefore require ``m``
matches, which costs more to compare but leaves fewer candidates to verify. Each set's ``m`` is
chosen from the frequencies of its shingles (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waymark.llm.arrays import (
    EncodedWords,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
)
from waymark.llm.census import (
    SHARD_BYTES,
    SHORT_KEY,
    NGrams,
    NGramCounts,
    map_with_ngram_counts,
)

MAX_MATCHES = 16

PROFILES_SCHEMA = (
    "doc_id long, size long, matches int, shingles array<long>, frequencies array<int>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )


def choose_match_counts(
    other_doc_counts: np.ndarray,
    starts: np.ndarray,
    base_lengths: np.ndarray,
    max_matches: np.ndarray,
    set_sizes: np.ndarray,
) -> np.ndarray:
    """Choose each set's match count, up to ``max_matches``, with the lowest estimated cost.

    ``other_doc_counts`` holds the number of other documents containing each shingle, flattened
    across all sets. ``starts`` gives each set's offset, and ``base_lengths`` its prefix length for
    one match. Each posting in that prefix is a candidate and costs one prefix comparison. In an
    extended prefix, a candidate needs ``m`` postings to pass the filter, and then costs one full
    set comparison.
    """
    cumulative_postings = lengths_to_offsets(other_doc_counts)
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1), max_matches[:, None])
    prefix_lengths = base_lengths[:, None] + matches - 1
    posting_counts = (
        cumulative_postings[starts[:, None] + prefix_lengths]
        - cumulative_postings[starts, None]
    )
    cost = (
        posting_counts[:, :1] * prefix_lengths
        + posting_counts / matches * set_sizes[:, None]
    )
    return cost.argmin(axis=1) + 1


def profile_documents(
    documents: DataFrame, similarity: SimilarityConfig, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and inputs for the similarity join.

    ``shingles`` holds the hashes of shingles shared with another document, rarest first.
    ``frequencies`` holds the document frequencies for the one-match prefix, and ``matches`` is the
    number of matches required in the extended prefix. A set with too few shared shingles cannot be
    similar to any other, so it gets 0 matches and empty lists and is excluded from the join.
    """

    def extract_shingles(shard: pa.Table) -> NGrams:
        words = EncodedWords.of(pc.ascii_lower(to_string_array(shard["text"])))
        ngrams = NGrams.of(words, similarity.words, keep_short=True)
        return ngrams.take(~pd.Index(ngrams.key + ngrams.owner).duplicated())

    def profile_shard(shard: pa.Table, ngram_counts: NGramCounts) -> pa.Table:
        shingles = extract_shingles(shard)
        frequency = ngram_counts.of(shingles)
        set_sizes = np.bincount(shingles.owner, minlength=len(shard))
        shared_counts = np.bincount(shingles.owner[frequency > 1], minlength=len(shard))
        min_overlap = -(-set_sizes * similarity.percent // 100)
        is_candidate = (set_sizes > 0) & (shared_counts >= min_overlap)

        shared_idx = np.flatnonzero((frequency > 1) & is_candidate[shingles.owner])
        shared_idx = shared_idx[
            np.lexsort(
                (
                    shingles.key[shared_idx],
                    frequency[shared_idx],
                    shingles.owner[shared_idx],
                )
            )
        ]
        doc_idx = shingles.owner[shared_idx]
        frequency = frequency[shared_idx]
        offsets = lengths_to_offsets(shared_counts * is_candidate)
        matches = np.zeros(len(shard), np.int32)
        set_stats = (
            offsets[:-1],
            shared_counts - min_overlap + 1,
            min_overlap,
            set_sizes,
        )
        matches[is_candidate] = choose_match_counts(
            frequency - 1, *(values[is_candidate] for values in set_stats)
        )
        prefix_lengths = (shared_counts - min_overlap + 1) * is_candidate
        in_prefix = (
            np.arange(len(shared_idx)) - offsets[doc_idx] < prefix_lengths[doc_idx]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "size": set_sizes,
                "matches": matches,
                "shingles": to_list_array(shingles.key[shared_idx], offsets),
                "frequencies": to_list_array(
                    frequency[in_prefix].astype(np.int32),
                    lengths_to_offsets(prefix_lengths),
                ),
            }
        )

    texts = documents.select(col("doc_id").cast("long"), "text")
    # Frequencies only order shingles and prune sets, so overcounting cannot drop a similar pair.
    return map_with_ngram_counts(
        texts, extract_shingles, profile_shard, PROFILES_SCHEMA, shard_bytes, SHORT_KEY
    )
