"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Text is split into tokens, and each k-gram of tokens gets a Karp-Rabin hash. The minimum of every
``window`` consecutive hashes is kept with its position, with ties going to the rightmost. Two texts
that share ``window + k - 1`` consecutive tokens are therefore guaranteed to share a hash from that
sequence, while matches shorter than ``k`` tokens are not detected.

Only built-in, row-level expressions are used, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from waymark.llm.expressions import WORD_PATTERN, find_all, let, sliding_reduce

# Thai, Lao, kana and ideographs are written without spaces.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u9FFF]"

# The largest prime below 2^32, and a base small enough that products don't overflow a long.
MODULUS = 4_294_967_291
BASE = 1_000_000_007

POSITION_BITS = 31
LAST_POSITION = 2**POSITION_BITS - 1


def words(text: Column | str) -> Column:
    """Split text into words. In scripts written without spaces, each character is a word."""
    return find_all(regexp_replace(text, UNSPACED_SCRIPT_PATTERN, " $0 "), WORD_PATTERN)


def split_characters(text: Column | str) -> Column:
    """Split text into characters, dropping whitespace."""
    return find_all(text, r"\S")


@dataclass(frozen=True)
class Winnowing:
    """Winnowing with ``k`` tokens per hash, ``window`` hashes per window and tokenizer ``units``."""

    k: int = 5
    window: int = 8
    units: Callable[[Column | str], Column] = words

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be at least 1.")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.window + self.k - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return each selected ``hash`` with the ``position`` of its first token, in text order.

        Positions are zero-based, and whitespace between tokens is ignored. A text with fewer than
        ``k`` tokens is hashed whole, and one with fewer than ``window`` hashes keeps the minimum.
        Null, empty or blank text has an empty fingerprint.
        """
        token_hashes = transform(
            self.units(text), lambda token: pmod(xxhash64(token), MODULUS)
        )
        packed_hashes = let(let(token_hashes, self._marks), self._least_per_window)
        return transform(
            packed_hashes,
            lambda packed: struct(
                shiftright(packed, POSITION_BITS).alias("hash"),
                (LAST_POSITION - packed.bitwiseAND(LAST_POSITION))
                .cast("int")
                .alias("position"),
            ),
        )

    def _marks(self, token_hashes: Column) -> Column:
        """Pack each k-gram into a long that sorts by hash, then by descending position.

        All rolling hashes are computed together: each of the ``k - 1`` steps adds one more token.
        """
        count = greatest(size(token_hashes) - (self.k - 1), lit(1))
        hashes = F.slice(token_hashes, 1, count)
        for step in range(1, self.k):
            hashes = zip_with(
                hashes,
                F.slice(token_hashes, step + 1, count),
                lambda acc, token_hash: (acc * BASE + coalesce(token_hash, lit(0)))
                % MODULUS,
            )
        return transform(
            hashes,
            lambda value, index: shiftleft(value, POSITION_BITS)
            + (LAST_POSITION - index),
        )

    def _least_per_window(self, packed_hashes: Column) -> Column:
        window_mins = sliding_reduce(
            packed_hashes, self.window, lambda left, right, _: least(left, right)
        )
        global_min = F.slice(sort_array(packed_hashes), 1, 1)
        return when(size(packed_hashes) < self.window, global_min).otherwise(
            array_distinct(window_mins)
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def _first_position(sorted_entries: Column, target_hash: Column) -> Column:
    """Binary-search a sorted fingerprint for the first position of a hash; null if absent."""

    def advance(index: Column, step: Column) -> Column:
        is_less = get(sorted_entries, index + step - 1)["hash"] < target_hash
        return when(is_less, index + step).otherwise(index)

    def get_position(index: Column) -> Column:
        entry = get(sorted_entries, index)
        return when(entry["hash"] == target_hash, entry["position"])

    steps = lit([2**bit for bit in reversed(range(POSITION_BITS))])
    return aggregate(steps, lit(0), advance, get_position)


def find_fingerprint_matches(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash also appears in ``right``.

    Each entry gains an ``other_position`` field, the first position of that hash in ``right``.
    """

    def find_matches(sorted_right: Column) -> Column:
        def with_other_position(entry: Column) -> Column:
            return entry.withField(
                "other_position", _first_position(sorted_right, entry["hash"])
            )

        return F.filter(
            transform(left, with_other_position),
            lambda entry: entry["other_position"].isNotNull(),
        )

    return let(sort_array(right), find_matches)


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` entries."""
    entries = transform(
        fingerprint, lambda entry: concat_ws(":", entry.hash, entry.position)
    )
    return array_join(entries, ",")


def fingerprint_documents(
    documents: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    winnowing: Winnowing = Winnowing(),
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Equal texts get equal fingerprints.

    ``compare_with`` maps names to other text columns, such as an earlier revision. Each adds
    ``<name>_fingerprint`` and ``near_<name>``, its Jaccard similarity to ``fingerprint``. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    """
    comparisons = compare_with or {}
    text_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": text for name, text in comparisons.items()
    }
    fingerprint = col("fingerprint")
    return documents.withColumns(
        {name: winnowing.fingerprint(text) for name, text in text_columns.items()}
    ).withColumns(
        {
            f"near_{name}": jaccard_similarity(fingerprint, col(f"{name}_fingerprint"))
            for name in comparisons
        }
    )
