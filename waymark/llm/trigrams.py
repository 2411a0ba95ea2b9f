"""Prefilter texts for regular expression search with a trigram index (Cox, 2012).

A pattern implies a Boolean query over trigrams: any match of ``passw(or)?d`` contains ``pas``,
``ass`` and ``ssw``, and either ``swd`` or all of ``swo``, ``wor`` and ``ord``. An inverted index
evaluates that query with intersections and unions of posting lists. Trigrams are three UTF-8 bytes
with A-Z lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymark.llm.arrays import find_run_starts, utf8_bytes

# A subpattern that matches more strings than this is no longer tracked as an exact set.
MAX_EXACT_STRINGS = 12


class Query(NamedTuple):
    """A Boolean AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[Query | bytes]

    def trigrams(self) -> Iterator[bytes]:
        """Yield every trigram in the query and its subqueries."""
        for term in self.terms:
            yield from term.trigrams() if isinstance(term, Query) else [term]


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: the exact set of strings it matches, or a fallback query.
MatchInfo = frozenset[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of ``pattern`` under ``re.ASCII``.

    Returns ``MATCH_ALL`` if the pattern has no required trigram.
    """
    return _as_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def _all_of(terms: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _as_query(info: MatchInfo) -> Query:
    if isinstance(info, Query):
        return info
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in info
    )


def _analyse_alternation(parts: list[MatchInfo]) -> MatchInfo:
    if not any(isinstance(part, Query) for part in parts):
        if len(exact_set := frozenset().union(*parts)) <= MAX_EXACT_STRINGS:
            return exact_set
    return _any_of(map(_as_query, parts))


def _analyse_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    """Take the cross product of adjacent exact sets up to the size limit, then AND the results."""
    conjuncts, exact_set = [], frozenset([b""])
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_set = [*conjuncts, exact_set, part], frozenset([b""])
        elif len(exact_set) * len(part) > MAX_EXACT_STRINGS:
            conjuncts, exact_set = [*conjuncts, exact_set], part
        else:
            exact_set = frozenset(left + right for left in exact_set for right in part)
    return _all_of(map(_as_query, [*conjuncts, exact_set])) if conjuncts else exact_set


def _analyse_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyse_concatenation(
        _analyse_node(opcode.name, argument) for opcode, argument in nodes
    )


def _analyse_node(opcode: str, argument) -> MatchInfo:
    match opcode, argument:
        case "LITERAL", code:
            return frozenset([chr(code).encode(errors="surrogatepass").lower()])
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [_analyse_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyse_alternation(
                [_analyse_sequence([member]) for member in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            body_info = _analyse_sequence(body)
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([frozenset([b""]), body_info])
            # Repetitions beyond the third add no new trigrams.
            repeats = [body_info] * min(min_count, 3)
            return _analyse_concatenation(
                repeats if len(repeats) == max_count else [*repeats, MATCH_ALL]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return frozenset([b""])
    return MATCH_ALL


class TrigramIndex:
    """An inverted index from each query trigram to the sorted indices of texts containing it."""

    def __init__(
        self, texts: pa.LargeStringArray, query_trigrams: Iterable[bytes]
    ) -> None:
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        data = data.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(2**24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in query_trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = offsets.searchsorted(positions, side="right") - 1
        in_bounds = positions + 3 <= offsets[text_ids + 1]
        entries = np.unique(
            codes[positions[in_bounds]].astype(np.int64) << 32 | text_ids[in_bounds]
        )
        trigrams, text_ids = np.divmod(entries, 2**32)
        starts = find_run_starts(trigrams)
        self._postings = dict(
            zip(trigrams[starts].tolist(), np.split(text_ids, starts[1:]))
        )
        self._all = np.arange(len(texts))

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy a query over the indexed trigrams."""
        if isinstance(query, bytes):
            return self._postings.get(int.from_bytes(query), self._all[:0])
        postings = sorted(map(self.candidates, query.terms), key=len) or [self._all]
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
