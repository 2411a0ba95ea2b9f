"""FP-growth, pruned to the patterns that can still become a minimal rule.

A transaction with n frequent tokens has 2^n frequent itemsets, so enumerating them is infeasible.
A *rule* is a pattern that meets the hit and confidence thresholds, and it is *minimal* if no proper
subset is a rule. Besides infrequent patterns, three kinds are pruned without losing a minimal rule:

* A rule, since none of its supersets is minimal.
* A pattern whose last added token excludes no misses. Any extension does at least as well without
  that token, so tokens that always co-occur are never combined.
* A pattern that falls below the confidence threshold even on the best subset of its transactions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class ItemsetCount(NamedTuple):
    """An itemset with its support count (``seen``) and its positive count (``hits``)."""

    tokens: tuple[str, ...]
    hits: int
    seen: int


def grow_rules(
    seed_token: str,
    pattern_base: Iterable[ItemsetCount],
    min_hits: int,
    min_confidence: float,
) -> Iterator[ItemsetCount]:
    """Yield rules that extend ``seed_token``, including all minimal ones, with sorted tokens.

    ``pattern_base`` is the conditional pattern base: one path of candidate tokens, possibly empty,
    for each transaction that contains ``seed_token``.
    """

    def meets_confidence(hits: int, support: int) -> bool:
        return support > 0 and hits / support >= min_confidence

    stack = [((seed_token,), pattern_base)]
    while stack:
        pattern, paths = stack.pop()
        paths, hits, support = list(paths), Counter(), Counter()
        for path in paths:
            for token in path.tokens:
                hits[token] += path.hits
                support[token] += path.seen

        misses, candidates = sum(path.seen - path.hits for path in paths), []
        for token, count in support.most_common():
            if hits[token] < min_hits or count - hits[token] == misses:
                continue
            if meets_confidence(hits[token], count):
                yield ItemsetCount(tuple(sorted((*pattern, token))), hits[token], count)
            else:
                candidates.append(token)

        # Best case: only high-confidence paths remain, plus those that no candidate can exclude.
        paths = _project_paths(paths, candidates)
        best_paths = [
            p
            for p in paths
            if len(p.tokens) == len(candidates) or meets_confidence(p.hits, p.seen)
        ]
        if meets_confidence(
            sum(path.hits for path in best_paths), sum(path.seen for path in best_paths)
        ):
            paths_by_token = defaultdict(list)
            for path in paths:
                for token in path.tokens:
                    paths_by_token[token].append(path)
            stack += [
                ((*pattern, token), _iter_prefix_paths(token, paths_by_token[token]))
                for token in candidates
            ]


def _project_paths(paths: list[ItemsetCount], tokens: list[str]) -> list[ItemsetCount]:
    """Project paths onto ``tokens`` in that order, summing duplicates and dropping empty paths."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    hits, support = Counter(), Counter()
    for path in paths:
        if projected := tuple(sorted(ranks.keys() & path.tokens, key=ranks.get)):
            hits[projected] += path.hits
            support[projected] += path.seen
    return [
        ItemsetCount(projected, hits[projected], count)
        for projected, count in support.items()
    ]


def _iter_prefix_paths(token: str, paths: list[ItemsetCount]) -> Iterator[ItemsetCount]:
    for tokens, hits, support in paths:
        yield ItemsetCount(tokens[: tokens.index(token)], hits, support)
