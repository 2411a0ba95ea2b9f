"""Compose texts with a finite-state transducer and find shortest paths in the resulting lattice.

The texts in a batch are concatenated into one byte array, so each NumPy step processes all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from waymark.llm.arrays import find_run_starts

NO_LABEL = -1

# Maps (previous labels, current labels) to arc weights. An infinite weight disallows the arc.
WeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Arcs(NamedTuple):
    """Arcs of a lattice whose states are byte offsets."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray

    @classmethod
    def concat(cls, parts: list[Arcs]) -> Arcs:
        """Concatenate the given arcs."""
        empty = cls(*[np.zeros(0, np.int32)] * 3)
        return cls(
            *(np.concatenate(column, dtype=np.int32) for column in zip(empty, *parts))
        )

    def take(self, indexer: np.ndarray | slice) -> Arcs:
        """Select arcs by index array, boolean mask or slice."""
        return Arcs(*(column[indexer] for column in self))


class Lexicon:
    """A trie-based transducer that maps byte strings to their labels."""

    def __init__(self, labels: Mapping[bytes, int]) -> None:
        transitions, final_labels = {}, {}
        for string, label in labels.items():
            state = 0
            for byte in string:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_labels[state] = label
        # The transition at index n leads to state n + 1.
        self._transitions = pd.Index(np.fromiter(transitions, np.int64))
        self._labels = np.full(len(transitions) + 1, NO_LABEL, np.int32)
        self._labels[list(final_labels)] = list(final_labels.values())

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Return an arc for every lexicon match that does not cross a text boundary."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        start = np.arange(len(data), dtype=np.int32)
        state = np.zeros(len(data), np.int64)
        arcs_by_length = []
        while len(start):
            end = start + len(arcs_by_length) + 1
            state = self._transitions.get_indexer(state << 8 | data[end - 1]) + 1
            label = self._labels[state]
            arcs_by_length.append(Arcs(start, end, label).take(label != NO_LABEL))
            is_active = (state > 0) & ~is_boundary[end]
            start, state = start[is_active], state[is_active]
        return Arcs.concat(arcs_by_length)


def shortest_path(arcs: Arcs, weight_fn: WeightFn) -> Arcs:
    """Return the arcs of the minimum-weight path through a lattice, in text order.

    This is the shortest distance in the tropical semiring. A position that no arc spans is a cut
    point on every path, so the segments between cut points are solved in parallel, each starting
    with ``NO_LABEL`` as the previous label. Only one path is kept per position, which is exact if
    weights ignore the previous label or only one path to each position has finite weight. Ties are
    broken in favour of the longest final arc.
    """
    size = arcs.end.max(initial=0) + 1
    span_deltas = np.bincount(arcs.start + 1, minlength=size) - np.bincount(
        arcs.end, minlength=size
    )
    is_cut_point = span_deltas.cumsum() == 0
    depth = np.arange(size) - np.maximum.accumulate(
        np.where(is_cut_point, np.arange(size), 0)
    )
    levels = depth[arcs.end - 1].astype(np.min_scalar_type(depth.max()))
    order = np.argsort(levels, kind="stable")

    distance = np.full(size, np.inf)
    backpointers = np.full(size, size, np.int32)
    best_labels = np.full(size, NO_LABEL, np.int32)
    for arc_indices in np.split(order, find_run_starts(levels[order])[1:]):
        start, end, label = arcs.take(arc_indices)
        is_segment_start = is_cut_point[start]
        prev_label = np.where(is_segment_start, NO_LABEL, best_labels[start])
        path_weight = np.where(is_segment_start, 0, distance[start]) + weight_fn(
            prev_label, label
        )
        np.minimum.at(distance, end, path_weight)
        is_best = path_weight == distance[end]
        np.minimum.at(backpointers, end[is_best], start[is_best])
        is_selected = is_best & (backpointers[end] == start)
        best_labels[end[is_selected]] = label[is_selected]

    on_path = is_cut_point.copy()
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        on_path[positions] = True
        positions = backpointers[positions]
        positions = positions[~is_cut_point[positions]]
    ends = np.flatnonzero(on_path)[1:]
    return Arcs(backpointers[ends], ends, best_labels[ends])
