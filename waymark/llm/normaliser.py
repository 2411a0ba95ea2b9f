"""The text normaliser of a SentencePiece model, compiled to a deterministic transducer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from waymark.llm.arrays import from_utf8_bytes, lengths_to_offsets, utf8_bytes
from waymark.llm.transducers import Lexicon

SPACE_MARK = "▁"


class Normaliser:
    """Applies rewrite rules by leftmost-longest match, then replaces spaces with ``SPACE_MARK``."""

    def __init__(self, spec: NormalizerSpec) -> None:
        rules = (
            _parse_rewrite_rules(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else {}
        )
        self._sources = Lexicon(
            {source: rule_id for rule_id, source in enumerate(rules)}
        )
        self._targets = list(rules.values())
        self._adds_prefix = spec.add_dummy_prefix
        self._squeezes_spaces = spec.remove_extra_whitespaces

    def apply(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        """Normalise texts to the form used by the model's vocabulary."""
        if self._targets:
            texts = self._rewrite(texts)
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        if self._adds_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, " ", SPACE_MARK)

    def invert(self, normalised: str) -> str:
        """Undo the reversible steps: remove the dummy prefix and restore spaces."""
        if self._adds_prefix or self._squeezes_spaces:
            normalised = normalised.removeprefix(SPACE_MARK)
        return normalised.replace(SPACE_MARK, " ")

    def _rewrite(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        data, offsets = utf8_bytes(texts)
        arcs = self._sources.compose(data, offsets)
        leftmost_longest = arcs.take(np.lexsort((-arcs.end, arcs.start)))
        parts = []
        match_starts = []
        length_deltas = []
        cursor = 0
        for start, end, rule_id in zip(
            *(column.tolist() for column in leftmost_longest)
        ):
            if start >= cursor:
                parts += [data[cursor:start], self._targets[rule_id]]
                match_starts.append(start)
                length_deltas.append(len(self._targets[rule_id]) - (end - start))
                cursor = end
        rewritten = np.frombuffer(b"".join([*parts, data[cursor:]]), np.uint8)
        return from_utf8_bytes(
            rewritten,
            offsets
            + lengths_to_offsets(length_deltas)[np.searchsorted(match_starts, offsets)],
        )


def _parse_rewrite_rules(charsmap: bytes) -> dict[bytes, bytes]:
    """Parse the rewrite rules from a model's precompiled character map.

    The format is the size of a double-array trie, its 32-bit units, and the null-terminated
    replacements. A unit stores its byte label in bits 0-7, a final-state flag in bit 8, and its
    offset from bit 10 up, scaled by 256 if bit 9 is set. A unit with bit 31 set holds the offset of
    a replacement.
    """
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).tolist()
    replacements = charsmap[4 + trie_size :]
    children: dict[int, list[int]] = {}
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children.setdefault(index ^ unit & 0xFF, []).append(index)
    rules, stack = {}, [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10) << (8 if unit & 0x200 else 0)
        if unit & 0x100:
            offset = units[base] & 0x7FFFFFFF
            rules[source] = replacements[offset : replacements.index(0, offset)]
        stack += [
            (child, source + bytes([child ^ base])) for child in children.get(base, [])
        ]
    return rules
