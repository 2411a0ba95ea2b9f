"""Encode text with a ``tokenizers`` definition, caching token ids per word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from waymark.llm.arrays import (
    to_list_array,
    from_utf8_bytes,
    lengths_to_offsets,
    utf8_bytes,
)
from waymark.llm.memo import TOKEN_DTYPE, ChunkTokenCache

# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Number of uncached words concatenated per tokenizer call. This halves the cost of per-word calls.
WORDS_PER_CALL = 256


def load_encoder(
    definition: bytes, special_as_text: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an encoder that produces the tokenizer's exact ids without adding special tokens."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = special_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> pa.ListArray:
        # Single-text batches keep the tokenizer on the task's own core.
        encode = tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.fromiter(chain(*ids), TOKEN_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    if not _is_plain_byte_level_bpe(tokenizer):
        return encode_uncached

    added_tokens = {
        id_: t.content.encode()
        for id_, t in tokenizer.get_added_tokens_decoder().items()
    }
    tokens_by_id = {
        id_: token for token, id_ in tokenizer.get_vocab().items()
    } | added_tokens
    token_lengths = np.zeros(max(tokens_by_id) + 1, np.int64)
    token_lengths[list(tokens_by_id)] = list(map(len, tokens_by_id.values()))
    can_start_word = np.ones(256, bool)
    can_start_word[
        [*WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
    ] = False

    def find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark the last space or newline before a word, where the pre-tokenizer always splits."""
        is_word_start = np.append(can_start_word[data], False)
        is_word_start[offsets] = False
        return ((data == ord(" ")) | (data == ord("\n"))) & is_word_start[1:]

    def encode_words(words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        is_batch_start = ~find_split_points(data, offsets)[offsets[:-1]]
        is_batch_start[::WORDS_PER_CALL] = True
        ids = encode_uncached(
            from_utf8_bytes(data, offsets[np.append(is_batch_start, True)])
        ).values
        return to_list_array(
            ids, lengths_to_offsets(token_lengths[ids.to_numpy()]).searchsorted(offsets)
        )

    return ChunkTokenCache(find_split_points, encode_words).encode


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where tokens map exactly to bytes and never span words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    )
