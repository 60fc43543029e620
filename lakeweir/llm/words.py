"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeweir.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    from_binary,
    mix64,
    element_row_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_VECTORIZED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words never contain spaces, so these sentinels are distinct from any real word.
_BOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"start of text"))
_EOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"end of text"))


class Words(NamedTuple):
    """A ragged array with a row per text and a hash per word."""

    hashes: np.ndarray
    bounds: np.ndarray


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that occur in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split each text on runs of ``separators`` and hash the resulting words."""
    data, bounds = from_binary(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = ~byte_mask(data, separators)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Words(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, bounds)
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word window starting at each word. Callers must drop windows that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    windows = hashes.copy()
    for offset in range(1, size):
        windows *= GOLDEN_RATIO_64
        windows += padded[offset : offset + len(hashes)]
    return mix64(windows)


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including the word itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def tokenize_for_lm(texts: pa.Array) -> Words:
    """Return what a language model sees of each text: a start mark, the words with A-Z lowered, and an end mark."""
    words = split_words(pc.ascii_lower(texts))
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], _EOS_HASH)
    tokens[bounds[:-1]] = _BOS_HASH
    tokens[np.arange(len(words.hashes)) + 2 * element_row_indices(words.bounds) + 1] = (
        words.hashes
    )
    return Words(tokens, bounds)


def ngram_keys(tokens: Words, order: int) -> list[np.ndarray]:
    """Hash the n-grams of length 1 to ``order`` ending at each token, left-padding each text with BOS tokens.

    The context of an n-gram is therefore the (n-1)-gram ending at the previous token.
    """
    keys = [tokens.hashes]
    text_starts = tokens.bounds[:-1]
    for _ in range(1, order):
        contexts = np.roll(keys[-1], 1)
        contexts[text_starts] = keys[-1][text_starts]
        keys.append(combine_hashes(contexts, tokens.hashes))
    return keys


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in vectorized 8-byte chunks, falling back to a per-span loop for the few long ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
