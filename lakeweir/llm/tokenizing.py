"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from lakeweir.llm.arrays import lengths_to_bounds, from_binary, ranges, to_binary
from lakeweir.llm.words import byte_mask

# Cache size limit. The cache keeps the first pieces seen, which include most of the frequent words.
MAX_REMEMBERED_BYTES = 8 << 20

_LETTERS = string.ascii_letters.encode()
# Bytes that can't start a whitespace character in UTF-8: visible ASCII and most multi-byte lead bytes.
_NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class Encoder:
    """Produces the same ids as the tokenizer, without adding special tokens, and caches the encoding of each word.

    A byte-level BPE tokenizer never merges across two kinds of boundary: before a space followed by non-whitespace,
    and between an ASCII letter and a following ASCII non-letter. Texts are split into pieces at these boundaries, and
    each piece's ids are cached. Texts are not split for other tokenizer types, or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-null texts as a ragged array."""
        if self._token_bytes is None:
            return self._encode_each(texts.to_pylist())
        data, bounds = from_binary(texts)
        splits = self._cuts(texts, data, bounds)
        indices = self._remember(to_binary(data, splits))
        lengths = np.diff(self._bounds)[indices]
        return (
            self._ids[ranges(self._bounds[indices], lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(splits, bounds)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token, indexed by id, or ``None`` if the tokenizer is not plain byte-level BPE."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and all(
                token.content.isascii() and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        ):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        is_split = _word_boundary_mask(data)
        is_letter = byte_mask(data, _LETTERS)
        is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for row in pc.indices_nonzero(
                pc.match_substring(texts, token.content)
            ).to_pylist():
                is_split[bounds[row] : bounds[row + 1]] = False
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, and return the cache index of every piece."""
        num_cached = (
            int(
                np.searchsorted(
                    from_binary(self._pieces)[1], MAX_REMEMBERED_BYTES, "right"
                )
            )
            - 1
        )
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._pieces[:num_cached], pieces])
        )
        data, bounds = from_binary(dict_encoded.dictionary[num_cached:])
        # Encoding many pieces as one string is much faster than encoding them individually.
        is_split = ~_word_boundary_mask(data)[bounds]
        is_split[::256] = is_split[-1] = True
        ids, _ = self._encode_each(
            to_binary(data, bounds[is_split]).cast(pa.string()).to_pylist()
        )
        id_bounds = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        self._pieces = dict_encoded.dictionary
        self._ids = np.concatenate([self._ids[: self._bounds[num_cached]], ids])
        self._bounds = np.concatenate(
            [self._bounds[:num_cached], self._bounds[num_cached] + id_bounds]
        )
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), np.int32), lengths_to_bounds(
            [len(row) for row in rows]
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 through ``len(data)`` that marks each space followed by non-whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & byte_mask(data[1:], _NON_WHITESPACE_BYTES)
    return mask
