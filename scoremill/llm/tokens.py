"""Batch tokenization with a word-level cache."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from scoremill.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    ranges,
)
from scoremill.llm.tasks import SLICE_BYTES, split_ranges_by_size

# Per-worker size limit for cached words and their token ids.
WORD_CACHE_BYTES = 2**25

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A, 0xA0])
_IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_WORDS_PER_CALL = 128


def tokenize(
    texts: pa.Array, tokenizer_json: str, cache_bytes: int = WORD_CACHE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets, without adding special tokens.

    With a plain byte-level tokenizer, no token spans a word and the whitespace, period or comma
    after it, so each distinct word is encoded only once. Each process caches the first
    ``cache_bytes`` of words it sees for later calls. Caching does not affect the output.
    """
    return _get_encoder(tokenizer_json, cache_bytes).encode(texts)


class _WordCache(NamedTuple):
    """Distinct words with their flattened token ids and per-word offsets."""

    words: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def extended(
        self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> _WordCache:
        return _WordCache(
            pa.concat_arrays([self.words, words]),
            np.append(self.ids, ids),
            np.append(self.offsets, len(self.ids) + offsets[1:]),
        )

    def within(self, max_bytes: int) -> _WordCache:
        """Return a copy truncated to ``max_bytes``, counting each word, its ids and two offsets."""
        byte_offsets = flatten_to_bytes(self.words)[1]
        used_bytes = (
            byte_offsets
            + self.ids.itemsize * self.offsets
            + 16 * np.arange(len(byte_offsets))
        )
        count = np.searchsorted(used_bytes, max_bytes, "right") - 1
        ids = self.ids[: self.offsets[count]]
        offsets = self.offsets[: count + 1]
        return _EMPTY_WORD_CACHE.extended(self.words[:count], ids, offsets)


_EMPTY_WORD_CACHE = _WordCache(
    pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(1, np.int64)
)


class _CachingEncoder:
    """Tokenizer wrapper that memoizes the token ids of previously seen words."""

    def __init__(self, tokenizer_json: str, cache_bytes: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, int)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = _EMPTY_WORD_CACHE
        self._memo_bytes = cache_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = flatten_to_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        cache, cache_indices = self._look_up(words.dictionary)
        starts = cache.offsets[cache_indices]
        lengths = np.diff(cache.offsets)[cache_indices]
        word_indices = words.indices.to_numpy()
        token_counts = lengths[word_indices]
        chunks = [
            cache.ids[ranges(starts[word_indices[start:end]], token_counts[start:end])]
            for start, end in split_ranges_by_size(token_counts, SLICE_BYTES)
        ]
        ids = np.concatenate([_EMPTY_WORD_CACHE.ids, *chunks])
        return ids, sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> tuple[_WordCache, np.ndarray]:
        """Return a cache containing all the distinct ``words``, and each word's index in it."""
        cache = self._memo
        indices = pc.index_in(words, cache.words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cache.words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        cache = cache.extended(uncached_words, *self._encode_words(uncached_words))
        self._memo = cache.within(self._memo_bytes)
        return cache, indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_whole``, but concatenate words that the tokenizer will split again."""
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        joins_previous = np.isin(data[starts], list(b" \n")) & _follows_word(
            data, starts
        )
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            binary_array(data, np.append(starts[~joins_previous], len(data)))
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, token_counts = [_EMPTY_WORD_CACHE.ids], []
        for start, end in split_ranges_by_size(
            np.diff(flatten_to_bytes(texts)[1]), SLICE_BYTES
        ):
            strings = texts[start:end].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            token_counts.extend(map(len, ids))
        return np.concatenate(chunks), sizes_to_offsets(token_counts)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary from ``_find_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_characters = {
        character for token in added_tokens for character in token.content
    }
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            "!" <= character <= "~" and character not in ".,"
            for character in added_characters
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, whitespace after a word, and periods or commas after a letter."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _follows_word(data, spaces)
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    prev_bytes = data[positions - 1]
    return (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x7F)
        | ~_IS_UNICODE_SPACE_BYTE[data.take(positions - 2, mode="clip")]
    )
