"""Utilities for representing texts, words and ragged lists as flat NumPy arrays with offsets."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-distributed bits.
BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9

# Lookup table of word bytes: ASCII letters and digits, and every byte of a multi-byte character.
IS_WORD_BYTE = np.array([value > 127 or chr(value).isalnum() for value in range(256)])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, ending in the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    values = np.ascontiguousarray(values).ravel()
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    result = np.repeat(starts - offsets[:-1], sizes)
    result += np.arange(offsets[-1])
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=float)
    return sums


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, -1)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    hashes = hashes ^ (hashes >> 31)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


class HashLookup:
    """Sorted 64-bit hashes with a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = len(keys).bit_length() + 4
        self._shift = 64 - bits
        self._taken = np.zeros(2**bits, bool)
        self._taken[keys >> self._shift] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all matches in ``hashes`` and in ``keys``."""
        candidates = np.flatnonzero(
            self._taken.take((hashes >> self._shift).view(np.int64))
        )
        key_indices = find_sorted_indices(self.keys, hashes[candidates])
        return candidates[key_indices >= 0], key_indices[key_indices >= 0]


class TokenizedWords:
    """Texts tokenized into lowercase words: runs of letters, digits and non-ASCII characters."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        data, text_offsets = flatten_to_bytes(padded)
        boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE.take(data), prepend=False))
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        # Precompute polynomial prefix hashes so that any substring can be hashed in constant time.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        low, high = _build_power_tables(BASE)
        for block, start in enumerate(range(0, len(data), len(low))):
            terms = self._sums[start + 1 : start + 1 + len(low)]
            np.multiply(
                data[start : start + len(low)],
                low[: len(terms)] * high[block],
                out=terms,
            )
        np.cumsum(self._sums, out=self._sums)
        low, high = _build_power_tables(pow(BASE, -1, 2**64))
        self._scales = low[self._starts & 0xFFFF] * high[self._starts >> 16]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return mix_hashes(
            (self._sums[self._starts + lengths] - self._sums[self._starts])
            * self._scales
        )


@cache
def _build_power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Precompute powers of ``base`` modulo ``2**64`` for an exponent's low and high 16 bits."""
    exponents = np.arange(2**16, dtype=np.uint64)
    return np.uint64(base) ** exponents, np.uint64(base) ** (exponents << 16)
