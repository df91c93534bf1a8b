"""Approximate substring search using the q-gram lemma (Rasmussen, Stoye and Myers, JCB 2006).

If a passage of m characters occurs with at most k edits, then m + 1 - q(k + 1) of its q-grams
occur unchanged, all within k + 1 adjacent diagonals of the alignment matrix. Diagonal bands with
fewer hits are pruned without false negatives, and the rest are aligned. Overlapping passages are
indexed and filtered together as a single text segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from scoremill.llm.arrays import (
    BASE,
    HashLookup,
    distinct,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
)
from scoremill.llm.tasks import split_ranges_by_size

_SPACE = ord(" ")
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**12


class Matches(NamedTuple):
    """Passage matches, with character offsets into the original texts."""

    text: np.ndarray
    passage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


def normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Normalize text to lowercase alphanumeric words separated by single spaces.

    Return the normalized code points and their offsets in the original text.
    """
    codes = _build_normalization_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    in_word = codes != _SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    source_offsets = np.flatnonzero(keep_mask)
    if len(source_offsets) and not in_word[source_offsets[-1]]:
        source_offsets = source_offsets[:-1]
    return codes[source_offsets], source_offsets


class PassageIndex:
    """An inverted q-gram index over normalized text segments, each at least ``q`` characters long.

    Every substring of ``size`` characters is a passage. If a segment is shorter or ``size`` is
    None, the whole segment is one passage. Passages are numbered sequentially across segments.
    """

    def __init__(
        self,
        segments: Sequence[np.ndarray],
        q: int,
        error_rate: float,
        size: int | None = None,
    ):
        self._q = q
        lengths = np.array([len(segment) for segment in segments])
        self._sizes = lengths if size is None else np.minimum(lengths, size)
        self._first_passages = sizes_to_offsets(lengths - self._sizes + 1)
        self._edits = (self._sizes * error_rate + 1e-9).astype(int)
        self._needed = self._sizes + 1 - q * (self._edits + 1)
        if self._needed.min() < 1:
            raise ValueError(
                "so many edits may leave no q-gram intact; lower q or the error rate"
            )
        # Bands are two strips wide and start at every strip, so any alignment fits in one band.
        self._strip = int(self._edits.max()) + 1
        self._longest = int(lengths.max())
        self._starts = sizes_to_offsets(lengths)[:-1]
        self._codes = np.concatenate(segments)

        counts = lengths - q + 1
        positions = ranges(self._starts, counts)
        hashes = _hash_qgrams(self._codes, q)[positions]
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        self._grams = HashLookup(hashes[order][run_starts])
        self._postings = np.append(run_starts, len(order))
        self._stretch_of = offsets_to_parent_indices(sizes_to_offsets(counts))[order]
        self._row_of = positions[order] - self._starts[self._stretch_of]

    def search(self, texts: Sequence[str]) -> Matches:
        """Return the best passage match within the edit limit for each text and segment.

        Ties are broken by the earliest passage, then the earliest occurrence.
        """
        # Separate texts with padding longer than any edit limit so no match spans two texts.
        padding = np.zeros(self._strip, np.uint32)
        normalized = [normalize_text(text) for text in texts]
        codes = np.concatenate(
            [part for text_codes, _ in normalized for part in (padding, text_codes)]
            + [padding]
        )
        source_offsets = np.concatenate(
            [part for _, offsets in normalized for part in (padding, offsets)]
        )
        ends = np.cumsum(
            [len(text_codes) + len(padding) for text_codes, _ in normalized]
        )

        results = [np.empty((6, 0), int)]
        for segment_ids, diagonals in self._bands(codes):
            for batch_start in range(0, len(segment_ids), _BANDS_AT_ONCE):
                batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
                *match, start, end = self._verify(
                    codes, segment_ids[batch], diagonals[batch]
                )
                text_ids = np.searchsorted(ends, (start + end) // 2, side="right")
                start = np.maximum(start, np.append(0, ends)[text_ids] + len(padding))
                results.append(
                    _select_best_matches(
                        np.stack(
                            [text_ids, *match, start, np.minimum(end, ends[text_ids])]
                        )
                    )
                )
        text_ids, _, edits, passage_ids, start, end = _select_best_matches(
            np.concatenate(results, axis=1)
        )
        return Matches(
            text_ids,
            passage_ids,
            source_offsets[start],
            source_offsets[end - 1] + 1,
            edits,
        )

    def _bands(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment id and lowest diagonal of each band that meets the q-gram threshold."""
        positions, gram_ids = self._grams.hits(_hash_qgrams(codes, self._q))
        starts = self._postings[gram_ids]
        sizes = self._postings[gram_ids + 1] - self._postings[gram_ids]
        lookback = self._longest + 2 * self._strip
        n_strips = (len(codes) + lookback) // self._strip + 2
        for low, high in split_ranges_by_size(sizes, _HITS_AT_ONCE):
            batch = slice(np.searchsorted(positions, positions[low] - lookback), high)
            postings = ranges(starts[batch], sizes[batch])
            rows = self._row_of[postings]
            strip_ids = (
                np.repeat(positions[batch] + lookback, sizes[batch]) - rows
            ) // self._strip
            # Deduplicate hits so a q-gram that repeats in the text counts once per strip.
            hits = distinct(
                (self._stretch_of[postings] * n_strips + strip_ids) * self._longest
                + rows
            )
            bins = hits // self._longest
            run_starts = np.flatnonzero(run_start_mask(bins))
            bins = bins[run_starts]
            counts = np.diff(run_starts, append=len(hits))
            min_hits = self._needed[bins // n_strips]
            next_counts = np.append(np.where(np.diff(bins) == 1, counts[1:], 0), 0)
            bands = np.union1d(
                bins[counts + next_counts >= min_hits], bins[counts >= min_hits] - 1
            )
            yield bands // n_strips, bands % n_strips * self._strip - lookback

    def _verify(
        self, codes: np.ndarray, segment_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return matches as (segment, edits, passage, start, end), including each band's best.

        The edit distance of the substring shared by all passages in a segment is a lower bound for
        each of them. The remaining passages in a band are skipped if that bound exceeds the edit
        limit or if the first passage achieves it.
        """
        first_passages = self._first_passages[segment_ids]
        last_shifts = self._first_passages[segment_ids + 1] - first_passages - 1
        sizes = self._sizes[segment_ids]
        max_edits = self._edits[segment_ids]

        def align_bands(
            bands: np.ndarray, shifts: np.ndarray | int, lengths: np.ndarray
        ) -> np.ndarray:
            inputs = (
                self._starts[segment_ids[bands]] + shifts,
                lengths,
                diagonals[bands] + shifts,
            )
            alignments = np.empty((3, len(bands)), int)
            for batch_start in range(0, len(bands), _BANDS_AT_ONCE):
                batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
                alignments[:, batch] = self._align(
                    codes, *(column[batch] for column in inputs)
                )
            return alignments

        lower_bounds = align_bands(
            np.arange(len(segment_ids)), last_shifts, (sizes - last_shifts).clip(0)
        )[0]
        bands = np.flatnonzero(lower_bounds <= max_edits)
        first_is_optimal = align_bands(bands, 0, sizes[bands])[0] == lower_bounds[bands]
        counts = np.where(first_is_optimal, 1, last_shifts[bands] + 1)
        bands, shifts = np.repeat(bands, counts), ranges(np.zeros_like(counts), counts)
        edits, start, end = align_bands(bands, shifts, sizes[bands])
        matches = np.stack(
            [segment_ids[bands], edits, first_passages[bands] + shifts, start, end]
        )
        return matches[:, edits <= max_edits[bands]]

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the edits, start and end of the best banded alignment of each indexed substring.

        Each cell encodes its edit count times the band width, plus its starting diagonal.
        """
        width = 2 * self._strip
        rows = np.arange(lengths.max() + width)[:, None]
        text = codes.take(diagonals + rows, mode="clip")
        pattern = self._codes.take(starts + rows, mode="clip")
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        cells = final_row = np.repeat(band_offsets, len(starts), axis=1)
        for row in range(lengths.max()):
            costs = cells + np.int32(width) * (text[row : row + width] != pattern[row])
            np.minimum(costs[:-1], cells[1:] + width, out=costs[:-1])
            cells = (
                np.minimum.accumulate(costs - band_offsets * width)
                + band_offsets * width
            )
            final_row = np.where(lengths == row + 1, cells, final_row)
        edits, start_offsets = np.divmod(final_row.min(axis=0), width)
        return np.stack(
            [
                edits,
                diagonals + start_offsets,
                diagonals + final_row.argmin(axis=0) + lengths,
            ]
        )


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Group columns by the first two rows and keep the lexicographically smallest per group."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, run_start_mask(matches[0]) | run_start_mask(matches[1])]


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint64)
    codes = codes.astype(np.uint64)
    for shift in range(q):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= BASE
    return hashes


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a table mapping alphanumeric code points to lowercase and all others to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    characters = codes.view("U1")
    table = np.where(np.char.isalnum(characters), codes, np.uint32(_SPACE))
    for code in np.flatnonzero(np.char.istitle(characters) & (table != _SPACE)):
        table[code] = ord(chr(code).lower()[0])
    return table
