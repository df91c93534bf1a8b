"""Suffix array and longest common prefix (LCP) array construction by external induced sorting.

Implements eSAIS (Bingmann, Fischer and Osipov, ALENEX 2013) on blocks of tuples. A leftmost S-type
(LMS) position, or valley, is a local minimum of the text. Given the sorted LMS suffixes, one
ascending and one descending pass over the alphabet induce the order of all other suffixes: each
suffix popped from the priority queue pushes its predecessor. The LMS suffixes are sorted by naming
each LMS substring with its rank and recursing on the reduced text of names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from scoremill.llm.arrays import ranges, run_start_mask
from scoremill.llm.external import BucketQueue, GrowableArray, SpillAllocator

# Suffix positions in sorted order, and the LCP of each suffix with the previous one.
Suffixes = tuple[np.ndarray, np.ndarray]

# How a suffix enters a pass. Suffixes with the same first symbol sort in this order.
_QUEUED, _CHAINED, _SEEDED = np.arange(3, dtype=np.int8)


def sort_suffixes(
    text: np.ndarray, max_lcp: int, allocator: SpillAllocator
) -> Suffixes:
    """Return the suffix array and LCPs capped at ``max_lcp``. ``text`` must end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, int), np.zeros(1, int)
    level = _RecursionLevel(text, max_lcp, allocator)
    return level.induce_all(level.sorted_valleys())


class _RecursionLevel:
    """The text and alphabet buckets for one level of the recursive sort."""

    def __init__(self, text: np.ndarray, max_lcp: int, allocator: SpillAllocator):
        # Symbol lookups are random access, so the narrowest dtype that fits is the fastest.
        downcast = allocator.zeros(len(text), np.min_scalar_type(text.max()))
        downcast[:] = text
        self.text = text = downcast
        self.cap, self.space = max_lcp, allocator
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.prefix_type = np.min_scalar_type(max_lcp + 1)
        # The descending pass runs as an ascending pass over the inverted alphabet.
        padded = allocator.zeros(len(text) + 8, text.dtype)
        inverted = np.subtract(text.max(), text, out=padded[: len(text)])
        counts = allocator.zeros(int(text.max()) + 1, np.int64)
        for block in allocator.blocks(len(text)):
            np.add.at(counts, text[block].astype(np.intp), 1)
        self._up = _AlphabetBuckets(text, counts, allocator)
        self._down = _AlphabetBuckets(inverted, counts[::-1], allocator)
        # An overlapping view of eight bytes per position, for comparing several symbols at once.
        self._words = np.ndarray(len(text), "<u8", padded, strides=(text.itemsize,))

    def sorted_valleys(self) -> Iterator[Suffixes]:
        """Sort the LMS suffixes recursively and convert their LCPs from names to symbols."""
        lms = self._valleys()
        names = self._names(lms)
        if int(names.max()) + 1 < len(names):
            # Each name represents at least two symbols.
            order, name_lcps = sort_suffixes(names, (self.cap + 1) // 2, self.space)
        else:
            order, name_lcps = (
                self.space.zeros(len(names), self.index_type) for _ in range(2)
            )
            for block in self.space.blocks(len(names)):
                order[names[block]] = np.arange(block.start, block.stop)
        yield lms[order[:1]], np.zeros(1, self.prefix_type)
        for block in self.space.blocks(len(order), start=1):
            curr = order[block]
            prev = order[block.start - 1 : block.stop - 1]
            mismatch_starts = lms[curr + name_lcps[block]], lms[prev + name_lcps[block]]
            lcps = np.minimum(mismatch_starts[0] - lms[curr], self.cap)
            yield lms[curr], lcps + self.compare(*mismatch_starts, self.cap - lcps)

    def compare(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute LCPs, up to ``limit``, by directly comparing pairs of distinct suffixes."""
        lcps = np.broadcast_to(limit, len(a)).astype(int)
        pending, offset = np.flatnonzero(lcps), 0
        while len(pending):
            diff_bits = (
                self._words[a[pending] + offset] ^ self._words[b[pending] + offset]
            )
            mismatches = np.flatnonzero(diff_bits != 0)
            equal_bits = np.bitwise_count(
                (diff_bits[mismatches] - 1) & ~diff_bits[mismatches]
            )
            lcps[pending[mismatches]] = offset + equal_bits.astype(int) // (
                8 * self.text.itemsize
            )
            offset += 8 // self.text.itemsize
            pending = pending[np.flatnonzero(lcps[pending] > offset)]
        return np.minimum(lcps, limit)

    def induce_all(self, lms_suffixes: Iterable[Suffixes]) -> Suffixes:
        batches = (
            batch[:2] for batch in self._both_sweeps(lms_suffixes, with_prefixes=True)
        )
        positions, lcps = self._taped(batches)
        return positions[::-1], lcps[:0:-1]

    def _both_sweeps(
        self, seeds: Iterable[Suffixes], with_prefixes: bool
    ) -> Iterator[tuple]:
        """Induce all suffixes in descending order, as far as the order of ``seeds`` allows."""
        ascending = _InducedSortPass(self, self._up, with_prefixes).run(seeds)
        positions, lcps = self._taped(
            (pos[induced], lcp[induced]) for pos, lcp, induced in ascending
        )
        positions, lcps = positions[::-1], lcps[:0:-1]
        l_type = (
            (positions[block], lcps[block])
            for block in self.space.blocks(len(positions))
        )
        return _InducedSortPass(self, self._down, with_prefixes).run(l_type)

    def _taped(self, batches: Iterable[Suffixes]) -> Suffixes:
        """Concatenate the batches, appending an LCP of 0 so they can also be read in reverse."""
        positions = GrowableArray(self.space, self.index_type, len(self.text))
        lcps = GrowableArray(self.space, self.prefix_type, len(self.text) + 1)
        for batch_positions, batch_lcps in batches:
            positions.append(batch_positions)
            lcps.append(batch_lcps)
        lcps.append(np.zeros(1))
        return positions.items, lcps.items

    def _valleys(self) -> np.ndarray:
        lms = GrowableArray(self.space, self.index_type, len(self.text) // 2 + 1)
        run_starts = np.zeros(1, int)
        is_descent = np.zeros(1, bool)
        for block in self.space.blocks(len(self.text), start=1):
            curr = self.text[block]
            prev = self.text[block.start - 1 : block.stop - 1]
            changes = np.flatnonzero(curr != prev)
            run_starts = np.append(run_starts[-1], changes + block.start)
            is_descent = np.append(is_descent[-1], (curr < prev)[changes])
            lms.append(run_starts[np.flatnonzero(is_descent[:-1] & ~is_descent[1:])])
        lms.append(run_starts[-1:])
        return lms.items

    def _names(self, lms: np.ndarray) -> np.ndarray:
        """Rank each LMS substring, which spans from one LMS position to the next, inclusive."""
        text, allocator = self.text, self.space
        lms_lookup = allocator.zeros(len(text) // 2 + 1, self.index_type)
        for block in allocator.blocks(len(lms)):
            lms_lookup[lms[block] >> 1] = np.arange(block.start, block.stop)
        names = allocator.zeros(len(lms), self.index_type)
        seeds = (
            (lms[b], np.zeros(b.stop - b.start, bool))
            for b in allocator.blocks(len(lms))
        )
        starts = np.zeros(1, int)
        lengths = np.zeros(1, int)
        ranks = np.array([-1])
        for positions, _, s_type in self._both_sweeps(seeds, with_prefixes=False):
            positions = positions[s_type]
            positions = positions.compress(
                text.take(positions - 1) > text.take(positions)
            )
            lms_idx = lms_lookup.take(positions >> 1).astype(np.intp)
            starts = np.append(starts[-1], positions)
            lengths = np.append(
                lengths[-1], lms.take(lms_idx + 1, mode="clip") - positions + 1
            )
            same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
            differs = np.ones(len(positions), bool)
            lcps = self.compare(
                starts[same_length], starts[same_length + 1], lengths[same_length]
            )
            differs[same_length] = lcps < lengths[same_length]
            ranks = np.cumsum(np.append(ranks[-1], differs))
            names[lms_idx] = ranks[1:]
        return np.subtract(int(ranks[-1]), names, out=names)


class _AlphabetBuckets:
    """Buckets that each hold one frequent symbol, or rare symbols that fit in two blocks."""

    def __init__(self, text: np.ndarray, counts: np.ndarray, allocator: SpillAllocator):
        self.text, self.size = text, len(counts)
        offsets = allocator.zeros(self.size + 1, np.int64)
        np.cumsum(counts, out=offsets[1:])
        splits = (
            np.searchsorted(
                offsets, np.arange(0, len(text), allocator.block), side="right"
            )
            - 1
        )
        frequent = splits[offsets[splits + 1] - offsets[splits] > allocator.block]
        self.edges = np.unique(np.concatenate([[0], splits, frequent + 1, [self.size]]))
        self.bounds = offsets[self.edges]

    def buckets(self, sorted_symbols: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.searchsorted(sorted_symbols, self.edges))
        return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


class _InducedSortPass:
    """An ascending pass in which each suffix enqueues its predecessor unless that is smaller."""

    def __init__(
        self, level: _RecursionLevel, alphabet: _AlphabetBuckets, with_prefixes: bool
    ):
        self._alphabet = alphabet
        self._text = alphabet.text
        self._block = level.space.block
        self._cap = level.cap
        self._compare = level.compare
        self._with_prefixes = with_prefixes
        self._seeds, self._queue = (
            BucketQueue(
                level.space, alphabet.bounds, level.index_type, level.prefix_type
            )
            for _ in range(2)
        )
        # Suffixes are ranked from 1 as they are popped. Track the rank that last enqueued each
        # symbol, and a monotonic stack of the ranks whose LCP is smaller than all later ones.
        self._taken = 0
        self._last_inducer = level.space.zeros(alphabet.size, np.int64)
        self._low_numbers = np.zeros(0, int)
        self._low_prefixes = np.zeros(0, level.prefix_type)

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[tuple]:
        """Yield batches of sorted suffixes, their LCPs and an indexer for the induced ones."""
        for positions, lcps in seeds:
            symbols, order = _stable_sort(self._text.take(positions))
            self._seeds.push(
                self._alphabet.buckets(symbols), positions[order], lcps[order]
            )
        for bucket, size in enumerate(np.diff(self._alphabet.bounds)):
            if size <= 2 * self._block:
                yield from self._take_whole(bucket, size)
            else:
                yield from self._take_in_blocks(bucket)

    def _take_in_blocks(self, bucket: int) -> Iterator[tuple]:
        """Drain a single-symbol bucket block by block. Its tuples arrive already sorted."""
        last = None
        for source in (self._queue, self._seeds):
            while source.waiting(bucket):
                positions, lcps = source.pop(bucket, self._block)
                positions = positions.astype(np.intp)
                if source is self._seeds and last is not None and self._with_prefixes:
                    lcps[:1] = self._compare(last, positions[:1], self._cap)
                last = positions[-1:]
                min_symbol = int(self._text[positions[0]]) + (source is self._seeds)
                self._queue_predecessors(positions, lcps, min_symbol)
                yield positions, lcps, slice(None if source is self._queue else 0)

    def _take_whole(self, bucket: int, size: int) -> Iterator[tuple]:
        """Drain a multi-symbol bucket, including the predecessors induced into the same bucket."""
        if not self._queue.waiting(bucket) + self._seeds.waiting(bucket):
            return
        queued = self._queue.pop(bucket, size)
        seeded = self._seeds.pop(bucket, size)
        positions = np.append(queued[0], seeded[0]).astype(np.intp)
        kinds = np.repeat([_QUEUED, _SEEDED], [len(queued[0]), len(seeded[0])])
        low, high = self._alphabet.edges[bucket : bucket + 2].tolist()
        symbols = self._text.take(positions).astype(
            np.int32 if high < 2**31 else np.int64
        )
        chained, successors = self._chains(
            positions, symbols + (kinds == _SEEDED), high
        )

        positions = np.append(positions, chained)
        symbols = np.append(symbols, self._text[chained])
        kinds = np.append(kinds, np.full(len(chained), _CHAINED))
        lcps = np.concatenate(
            [queued[1], seeded[1], np.zeros(len(chained), queued[1].dtype)]
        )
        order = _sort_by_prefix_doubling((symbols - low) * 3 + kinds, successors)
        positions = positions.take(order)
        kinds = kinds.take(order)
        lcps = lcps.take(order)
        if self._with_prefixes:
            pair_idx = np.flatnonzero(
                (kinds[1:] > kinds[:-1]) | (kinds[1:] == _CHAINED)
            )
            lcps[pair_idx + 1] = self._compare(
                positions[pair_idx], positions[pair_idx + 1], self._cap
            )
        self._queue_predecessors(positions, lcps, high)
        yield positions, lcps, np.flatnonzero(kinds != _SEEDED)

    def _chains(
        self, positions: np.ndarray, min_symbols: np.ndarray, high: int
    ) -> Suffixes:
        """Return the suffixes transitively induced below ``high`` and their inducers' indices."""
        prev_symbols = self._text.take(positions - 1)
        heads = np.flatnonzero((prev_symbols >= min_symbols) & (prev_symbols < high))
        ends = positions[heads]
        lengths = np.ones(len(heads), int)
        active, stride = np.arange(len(heads)), 1
        while len(active):
            lookback = ends[active] - lengths[active] - np.arange(stride + 1)[:, None]
            symbols = self._text.take(lookback, mode="wrap")
            extends_chain = (symbols[1:] >= symbols[:-1]) & (symbols[1:] < high)
            steps = np.logical_and.accumulate(extends_chain).sum(axis=0)
            lengths[active] += steps
            active = active[steps == stride]
            stride = 4 * stride
        successors = len(positions) - 1 + np.arange(lengths.sum())
        successors[np.cumsum(lengths) - lengths] = heads
        return -ranges(1 - ends, lengths) % len(self._text), successors

    def _queue_predecessors(
        self, positions: np.ndarray, lcps: np.ndarray, min_symbol: int
    ) -> None:
        """Enqueue the predecessors whose first symbol is at least ``min_symbol``."""
        predecessors = positions - 1
        predecessors[predecessors < 0] += len(self._text)
        symbols = self._text.take(predecessors)
        inducers = np.flatnonzero(symbols >= min_symbol)
        symbols, order = _stable_sort(symbols.take(inducers))
        inducers = inducers.take(order)
        induced_lcps = (
            self._induce_prefixes(lcps, inducers, symbols) if self._with_prefixes else 0
        )
        self._queue.push(
            self._alphabet.buckets(symbols), predecessors.take(inducers), induced_lcps
        )

    def _induce_prefixes(
        self, lcps: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs of same-symbol neighbours as 1 + the minimum LCP between their inducers."""
        stack_size = len(self._low_numbers)
        values = np.append(self._low_prefixes, lcps)
        ends = inducers + stack_size + 1
        starts = np.roll(ends, 1)
        run_starts = np.flatnonzero(run_start_mask(symbols))
        last_inducers = self._last_inducer[symbols[run_starts]]
        starts[run_starts] = np.searchsorted(
            self._low_numbers, last_inducers, side="right"
        )
        induced_lcps = np.minimum(_range_minima(values, starts, ends) + 1, self._cap)
        induced_lcps[run_starts[last_inducers == 0]] = 0

        self._last_inducer[symbols[run_starts - 1]] = (
            self._taken + 1 + inducers[run_starts - 1]
        )
        reverse_cummin = np.minimum.accumulate(values[::-1])[::-1]
        minima_idx = np.flatnonzero(
            np.append(reverse_cummin[:-1] < reverse_cummin[1:], True)
        )
        old, new = np.split(minima_idx, [np.searchsorted(minima_idx, stack_size)])
        self._low_numbers = np.append(
            self._low_numbers[old], self._taken + 1 + new - stack_size
        )
        self._low_prefixes = values[minima_idx]
        self._taken += len(lcps)
        return induced_lcps


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices, bit-packing both for a single sort."""
    index_bits = len(values).bit_length()
    fits_int32 = int(values.max(initial=0)).bit_length() + index_bits < 32
    packed = values.astype(np.int32 if fits_int32 else np.int64)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=packed.dtype)
    packed.sort()
    return packed >> index_bits, (packed & (2**index_bits - 1)).astype(
        np.intp, copy=False
    )


def _sort_by_prefix_doubling(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort by key. The last ``len(successors)`` items break ties by their successors' order.

    Other items break ties by index. Prefix doubling resolves ties along long successor chains.
    """
    num_roots = len(keys) - len(successors)
    # Only the chained items and their successors take part in the doubling, in that order.
    items = np.append(
        np.arange(num_roots, len(keys)), successors[successors < num_roots]
    )
    links = np.append(successors - num_roots, np.arange(len(successors), len(items)))
    links[links < 0] = np.arange(len(successors), len(items))
    ranks = keys[items].astype(int) * len(keys) + np.where(items < num_roots, items, 0)
    order = np.argsort(ranks)
    while not (is_new_rank := run_start_mask(ranks[order])).all():
        ranks[order] = np.cumsum(is_new_rank)
        ranks = ranks * (len(items) + 1) + ranks[links]
        links = links[links]
        order = order[np.argsort(ranks[order], kind="stable")]
    tiebreak_order = np.append(
        np.arange(num_roots), num_roots + order[order < len(successors)]
    )
    return tiebreak_order.take(_stable_sort(keys.take(tiebreak_order))[1])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table."""
    levels = (np.frexp(ends - starts)[1] - 1).astype(np.intp)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
