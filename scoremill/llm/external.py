"""Fixed-size arrays, growable arrays and a priority queue that spill to disk."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from scoremill.llm.arrays import ranges, run_start_mask


@dataclass(frozen=True)
class SpillAllocator:
    """An allocator that memory-maps arrays larger than ``memory_bytes`` if ``folder`` is set.

    Spill files are anonymous temporary files in ``folder``, so they are released with their array
    even if the process is killed. Callers hold at most a few blocks of a spilled array in memory,
    each of ``block`` items.
    """

    folder: str | None = None
    memory_bytes: int = 2**24
    block: int = 2**15

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(length, dtype)
        os.makedirs(self.folder, exist_ok=True)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(i, min(i + self.block, stop)) for i in range(start, stop, self.block)
        )


class GrowableArray:
    """A dynamic array that resizes as items are appended."""

    def __init__(self, allocator: SpillAllocator, dtype: DTypeLike, capacity: int = 0):
        self._space = allocator
        self._items = allocator.zeros(capacity, dtype)
        self._used = 0

    def __len__(self) -> int:
        return self._used

    @property
    def items(self) -> np.ndarray:
        return self._items[: self._used]

    def append(self, items: np.ndarray) -> None:
        end = self._used + len(items)
        if end > len(self._items):
            resized = self._space.zeros(2 * end, self._items.dtype)
            resized[: self._used] = self.items
            self._items = resized
        self._items[self._used : end] = items
        self._used = end


class BucketQueue:
    """A priority queue of tuples whose buckets are drained in ascending order.

    Tuples are stored in one array per field. Bucket ``i`` is a FIFO queue over the slice
    ``bounds[i]:bounds[i + 1]``, so disk reads and writes are sequential within a bucket.
    """

    def __init__(
        self, allocator: SpillAllocator, bounds: np.ndarray, *dtypes: DTypeLike
    ):
        self._heads = bounds[:-1].copy()
        self._tails = bounds[:-1].copy()
        self._fields = [allocator.zeros(bounds[-1], dtype) for dtype in dtypes]

    def push(self, buckets: np.ndarray, *fields: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by bucket."""
        run_starts = np.flatnonzero(run_start_mask(buckets))
        distinct_buckets = buckets[run_starts]
        sizes = np.diff(run_starts, append=len(buckets))
        positions = ranges(self._tails[distinct_buckets], sizes)
        self._tails[distinct_buckets] += sizes
        for buffer, values in zip(self._fields, fields, strict=True):
            buffer[positions] = np.asarray(values, buffer.dtype)

    def waiting(self, bucket: int) -> int:
        return self._tails[bucket] - self._heads[bucket]

    def pop(self, bucket: int, limit: int) -> list[np.ndarray]:
        """Dequeue up to ``limit`` of the bucket's oldest tuples, as one array per field."""
        head = self._heads[bucket]
        self._heads[bucket] += min(limit, self.waiting(bucket))
        return [buffer[head : self._heads[bucket]] for buffer in self._fields]
