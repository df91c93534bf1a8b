"""Exact substring deduplication using suffix arrays.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest of its
n-gram hashes, so identical windows have the same anchor. Windows whose anchor occurs once are
unique. The rest are partitioned by a key derived from the anchor (``route``), which colocates all
copies of a window in one shard. Each shard's suffix array then identifies windows that duplicate
an earlier one. Hashes are only used for partitioning; equality is checked on the bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.arrays import (
    BASE,
    binary_array,
    flatten_to_bytes,
    mix_hashes,
    sizes_to_offsets,
    run_start_mask,
    sum_lists,
)
from scoremill.llm.external import GrowableArray, SpillAllocator
from scoremill.llm.suffix_array import sort_suffixes
from scoremill.llm.tasks import (
    Batches,
    Columns,
    document_id,
    map_batches,
    resolve_local_path,
    text_bytes,
    slice_text_batches,
)
from scoremill.operators.skew import salted_join
from scoremill.session import materialize, new_work_path

# Anchor frequency tiers, which determine how windows are partitioned.
_RARE, _COMMON, _CROWDED = range(3)
# Byte values in a shard are offset to reserve symbols for the end sentinel and the separator.
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_ANCHOR_SLICE_BYTES = 2**16
# Induced sorting handles runs of identical bytes one step at a time; capping pieces bounds them.
_WINDOWS_PER_PIECE = 2**13
_PIECE_CACHE_BYTES = 2**24


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning windows across tasks. They do not affect results.

    An anchor with up to ``rare`` occurrences is keyed by the first document containing it, so a
    copied passage is shuffled as one piece. A more common anchor is its own partition key, and each
    task deduplicates pieces before the shuffle. Above ``crowded`` occurrences, each window is keyed
    by a hash of its bytes. Shards are flushed after ``shard_bytes``, but only between partition
    keys, so their size is unbounded.
    """

    rare: int = 64
    crowded: int = 1_000_000
    shard_bytes: int = 2**21
    workspace: SpillAllocator = SpillAllocator()


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in
    a document with a smaller ID or in the same document. Spans are maximal, with ``start`` and
    exclusive ``end``, and may split a multibyte character. Null text is treated as empty. Rows with
    a null ID are dropped, and rows sharing an ID are deduplicated to the lexicographically greatest
    text. Other columns are ignored, and empty input gives an empty result.

    Shards that do not fit in memory spill to the workspace folder. It defaults to the shared work
    directory if executors have it mounted; if that is on an object store, specify a mounted folder.
    """
    if sharding.workspace.folder is None:
        spill_dir = resolve_local_path(new_work_path(docs.sparkSession, "queues"))
        sharding = replace(
            sharding, workspace=replace(sharding.workspace, folder=spill_dir)
        )
    valid_docs = docs.select(document_id(), text_bytes()).where(
        F.col("doc_id").isNotNull()
    )
    # All downstream uses of the texts reuse this shuffle.
    texts = (
        valid_docs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    routed_runs = _route_repeated_runs(valid_docs, texts, min_bytes, sharding)
    pieces = map_batches(
        _with_sorted_details(texts, routed_runs).sortWithinPartitions("doc_id"),
        partial(_extract_pieces, min_bytes=min_bytes),
        "route long, doc_id long, start int, end int, text binary",
    )
    spans = map_batches(
        pieces.repartition("route").sortWithinPartitions("route", "doc_id", "start"),
        partial(_search_shards, min_bytes=min_bytes, sharding=sharding),
        "doc_id long, start int, end int",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(_with_sorted_details(texts, spans), _remove_spans, schema)


def _with_sorted_details(texts: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each text to a sorted array of its ``details``, at most one entry per byte."""
    sorted_items = F.sort_array(
        F.collect_list(F.struct(*details.drop("doc_id").columns))
    )
    grouped = (
        details.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_items.alias("details"))
    )
    return texts.join(grouped, "doc_id", "left")


def _route_repeated_runs(
    docs: DataFrame, texts: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Assign a partition key and frequency tier to each run of windows with a repeated anchor."""

    def find_runs(df: DataFrame) -> DataFrame:
        schema = "anchor long, doc_id long, first int, last int, places int"
        return map_batches(df, partial(_find_anchor_runs, min_bytes=min_bytes), schema)

    def by_frequency(
        rare: Column | int, common: Column | int, crowded: Column | int
    ) -> Column:
        non_rare = F.when(F.col("n") <= sharding.crowded, common).otherwise(crowded)
        return F.when(F.col("n") <= sharding.rare, rare).otherwise(non_rare)

    repeated = materialize(
        find_runs(docs)
        .groupBy("anchor")
        .agg(F.sum("places").alias("n"), F.min("doc_id").alias("home"))
        .where(F.col("n") > 1)
    )
    return salted_join(
        find_runs(texts).drop("places"), repeated, "anchor", repeated, "n"
    ).select(
        "doc_id",
        "first",
        "last",
        by_frequency(F.col("home"), F.col("anchor"), 0).alias("route"),
        by_frequency(_RARE, _COMMON, _CROWDED).alias("kind"),
    )


def _find_anchor_runs(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Yield runs of windows that share an anchor, with the anchor's occurrence count per run."""
    ngram_size = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    for batch in slice_text_batches(batches, _ANCHOR_SLICE_BYTES):
        data, offsets = flatten_to_bytes(batch["text"])
        for base in range(0, len(data) - min_bytes + 1, 4 * _ANCHOR_SLICE_BYTES):
            chunk = data[base : base + 4 * _ANCHOR_SLICE_BYTES + min_bytes - 1]
            hashes = _hash_ngrams(chunk, ngram_size)
            anchors = _sliding_minima(hashes, min_bytes - ngram_size + 1)
            starts = offsets[:-1] - base
            stops = offsets[1:] - base - min_bytes + 1
            is_run_start = np.append(run_start_mask(anchors), True)
            is_run_start[np.append(starts, stops).clip(0, len(anchors))] = True
            edges = np.flatnonzero(is_run_start)
            # If the minimum n-gram slides out but the anchor is unchanged, it occurs again.
            recurrences = np.flatnonzero(
                (hashes[: len(anchors)] == anchors) & ~is_run_start[1:]
            )
            counts = 1 + np.diff(np.searchsorted(recurrences, edges))
            doc_idx = np.searchsorted(starts, edges[:-1], side="right") - 1
            run_idx = np.flatnonzero(edges[:-1] < stops[doc_idx])
            doc_idx = doc_idx[run_idx]
            first = edges[run_idx] - starts[doc_idx]
            last = edges[run_idx + 1] - 1 - starts[doc_idx]
            doc_ids = batch["doc_id"].take(doc_idx)
            yield anchors[edges[run_idx]].view(np.int64), doc_ids, first, last, counts[
                run_idx
            ]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position. ``ngram_size`` must be a power of two."""
    hashes, width = data.astype(np.uint64), 1
    while width < ngram_size:
        combined = hashes[:-width] * pow(BASE, width, 2**64)
        combined += hashes[width:]
        hashes, width = combined, 2 * width
    return mix_hashes(hashes)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _extract_pieces(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Yield routed pieces, with empty text for duplicates found in this task's cache."""
    seen: set[bytes] = set()
    seen_bytes = 0
    for batch in slice_text_batches(batches):
        rows = []
        for route, kind, doc_id, start, text in _pieces(batch, min_bytes):
            end = start + len(text)
            if kind != _RARE and text in seen:
                route, text = doc_id, b""
            elif kind != _RARE:
                seen.add(text)
                seen_bytes += len(text)
            if not text and rows and rows[-1][1] == doc_id and not rows[-1][4]:
                start = rows.pop()[2] if start <= rows[-1][3] else start
            rows.append((route, doc_id, start, end, text))
        if seen_bytes > _PIECE_CACHE_BYTES:
            seen, seen_bytes = set(), 0
        if rows:
            yield list(zip(*rows))


def _pieces(batch: pa.RecordBatch, min_bytes: int) -> Iterator[tuple]:
    """Group adjacent, identically routed windows into (route, kind, doc_id, start, text) pieces."""
    row, (first, last, route, kind) = _flatten_details(batch)
    is_start = (
        run_start_mask(row)
        | run_start_mask(route)
        | run_start_mask(kind)
        | (first != np.roll(last, 1) + 1)
    )
    columns = (
        row[is_start],
        first[is_start],
        last[np.roll(is_start, -1)],
        route[is_start],
        kind[is_start],
    )
    doc_ids = batch["doc_id"].to_pylist()
    texts = batch["text"].to_pylist()
    for row, first, last, route, kind in zip(*(column.tolist() for column in columns)):
        max_windows = 1 if kind == _CROWDED else _WINDOWS_PER_PIECE
        for start in range(first, last + 1, max_windows):
            text = texts[row][start : min(start + max_windows - 1, last) + min_bytes]
            yield zlib.crc32(text) if kind == _CROWDED else route, kind, doc_ids[
                row
            ], start, text


def _flatten_details(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Explode ``details`` into parent row indices and one array per struct field."""
    sizes = batch["details"].value_lengths().fill_null(0).to_numpy()
    fields = batch["details"].flatten().flatten()
    return np.repeat(np.arange(len(batch)), sizes), [
        field.to_numpy() for field in fields
    ]


def _search_shards(
    batches: Batches, min_bytes: int, sharding: ShardingConfig
) -> Iterator[Columns]:
    shard = _Shard(sharding.workspace)
    last_route = None
    for batch in slice_text_batches(batches):
        has_text = pc.greater(pc.binary_length(batch["text"]), 0)
        yield batch.filter(pc.invert(has_text)).select(
            ["doc_id", "start", "end"]
        ).columns
        batch = batch.filter(has_text)
        routes = batch["route"].to_numpy()
        num_same_route = np.count_nonzero(routes == last_route)
        shard.add(batch[:num_same_route])
        if num_same_route < len(batch):
            if len(shard) >= sharding.shard_bytes:
                yield from shard.repeats(min_bytes)
                shard = _Shard(sharding.workspace)
            shard.add(batch[num_same_route:])
            last_route = routes[-1]
    yield from shard.repeats(min_bytes)


class _Shard:
    """A buffer of concatenated pieces, in corpus order within each partition key."""

    def __init__(self, allocator: SpillAllocator):
        self._space = allocator
        self._symbols = GrowableArray(allocator, np.uint16)
        self._offsets, self._ids, self._starts = (
            GrowableArray(allocator, np.int64) for _ in range(3)
        )

    def __len__(self) -> int:
        return len(self._symbols)

    def add(self, pieces: pa.RecordBatch) -> None:
        data, offsets = flatten_to_bytes(pieces["text"])
        self._offsets.append(len(self) + offsets[:-1] + np.arange(len(pieces)))
        self._ids.append(pieces["doc_id"].to_numpy())
        self._starts.append(pieces["start"].to_numpy())
        self._symbols.append(
            np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
        )

    def repeats(self, min_bytes: int) -> Iterator[Columns]:
        """Finalize the shard and yield doc_id, start and end for each run of duplicate windows."""
        self._offsets.append(np.array([len(self)]))
        self._symbols.append(np.array([_END]))
        is_first = self._earliest(min_bytes)
        offsets = self._offsets.items
        for block in self._space.blocks(offsets[-1]):
            low, high = np.searchsorted(
                offsets, [block.start, block.stop - 1], side="right"
            )
            bounds = offsets[low - 1 : high + 1]
            piece = np.repeat(
                np.arange(low - 1, high), np.diff(bounds.clip(block.start, block.stop))
            )
            in_bounds = (
                np.arange(block.start, block.stop) + min_bytes < offsets[piece + 1]
            )
            edges = np.flatnonzero(
                np.diff(in_bounds & ~is_first[block], prepend=False, append=False)
            )
            piece = piece[edges[::2]]
            shift = block.start - offsets[piece] + self._starts.items[piece]
            yield self._ids.items[piece], edges[::2] + shift, edges[
                1::2
            ] + shift + min_bytes - 1

    def _earliest(self, min_bytes: int) -> np.ndarray:
        """Mark the first occurrence in each group of suffixes sharing a ``min_bytes`` prefix."""
        suffixes, lcps = sort_suffixes(self._symbols.items, min_bytes, self._space)
        is_first = self._space.zeros(len(suffixes), bool)
        min_positions = suffixes[:1]
        for block in self._space.blocks(len(suffixes)):
            runs = np.append(0, np.flatnonzero(lcps[block] < min_bytes) + 1)
            min_positions = np.minimum.reduceat(
                np.append(min_positions[-1], suffixes[block]), runs
            )
            is_first[min_positions[:-1]] = True
        is_first[min_positions[-1]] = True
        return is_first


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        row, (start, end) = _flatten_details(batch)
        start = start + offsets[row]
        end = np.maximum.accumulate(end + offsets[row])
        is_start = run_start_mask(row) | (start > np.roll(end, 1))
        row = row[is_start]
        start = start[is_start]
        end = end[np.roll(is_start, -1)]

        segment_sizes = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        kept = data[np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)]
        span_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        kept_sizes = np.diff(offsets) - sum_lists(end - start, span_offsets).astype(int)
        flat_spans = pa.record_batch(
            {"start": start - offsets[row], "end": end - offsets[row]}
        )
        spans = pa.LargeListArray.from_arrays(
            span_offsets, flat_spans.to_struct_array()
        )
        yield batch["doc_id"], np.diff(offsets), spans, binary_array(
            kept, sizes_to_offsets(kept_sizes)
        )
