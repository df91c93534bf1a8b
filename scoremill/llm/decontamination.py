"""Benchmark decontamination: find documents with exact or approximate matches of benchmark items.

Matching ignores case, punctuation and whitespace. Passages are sliding windows that start at every
character of an item, so partial quotations are also detected. Null texts, empty texts and an empty
benchmark produce no matches. Benchmark items are deduplicated, ids pass through unchanged, and
other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.llm.qgrams import PassageIndex, normalize_text
from scoremill.llm.tasks import (
    Batches,
    Columns,
    document_id,
    map_batches,
    slice_text_batches,
    valid_utf8_text,
)
from scoremill.operators.frames import join_null_safe, union_all
from scoremill.session import materialize


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A leak is a match of any passage of ``passage_chars`` characters, or of a whole shorter item,
    with at most ``error_rate`` edits per character. Items shorter than ``min_chars`` are skipped
    because they can match by chance. Consecutive passages are indexed in chunks of
    ``passage_chars // 2``. The corpus is scanned once per ``passages_per_pass`` chunks, which
    limits the broadcast size.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 24
    q: int = 8
    passages_per_pass: int = 50_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best match per document for each chunk of ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, the passage offset ``item_start``, the match's
    ``start`` and ``end`` (zero-based character offsets, end exclusive) and its edit distance
    ``edits``. Ties are broken by the earliest position in the item, then in the document.
    Documents are not shuffled.
    """
    chunks = materialize(_chunk_benchmark(benchmark, config))
    num_passes = max(math.ceil(chunks.count() / config.passages_per_pass), 1)
    assigned_pass = F.pmod(F.xxhash64(*chunks.columns), F.lit(num_passes))
    texts = docs.select(document_id(), valid_utf8_text())
    return union_all(
        materialize(
            _scan(texts, chunks.where(assigned_pass == pass_idx).toArrow(), config)
        )
        for pass_idx in range(num_passes)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``min_edits`` for every row."""
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.min("edits").alias("min_edits"),
        )
    )
    return join_null_safe(docs.select(document_id()), leaks, ["doc_id"], "left").select(
        "doc_id",
        F.col("min_edits").isNotNull().alias("contaminated"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark leak, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return join_null_safe(docs, contaminated_ids, ["doc_id"], "anti")


def _chunk_benchmark(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Split normalized items into overlapping chunks, with each passage in exactly one chunk."""

    def chunk_items(batches: Batches) -> Iterator[Columns]:
        window_size = config.passage_chars
        stride = config.passage_chars // 2
        for batch in slice_text_batches(batches):
            rows = []
            for item_id, text in zip(*batch.to_pydict().values()):
                codes, source_offsets = normalize_text(text)
                if len(codes) >= config.min_chars:
                    starts = source_offsets[: max(len(codes) - window_size, 0) + 1]
                    for offset in range(0, len(starts), stride):
                        chunk = codes[offset : offset + stride + window_size - 1]
                        rows.append(
                            (item_id, starts[offset : offset + stride], chunk.tobytes())
                        )
            if rows:
                yield list(zip(*rows))

    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text()
    ).distinct()
    return map_batches(
        items, chunk_items, "item_id long, item_starts array<long>, codes binary"
    )


def _scan(texts: DataFrame, chunks: pa.Table, config: LeakSearchConfig) -> DataFrame:
    chunks_bc = texts.sparkSession.sparkContext.broadcast(chunks)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        items, starts, codes = (
            column.combine_chunks() for column in chunks_bc.value.columns
        )
        if not len(codes):
            return
        item_ids = items.take(starts.value_parent_indices())
        item_starts = starts.flatten()
        normalized_chunks = [
            np.frombuffer(chunk, np.uint32) for chunk in codes.to_pylist()
        ]
        index = PassageIndex(
            normalized_chunks, config.q, config.error_rate, config.passage_chars
        )
        for batch in slice_text_batches(batches):
            text_indices, passage_indices, *match_columns = index.search(
                batch["text"].to_pylist()
            )
            item_columns = item_ids.take(passage_indices), item_starts.take(
                passage_indices
            )
            yield batch["doc_id"].take(text_indices), *item_columns, *match_columns

    schema = (
        "doc_id long, item_id long, item_start long, start long, end long, edits int"
    )
    return map_batches(texts, scan_partition, schema)
