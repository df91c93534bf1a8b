"""Hierarchical packing of documents into sequences of multiple lengths (after Yao et al., 2025).

Documents are hash-partitioned into bounded-size pools. Each pool is tokenized and packed in a
single pass, so the corpus is shuffled only once, before tokenization.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.llm.tasks import (
    Columns,
    document_id,
    map_groups,
    estimate_num_partitions,
    valid_utf8_text,
)
from scoremill.llm.tokens import tokenize
from scoremill.session import get_shuffle_partitions
from scoremill.sources.files import FileStore

PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, ids binary, start long, length long, sequence_id long, "
    "offset long, context int, step_id long, device int"
)

_IDS_PER_POOL = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths in ascending order, and the token and device counts per training step."""

    tiers: Sequence[int] = (256, 512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 65_536
    devices: int = 8
    pool_bytes: int = 2**24


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


class _Window(NamedTuple):
    context: int
    pieces: list[_Piece]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one ``PIECE_SCHEMA`` row per document piece.

    Each document is tokenized and terminated with ``end_id``. ``ids`` stores a piece's token ids as
    little-endian uint32. Every sequence except the last in a pool fills its ``context`` exactly.
    Sequences in a step have the same context length and similar attention cost, balanced across
    devices. Null or empty text produces only ``end_id``. All rows are packed, including those with
    null or duplicate ids. Other columns are ignored, the result does not depend on row order, and
    empty input returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        FileStore(spark, tokenizer_file).read_text(tokenizer_file)
    )
    texts = docs.select(document_id(), valid_utf8_text())
    n_pools = estimate_num_partitions(docs, config.pool_bytes)

    def pack_pool(table: pa.Table) -> Columns:
        sorted_table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        (batch,) = sorted_table.combine_chunks().to_batches()
        ids, offsets = tokenize(batch["text"], tokenizer.value)
        ids = np.insert(ids, offsets[1:], config.end_id).astype("<u4", copy=False)
        offsets += np.arange(len(offsets))
        doc_lengths = np.diff(offsets)
        base_id = batch["pool"][0].as_py() * _IDS_PER_POOL
        schedule = _schedule_windows(
            _pack_windows(doc_lengths.tolist(), config.tiers), config
        )
        length, row, start, sequence, offset, context, step, device = np.array(
            list(schedule)
        ).T
        pieces = [
            ids[pos : pos + n].tobytes() for pos, n in zip(offsets[row] + start, length)
        ]
        placement = base_id + sequence, offset, context, base_id + step, device
        return (
            batch["doc_id"].take(row),
            doc_lengths[row],
            pieces,
            start,
            length,
            *placement,
        )

    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)).cast("int")
    partitioned = texts.withColumn("pool", pool_id).repartitionById(
        get_shuffle_partitions(spark), "pool"
    )
    return map_groups(partitioned, ["pool"], pack_pool, PIECE_SCHEMA)


def _pack_windows(doc_lengths: Sequence[int], tiers: Sequence[int]) -> list[_Window]:
    """Assign each piece to the smallest tier that fits it, and bin-pack the tiers longest first.

    A window starts with its tier's longest piece and greedily adds the longest piece that fits,
    first from the same tier and then from shorter tiers. If no piece fits the remaining capacity,
    one is split to fill it and the remainder is requeued.
    """
    max_context = tiers[-1]
    pending = sorted(
        _Piece(min(max_context, doc_length - start), row, start)
        for row, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, max_context)
    )
    windows = []
    while pending:
        window = _Window(tiers[bisect_left(tiers, pending[-1].length)], [])
        capacity = window.context
        while capacity and pending:
            n_fitting = bisect_right(pending, capacity, key=attrgetter("length"))
            piece = pending.pop(max(n_fitting - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    _Piece(piece.length - capacity, piece.row, piece.start + capacity),
                )
                piece = piece._replace(length=capacity)
            window.pieces.append(piece)
            capacity -= piece.length
        windows.append(window)
    return windows


def _schedule_windows(
    windows: list[_Window], config: PackingConfig
) -> Iterator[tuple[int, ...]]:
    """Yield each piece with its sequence, offset, context, step and device.

    Attention cost is quadratic in piece length. Each step takes consecutive windows sorted by that
    cost and assigns them to devices in zigzag order to balance the load and avoid stragglers.
    """
    windows.sort(
        key=lambda w: (-w.context, -sum(piece.length**2 for piece in w.pieces))
    )
    sequence, step = 0, -1
    for context, tier_windows in groupby(windows, attrgetter("context")):
        windows_per_step = max(config.step_tokens // context, 1)
        for index, window in enumerate(tier_windows):
            step += index % windows_per_step == 0
            round_index, slot = divmod(index % windows_per_step, config.devices)
            device = config.devices - 1 - slot if round_index % 2 else slot
            offset = 0
            for piece in window.pieces:
                yield *piece, sequence, offset, context, step, device
                offset += piece.length
            sequence += 1
