"""Exact deduplication using a bucketed text index with one cuckoo filter per bucket.

Texts are hash-partitioned into buckets by SHA-256 digest. A filter miss guarantees that a text is
new, while a hit is verified against the content stored in the bucket. The filters use about three
bytes per text, so new documents can be prefiltered without reading the stored content.

Texts are compared byte for byte, and null is treated as empty. Other columns are ignored. Every
row is counted, including duplicate rows, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.llm.cuckoo import CuckooFilter
from scoremill.llm.tasks import (
    ROW_BYTES,
    Batches,
    Columns,
    document_id,
    map_batches,
    estimate_num_partitions,
    text_bytes,
    slice_text_batches,
)
from scoremill.operators.frames import join_null_safe, union_all
from scoremill.operators.skew import salted_join
from scoremill.session import materialize
from scoremill.sources.files import FileStore

_LAYOUT = (
    "bucket int, kind int, digest binary, text binary, keep_id long, group_size long"
)
# A task holds one bucket in memory at a time, so this size leaves room for the index to grow 100x.
_BUCKET_BYTES = 2**21
_COMBINER_BYTES = 2**26


class _RowKind(IntEnum):
    """Row types in processing order within a bucket: stored state first, then requests."""

    FILTER = 0
    ENTRY = 1
    DELETE = 2
    INSERT = 3
    PROBE = 4


@dataclass(slots=True)
class _Entry:
    """A distinct text with the maximum id and row count of its duplicate group."""

    text: bytes
    keep_id: int | None
    group_size: int

    def absorb(self, other: _Entry) -> None:
        if other.text != self.text:
            raise ValueError(
                f"texts {self.keep_id} and {other.keep_id} differ but share a digest"
            )
        self.keep_id = max({self.keep_id, other.keep_id} - {None}, default=None)
        self.group_size += other.group_size


@dataclass(frozen=True)
class TextIndex:
    """A distributed set of texts. Updates are lazy and return a new index."""

    rows: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int) -> TextIndex:
        return cls(spark.createDataFrame([], _LAYOUT).limit(0), buckets)

    @classmethod
    def of(cls, docs: DataFrame) -> TextIndex:
        """Build an index from ``docs``, deriving the bucket count from their estimated size."""
        return cls.empty(
            docs.sparkSession, estimate_num_partitions(docs, _BUCKET_BYTES)
        ).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextIndex:
        buckets = int(FileStore(spark, path).read_text(f"{path}/_buckets"))
        return cls(spark.read.schema(_LAYOUT).parquet(path), buckets)

    def save(self, path: str) -> TextIndex:
        """Write the index to a new directory and return the reloaded index.

        Filters and content are stored in separate partitions.
        """
        spark = self.rows.sparkSession
        self.rows.write.partitionBy("kind").parquet(path)
        FileStore(spark, path).write_text(f"{path}/_buckets", str(self.buckets))
        return self.load(spark, path)

    @property
    def entries(self) -> DataFrame:
        """The ``digest``, ``text``, ``keep_id`` and ``group_size`` of every indexed text."""
        return self.rows.where(F.col("kind") == _RowKind.ENTRY.value).drop(
            "bucket", "kind"
        )

    def insert(self, docs: DataFrame) -> TextIndex:
        """Insert documents, combining duplicates map-side before the shuffle."""
        rows = docs.select(_digest(), text_bytes(), document_id())
        schema = "digest binary, text binary, keep_id long, group_size long"
        return self._changed(
            map_batches(rows, _combine_duplicates, schema), _RowKind.INSERT
        )

    def delete(self, docs: DataFrame) -> TextIndex:
        """Delete texts so that they count as new again. Texts not in the index are ignored."""
        return self._changed(docs.select(_digest()).distinct(), _RowKind.DELETE)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for each document whose text is in the index."""
        filters = self.rows.where(F.col("kind") == _RowKind.FILTER.value)
        probes = self._with_requests(
            filters, docs.select(_digest()).distinct(), _RowKind.PROBE
        )
        hits = map_batches(probes, _probe, "digest binary")
        stored = self.entries.join(hits, "digest", "semi").withColumnRenamed(
            "text", "stored"
        )
        queries = docs.select(document_id(), _digest(), text_bytes())
        verified = salted_join(queries, stored, "digest").where(
            F.col("text") == F.col("stored")
        )
        return verified.select("doc_id", "keep_id")

    def _changed(self, requests: DataFrame, kind: _RowKind) -> TextIndex:
        rows = self._with_requests(self.rows, requests, kind)
        return TextIndex(map_batches(rows, _apply_changes, _LAYOUT), self.buckets)

    def _with_requests(
        self, state: DataFrame, requests: DataFrame, kind: _RowKind
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int")
        return (
            union_all(
                [
                    state,
                    requests.withColumns({"bucket": bucket, "kind": F.lit(kind.value)}),
                ]
            )
            .select("bucket", "kind", "digest", text_bytes(), "keep_id", "group_size")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "kind")
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``digest`` for each row.

    Every row with the maximum id of its duplicate group is marked as kept. Null ids rank lowest.
    """
    groups = _get_duplicate_groups(docs)
    doc_digests = docs.select(document_id(), _digest())
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return salted_join(doc_digests, groups, "digest", groups, "group_size").select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, preserving all columns."""
    groups = _get_duplicate_groups(docs)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_id().alias("keep_id"), _digest()
    )
    return join_null_safe(keyed_docs, groups, ["keep_id", "digest"], "semi").select(
        "row.*"
    )


def _get_duplicate_groups(docs: DataFrame) -> DataFrame:
    return materialize(TextIndex.of(docs).entries.drop("text"))


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).alias("digest")


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _entries_to_columns(entries: dict[bytes, _Entry]) -> Columns:
    return [
        list(entries),
        *([getattr(e, f) for e in entries.values()] for f in _Entry.__slots__),
    ]


def _combine_duplicates(batches: Batches) -> Iterator[Columns]:
    entries: dict[bytes, _Entry] = {}
    buffered_bytes = 0
    for digest, text, doc_id in _rows(batches):
        if digest in entries:
            entries[digest].absorb(_Entry(text, doc_id, 1))
            continue
        entries[digest] = _Entry(text, doc_id, 1)
        buffered_bytes += len(text) + ROW_BYTES
        if buffered_bytes > _COMBINER_BYTES:
            yield _entries_to_columns(entries)
            entries, buffered_bytes = {}, 0
    yield _entries_to_columns(entries)


def _apply_changes(batches: Batches) -> Iterator[Columns]:
    for bucket, rows in groupby(_rows(batches), itemgetter(0)):
        cuckoo_filter, entries = CuckooFilter(), {}
        for _, kind, digest, text, keep_id, group_size in rows:
            entry = _Entry(text, keep_id, group_size)
            if kind == _RowKind.FILTER:
                cuckoo_filter = CuckooFilter(text)
            elif kind == _RowKind.ENTRY:
                entries[digest] = entry
            elif digest in cuckoo_filter and digest in entries:
                if kind == _RowKind.INSERT:
                    entries[digest].absorb(entry)
                else:
                    cuckoo_filter.remove(digest)
                    del entries[digest]
            elif kind == _RowKind.INSERT:
                entries[digest] = entry
                if not cuckoo_filter.add(digest):
                    cuckoo_filter = cuckoo_filter.regrown(entries)
        yield [bucket], [_RowKind.FILTER], [None], [bytes(cuckoo_filter)], [None], [
            None
        ]
        yield [bucket] * len(entries), [_RowKind.ENTRY] * len(
            entries
        ), *_entries_to_columns(entries)


def _probe(batches: Batches) -> Iterator[Columns]:
    for _, rows in groupby(_rows(batches), itemgetter(0)):
        _, kind, _, filter_bytes, *_ = next(rows)
        if kind == _RowKind.FILTER:
            cuckoo_filter = CuckooFilter(filter_bytes)
            yield [[digest for _, _, digest, *_ in rows if digest in cuckoo_filter]]
