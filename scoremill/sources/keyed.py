"""Stored tables that support upserts and write only changed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import add_pushdown_barrier, join_null_safe, union_all
from scoremill.schemas import DATE, TIMESTAMP, INTEGER, build_schema
from scoremill.sources.tables import VERSION_COLUMN, BucketedTable

_HASH_COLUMN = "_key_hash"


class KeyedTable:
    """A table with one row per key, where null is a valid key value.

    A merge appends each changed key to a changelog with its ``before`` and ``after`` values, so
    write volume scales with the incoming data rather than the table. Reads return the latest
    entry per key. Entries are bucketed by the first key column, so only incoming data is
    shuffled. After ``compact_after`` merges, each bucket is compacted independently.

    By default an incoming row replaces the existing one. Subclasses can override ``combine`` and
    ``is_live``.
    """

    compact_after = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, DataType],
        values: Mapping[str, DataType],
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        self._time_keys = [
            name for name, dtype in keys.items() if dtype in (DATE, TIMESTAMP)
        ]
        self._values = build_schema(values)
        schema = build_schema(
            {
                _HASH_COLUMN: INTEGER,
                **keys,
                "before": self._values,
                "after": self._values,
            }
        )
        self._entries = BucketedTable(
            spark, path, schema, _HASH_COLUMN, buckets, self._time_keys
        )
        # Bucket by a hash of the key because null-safe joins cannot use bucketing.
        self._hash = F.xxhash64(F.col(self.keys[0]).cast(keys[self.keys[0]])).alias(
            _HASH_COLUMN
        )

    def combine(self, existing: Column, incoming: Column) -> Column:
        """Merge a matched key's existing and incoming values into a struct of the same schema."""
        return incoming

    def is_live(self, values: Column) -> Column:
        """Return a condition that is true if a key with these values should be retained."""
        return F.lit(True)

    def read(self) -> DataFrame:
        entries_df = self._entries.read_versioned()
        needs_dedup = len(self._entries.versions()) > 1
        return self._unpacked(
            self._last_entries(entries_df) if needs_dedup else entries_df
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose first key column matches the same-named column in ``keys_df``."""
        join_keys = self.keys[:1]
        aligned_df = self._entries.aligned(
            keys_df.select(*join_keys).distinct().select(self._hash, *join_keys)
        )
        entries_df = _filter_by_key_hash(self._entries.read_versioned(), aligned_df)
        candidates_df = self._unpacked(self._last_entries(entries_df))
        return join_null_safe(
            candidates_df, aligned_df.select(*join_keys), join_keys, "semi"
        )

    def merge(self, updates_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``updates_df``, which must have one row per key, and return the changes.

        The result has the table's columns plus ``sign``: 1 for an added row and -1 for a retracted
        row. Replaying an already merged ``batch_id`` writes nothing and returns the same changes,
        so downstream tables can catch up after a crash.
        """
        commit = self._entries.last_commit()
        if len(commit.folders) >= self.compact_after and not commit.includes(batch_id):
            self.compact()

        before = F.col("before")
        incoming = F.col("incoming")
        incoming_df = self._entries.aligned(self._packed(updates_df, "incoming"))
        if commit.folders:
            existing_df = _filter_by_key_hash(
                self._no_older_than(updates_df), incoming_df
            )
            paired_df = (
                union_all([incoming_df, existing_df.drop("before")])
                .groupBy(_HASH_COLUMN, *self.keys)
                .agg(
                    F.max_by("after", VERSION_COLUMN).alias("before"),
                    F.first(incoming, ignorenulls=True).alias("incoming"),
                )
                .where(incoming.isNotNull())
            )
        else:
            paired_df = incoming_df.withColumn("before", F.lit(None).cast(self._values))

        after = F.when(before.isNull(), incoming).otherwise(
            self.combine(before, incoming).cast(self._values)
        )
        merged_df = paired_df.select(
            _HASH_COLUMN, *self.keys, "before", after.alias("after")
        ).withColumn("after", F.when(self.is_live(F.col("after")), F.col("after")))
        changes_df = add_pushdown_barrier(merged_df).where(
            ~before.eqNullSafe(F.col("after"))
        )
        return self._signed(self._entries.append(changes_df, batch_id))

    def put(self, df: DataFrame) -> None:
        """Upsert a small ``df`` with one row per key, without reading the existing values."""
        if len(self._entries.versions()) >= self.compact_after:
            self.compact()
        self._entries.append(self._without_past(self._packed(df, "after")))

    def compact(self) -> None:
        """Compact the deltas into one, rewriting the base version only once they reach its size."""
        base_size, *delta_sizes = self._entries.sizes()
        num_retained = int(base_size > sum(delta_sizes))
        compacted_df = self._last_entries(
            self._entries.read_versioned(skip=num_retained)
        )
        if not num_retained:
            compacted_df = compacted_df.where(F.col("after").isNotNull())
        self._entries.replace(self._without_past(compacted_df), num_retained)

    def _packed(self, df: DataFrame, struct_name: str) -> DataFrame:
        values = F.struct(*self._values.names).cast(self._values).alias(struct_name)
        return df.select(self._hash, *self.keys, values)

    def _without_past(self, df: DataFrame) -> DataFrame:
        null_before = F.lit(None).cast(self._values).alias("before")
        return df.select(_HASH_COLUMN, *self.keys, null_before, "after")

    def _no_older_than(self, df: DataFrame) -> DataFrame:
        """Read entries from ``df``'s earliest time onward; Parquet statistics prune older data."""
        entries_df = self._entries.read_versioned()
        for name in self._time_keys:
            earliest = df.agg(F.min(name)).scalar()
            entries_df = entries_df.where(
                F.col(name).isNull() | (F.col(name) >= earliest)
            )
        return entries_df

    def _last_entries(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(_HASH_COLUMN, *self.keys).agg(
            F.max_by("after", VERSION_COLUMN).alias("after")
        )

    def _unpacked(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.where(F.col("after").isNotNull()).select(
            *self.keys, "after.*"
        )

    def _signed(self, entries_df: DataFrame) -> DataFrame:
        signed_values = F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
            "sign", "values"
        )
        return (
            entries_df.select(*self.keys, signed_values)
            .where(F.col("values").isNotNull())
            .select(*self.keys, "values.*", "sign")
        )


class TotalsTable(KeyedTable):
    """Per-key sums maintained incrementally from another table's changes.

    The first value column is the key's row count; the key is deleted when it reaches zero.
    """

    def combine(self, existing: Column, incoming: Column) -> Column:
        return F.struct(
            *[existing[name] + incoming[name] for name in self._values.names]
        )

    def is_live(self, values: Column) -> Column:
        return values[self._values.names[0]] != 0

    def add(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply rows of keys, values and ``sign`` to the sums and return this table's changes."""
        sums = [
            F.sum(F.col("sign") * zero_if_null(field.name).cast(field.dataType)).alias(
                field.name
            )
            for field in self._values
        ]
        return self.merge(changes_df.groupBy(*self.keys).agg(*sums), batch_id)


def _filter_by_key_hash(entries_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to a co-partitioned ``keys_df`` on key hash; entries are not shuffled or sorted."""
    return entries_df.join(
        keys_df.select(_HASH_COLUMN).hint("shuffle_hash"), _HASH_COLUMN, "semi"
    )
