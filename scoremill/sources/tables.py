"""Parquet tables with atomic writes.

Overwriting Parquet in place loses data if the job fails mid-commit, and Spark's dynamic
partition overwrite cannot empty a partition. Instead, each write goes to a new folder and is
then committed by publishing a small JSON manifest of the table's current folders. Files are never
deleted, so previously opened DataFrames remain valid. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scoremill.operators.frames import column_named, create_local_df, union_all
from scoremill.operators.sieve import split_by_bloom_filter
from scoremill.operators.skew import salted_join
from scoremill.schemas import RUN_DATE, TEXT
from scoremill.session import get_shuffle_partitions
from scoremill.sources.files import FileStore

VERSION_COLUMN = "_version"
# A union of bucketed tables preserves bucketing only if the bucket column is renamed beforehand.
_BUCKET_KEY = "_bucket_key"


@dataclass(frozen=True)
class Commit:
    """A table snapshot after one write. ``batch`` is the ID of the last committed micro-batch.

    For derived date partitions, ``built_from`` records the source version: either the source
    table's commit number or a checksum.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batch: int | None = None
    built_from: dict[str, int] = field(default_factory=dict)
    buckets: int | None = None

    def includes(self, batch: int | None) -> bool:
        """Return whether ``batch`` is already committed and being replayed after a restart."""
        if batch is None or self.batch is None:
            return False
        if batch < self.batch:
            raise ValueError(
                f"got batch {batch} after {self.batch}: the stream lost its progress"
            )
        return batch == self.batch


class StoredTable:
    """A table that supports append and overwrite. It starts out empty, with the given ``schema``.

    After ``compact_after`` appends, the next append first compacts them into one version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_after: float = 256,
    ):
        self.spark = spark
        self.path = path
        self.compact_after = compact_after
        self._declared = schema
        self._files = FileStore(spark, path)

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added through schema evolution."""
        return self._schema(self.last_commit())

    def last_commit(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._commit_path(number))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )
        if not latest:
            return Commit()
        return Commit(**json.loads(self._files.read_text(self._commit_path(latest))))

    def versions(self) -> list[str]:
        """Return the ``_version`` of each write in the current snapshot, oldest first."""
        version_dirs = {folder.split("/")[0] for folder in self.last_commit().folders}
        return sorted(name.removeprefix(f"{VERSION_COLUMN}=") for name in version_dirs)

    def sizes(self) -> list[int]:
        """Return the size in bytes of each folder in the current snapshot."""
        return [
            self._files.size(f"{self.path}/{name}")
            for name in self.last_commit().folders
        ]

    def read(self) -> DataFrame:
        return self.read_versioned().drop(VERSION_COLUMN)

    def read_versioned(self, skip: int = 0) -> DataFrame:
        """Read all but the first ``skip`` folders, with a ``_version`` sortable by write order."""
        commit = self.last_commit()
        return self._scan(commit, commit.folders[skip:])

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. New columns are added to the schema.

        Passing a streaming ``batch`` ID makes the append idempotent: replaying that batch writes
        nothing and returns the originally stored rows.
        """
        commit = self.last_commit()
        if not commit.includes(batch):
            if self._compact(commit):
                commit = self.last_commit()
            commit = self._commit(
                commit, df, commit.folders + self._write(commit, df), batch
            )
        prefix = _version_prefix(commit.number)
        new_folders = [folder for folder in commit.folders if folder.startswith(prefix)]
        return self._scan(commit, new_folders).drop(VERSION_COLUMN)

    def replace(self, df: DataFrame, num_retained: int = 0) -> None:
        """Overwrite the table with ``df``, preserving its first ``num_retained`` folders."""
        prev_commit = self.last_commit()
        self._commit(
            prev_commit,
            df,
            prev_commit.folders[:num_retained] + self._write(prev_commit, df),
        )

    def superseded_folders(self) -> list[str]:
        """Return folders the table no longer references, which a retention policy may delete."""
        commit = self.last_commit()
        # Exclude any in-progress write, which uses the next commit number.
        next_prefix = _version_prefix(commit.number + 1)
        unreferenced = []
        for version_dir in (
            name
            for name in self._files.names(self.path)
            if VERSION_COLUMN < name < next_prefix
        ):
            if not any(folder.startswith(version_dir) for folder in commit.folders):
                unreferenced.append(version_dir)
            elif version_dir not in commit.folders:
                partitions = {
                    f"{version_dir}/{name}"
                    for name in self._files.names(f"{self.path}/{version_dir}")
                }
                unreferenced += sorted(partitions.difference(commit.folders))
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _buckets(self, commit: Commit) -> int | None:
        return commit.buckets

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _compact(self, commit: Commit) -> bool:
        if should_compact := len(commit.folders) >= self.compact_after:
            self.replace(self.read())
        return should_compact

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(commit.schema) if commit.schema else self._declared

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema(commit), StructField(VERSION_COLUMN, TEXT)])
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*map(column_named, schema.names))

    def _write(self, prev_commit: Commit, df: DataFrame) -> list[str]:
        folder = _next_version_folder(prev_commit)
        df.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _commit(
        self,
        prev_commit: Commit,
        df: DataFrame,
        folders: list[str],
        batch: int | None = None,
        built_from: dict[str, int] | None = None,
    ) -> Commit:
        prev_schema = self._schema(prev_commit)
        new_fields = [
            col for col in df.schema.toNullable() if col.name not in prev_schema.names
        ]
        commit = Commit(
            number=prev_commit.number + 1,
            schema=StructType([*prev_schema, *new_fields]).jsonValue(),
            folders=folders,
            batch=prev_commit.batch if batch is None else batch,
            built_from=built_from or {},
            buckets=self._buckets(prev_commit),
        )
        temp_path = f"{self.path}/_commits/_{uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(commit)))
        self._files.move(temp_path, self._commit_path(commit.number))
        return commit


class BucketedTable(StoredTable):
    """A table bucketed by ``bucket_col``, so joins and aggregations on it avoid a shuffle.

    The column must be a 64-bit integer. The bucket count is fixed by the first write and defaults
    to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_col: str,
        buckets: int | None = None,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, compact_after=float("inf"))
        self._column = bucket_col
        self._first_buckets = buckets
        self._sorted_by = sorted_by
        self._opened: dict[str, DataFrame] = {}

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing."""
        return df.repartition(self._buckets(self.last_commit()), self._column)

    def _buckets(self, commit: Commit) -> int:
        return (
            commit.buckets or self._first_buckets or get_shuffle_partitions(self.spark)
        )

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return super()._scan(commit, folders)
        self._opened = {
            name: df for name, df in self._opened.items() if name in commit.folders
        }
        for folder in set(folders).difference(self._opened):
            self._opened[folder] = self._open(commit, folder)
        return union_all(self._opened[folder] for folder in folders)

    def _open(self, commit: Commit, folder: str) -> DataFrame:
        data_schema = StructType(
            [col for col in self._schema(commit) if col.name != self._column]
        )
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_BUCKET_KEY} BIGINT, {data_schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({_BUCKET_KEY}) INTO {commit.buckets} BUCKETS LOCATION :path",
                {"path": self._files.qualified(f"{self.path}/{folder}")},
            )
            df = self.spark.table(name).withColumnRenamed(_BUCKET_KEY, self._column)
            return df.withColumn(
                VERSION_COLUMN, F.lit(folder.removeprefix(f"{VERSION_COLUMN}="))
            )

    def _write(self, prev_commit: Commit, df: DataFrame) -> list[str]:
        folder = _next_version_folder(prev_commit)
        buckets = self._buckets(prev_commit)
        output_df = df.withColumnRenamed(self._column, _BUCKET_KEY)
        writer = output_df.write.bucketBy(buckets, _BUCKET_KEY).sortBy(
            *self._sorted_by, _BUCKET_KEY
        )
        with self._catalog_name() as name:
            writer.saveAsTable(
                name, "parquet", path=self._files.qualified(f"{self.path}/{folder}")
            )
        return [folder]

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog table. Dropping an external table preserves its files.
        """
        name = f"scoremill_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


class DatePartitionedTable(StoredTable):
    """A date-partitioned table whose partitions can be read and overwritten individually."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str = RUN_DATE,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._dated_by = partition_col
        self._sorted_by = sorted_by

    def dates(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return sorted(
            {_parse_partition_date(folder) for folder in self.last_commit().folders}
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in other partitions."""
        commit = self.last_commit()
        folders = [
            folder
            for folder in commit.folders
            if _parse_partition_date(folder) in dates
        ]
        return self._scan(commit, folders).drop(VERSION_COLUMN)

    def dates_in_step_with(self, source: DatePartitionedTable) -> set[date]:
        """Return dates built from ``source`` whose source partitions have had no writes since."""
        built_from = self.last_commit().built_from
        source_versions = {
            _parse_partition_date(f): _parse_version_number(f)
            for f in sorted(source.last_commit().folders)
        }
        return {
            day
            for day, version in source_versions.items()
            if built_from.get(str(day), 0) >= version
        }

    def dates_changed_since(self, commit: Commit) -> set[date]:
        """Return dates whose files changed since ``commit``; all other partitions are unchanged."""
        return set(
            map(
                _parse_partition_date,
                set(commit.folders) ^ set(self.last_commit().folders),
            )
        )

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[date] | None = None,
        built_from: int | Mapping[date, int] = 0,
        arranged: bool = False,
    ) -> set[date]:
        """Overwrite the partitions for ``dates`` with ``df`` and return the dates in ``df``.

        ``dates`` defaults to the dates in ``df``. A listed date with no rows is emptied, and other
        partitions are untouched. ``built_from`` is the source version (see ``Commit``), either one
        value or one per date. Set ``arranged`` to skip the shuffle if ``df`` is already
        partitioned by date.
        """
        if not arranged and (dates is None or len(dates) > 1):
            # Rebalance to write small partitions as one file and split large ones across tasks.
            df = df.hint("rebalance", self._dated_by)
        prev_commit = self.last_commit()
        new_folders = self._write(prev_commit, df)
        written_dates = {_parse_partition_date(folder) for folder in new_folders}
        target_dates = written_dates if dates is None else set(dates)
        if unexpected_dates := written_dates - target_dates:
            raise ValueError(
                f"rows of {min(unexpected_dates)} are outside the dates being replaced"
            )
        retained_folders = [
            f
            for f in prev_commit.folders
            if _parse_partition_date(f) not in target_dates
        ]
        if isinstance(built_from, int):
            built_from = dict.fromkeys(target_dates, built_from)
        source_versions = prev_commit.built_from | {
            str(day): built_from[day] for day in sorted(target_dates)
        }
        self._commit(
            prev_commit, df, retained_folders + new_folders, built_from=source_versions
        )
        return written_dates

    def _compact(self, commit: Commit) -> bool:
        append_counts = Counter(map(_parse_partition_date, commit.folders))
        if dates_to_compact := [
            day for day in append_counts if append_counts[day] >= self.compact_after
        ]:
            self.replace_dates(self.read_dates(dates_to_compact), dates_to_compact)
        return bool(dates_to_compact)

    def _write(self, prev_commit: Commit, df: DataFrame) -> list[str]:
        folder = _next_version_folder(prev_commit)
        target = f"{self.path}/{folder}"
        sorted_df = df.sortWithinPartitions(self._dated_by, *self._sorted_by)
        # These tables consist mostly of IDs, which Spark's default codec compresses poorly.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        sorted_df.write.partitionBy(self._dated_by).parquet(target, compression=codec)
        return [f"{folder}/{name}" for name in self._files.names(target)]


class MergeOnReadTable(DatePartitionedTable):
    """A partitioned table where appends supersede all earlier rows with the same ``key`` and date.

    Updates write only the rows of the changed keys. A partition's patches are compacted once they
    reach a threshold; until then, reads shuffle only the rows of the patched keys.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema, sorted_by=[key])
        self.compact_after = 16
        self._keys = [key, self._dated_by]

    def patch(self, df: DataFrame) -> None:
        self.append(df.hint("rebalance", self._dated_by))

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        base_folders = {
            _parse_partition_date(folder): folder
            for folder in sorted(folders, reverse=True)
        }
        df = super()._scan(commit, folders)
        patch_folders = set(folders).difference(base_folders.values())
        if not patch_folders:
            return df
        candidates_df, unpatched_df = split_by_bloom_filter(
            df, super()._scan(commit, sorted(patch_folders)).select(*self._keys)
        )
        candidates_df = candidates_df.withColumn("_key", F.struct(*self._keys))
        key_stats_df = candidates_df.groupBy("_key").agg(
            F.max(VERSION_COLUMN).alias("_newest"), F.count("*").alias("_rows")
        )
        joined_df = salted_join(
            candidates_df, key_stats_df, "_key", key_stats_df, "_rows"
        )
        return unpatched_df.union(
            joined_df.where(F.col(VERSION_COLUMN) == F.col("_newest")).select(
                df.columns
            )
        )


def _version_prefix(number: int) -> str:
    return f"{VERSION_COLUMN}={number:010d}-"


def _next_version_folder(prev_commit: Commit) -> str:
    """Return the next folder name; a random suffix avoids collisions with failed attempts."""
    return _version_prefix(prev_commit.number + 1) + uuid4().hex[:8]


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix(f"{VERSION_COLUMN}=").partition("-")[0])


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
