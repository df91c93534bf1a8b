"""Read input tables from a data folder.

Each table is either plain Parquet named ``<table>.parquet`` or a warehouse ``StoredTable``,
so every report can run against either an export or a live warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.operators.frames import column_named, create_local_df, union_all
from scoremill.schemas import FEEDS, LOAD_LOG, LOOKUPS, TEXT, Feed, Layout
from scoremill.sources.files import FileStore, broadcast_if_small
from scoremill.sources.tables import StoredTable


class StagingTables(Mapping[Feed, DataFrame]):
    """The five staging tables of a data folder, each opened lazily on first access.

    Tables contain the declared and lineage columns. To include columns added upstream, list them
    per feed in ``extras``, or set ``with_added_columns`` to discover all of them, which reads
    every Parquet footer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extras: Mapping[Feed, Sequence[str]] | None = None,
        with_added_columns: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._extras = extras or {}
        self._widen = with_added_columns
        self._opened: dict[Feed, DataFrame] = {}

    def __getitem__(self, feed: Feed) -> DataFrame:
        if feed not in self._opened:
            schema = feed.staging_schema
            for name in self._extras.get(feed, ()):
                if name not in schema.names:
                    schema.add(name, TEXT)
            path = _locate(self._spark, self._folder, feed.staging_name)
            self._opened[feed] = _open(self._spark, path, schema, self._widen)
        return self._opened[feed]

    def __iter__(self) -> Iterator[Feed]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)


def read_table(spark: SparkSession, folder: str, spec: Layout) -> DataFrame:
    """Read a table's declared columns."""
    return _open(spark, _locate(spark, folder, spec.name), spec.schema)


def read_lookup(spark: SparkSession, folder: str, spec: Layout) -> DataFrame:
    """Read a lookup table for joins, with a broadcast hint if its files are small enough."""
    return broadcast_if_small(read_table(spark, folder, spec))


def read_lookups(spark: SparkSession, folder: str) -> dict[Layout, DataFrame]:
    """Read all four lookup tables with ``read_lookup``."""
    return {spec: read_lookup(spark, folder, spec) for spec in LOOKUPS}


def read_lookup_sources(spark: SparkSession, folder: str) -> dict[Layout, DataFrame]:
    """Read all four lookup tables without broadcast hints, for loading into a warehouse."""
    return {spec: read_table(spark, folder, spec) for spec in LOOKUPS}


def is_export(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists as plain Parquet, which takes precedence on read."""
    return FileStore(spark, folder).exists(f"{folder}/{name}.parquet")


def _locate(spark: SparkSession, folder: str, name: str) -> str:
    if is_export(spark, folder, name):
        return f"{folder}/{name}.parquet"
    fs = FileStore(spark, folder)
    # A warehouse table that has never been loaded is treated as empty rather than missing.
    if fs.exists(f"{folder}/{name}") or fs.exists(f"{folder}/{LOAD_LOG.name}"):
        return f"{folder}/{name}"
    raise FileNotFoundError(f"no table {name} in {folder}")


def _open(
    spark: SparkSession, path: str, schema: StructType, merge_schema: bool = False
) -> DataFrame:
    """Read the ``schema`` columns (null if missing), plus all others if ``merge_schema`` is set."""
    if not path.endswith(".parquet"):
        df = StoredTable(spark, path, schema).read()
    elif merge_schema:
        df = spark.read.parquet(path, mergeSchema=True)
    else:
        return spark.read.schema(schema).parquet(path)
    df = union_all([create_local_df(spark, [], schema), df])
    return df if merge_schema else df.select(*map(column_named, schema.names))
