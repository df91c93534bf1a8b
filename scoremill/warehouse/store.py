"""Storage paths and accessors for warehouse tables and reports."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.schemas import FACT, FEEDS, Feed, FeedTables, Layout
from scoremill.session import run_concurrently, new_work_path
from scoremill.sources.files import FileStore
from scoremill.sources.tables import DatePartitionedTable, MergeOnReadTable, StoredTable


class Warehouse:
    """Tables stored under ``root``, which defaults to a new path in the work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_path(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_edition(self, name: str) -> str:
        """Return a timestamped path for the next version of an output, such as a model."""
        return self.path(f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def latest_edition(self, name: str) -> str:
        versions = FileStore(self.spark, self.root).names(self.path(name))
        if not versions:
            raise FileNotFoundError(f"nothing has been saved in {self.path(name)}")
        return self.path(f"{name}/{versions[-1]}")

    def table(self, spec: Layout) -> StoredTable:
        return StoredTable(self.spark, self.path(spec.name), spec.schema)

    def staging(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(feed.staging_name), feed.staging_schema
        )

    def clean(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(feed.clean_name), feed.clean_schema
        )

    def fact(self, name: str = FACT.name) -> MergeOnReadTable:
        """Return the fact table or a named copy. ``name`` must not belong to a non-fact table."""
        table = MergeOnReadTable(self.spark, self.path(name), FACT.schema, FACT.key)
        if not re.fullmatch(r"[A-Za-z]\w*", name) or table.schema.names != FACT.columns:
            raise ValueError(f"the fact cannot be saved as {name!r}")
        return table

    def read_staging(self) -> FeedTables:
        return self._read_feeds(self.staging)

    def read_clean(self) -> FeedTables:
        return self._read_feeds(self.clean)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = StoredTable(self.spark, self.path(name), df.schema.toNullable())
        table.replace(df)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Tables that support upserts are read through their own class."""
        table = StoredTable(self.spark, self.path(name), StructType())
        if not table.schema:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return (self.fact(name) if table.schema.names == FACT.columns else table).read()

    def _read_feeds(
        self, get_table: Callable[[Feed], DatePartitionedTable]
    ) -> FeedTables:
        """Open all feed tables concurrently, since each one requires a file listing."""
        return dict(
            zip(
                FEEDS,
                run_concurrently(self.spark, [get_table(feed).read for feed in FEEDS]),
            )
        )
