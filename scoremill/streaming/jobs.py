"""Base class for streaming jobs, with support for replaying stored tables as streams."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoremill.session import run_concurrently
from scoremill.sources.files import FileStore, temporary_steps
from scoremill.warehouse.store import Warehouse

REPLAY_BATCHES = 3
# Small row groups let Spark split a file across tasks when a batch has only a few files.
_ROW_GROUP_BYTES = 8 * 2**20


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``streams/<name>`` in the warehouse."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def path(self, table: str) -> str:
        return self.warehouse.path(f"streams/{self.name}/{table}")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations to build the single stream that ``absorb`` processes."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint. By default, process available input and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.spark):
                self.absorb(batch_df, batch_id)

        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def replay(self, *tables: DataFrame) -> DataFrame:
        """Stream whole tables through the job and return its ``result``.

        Input files arrive in batches. The job restarts before the last batch to simulate two
        scheduled runs. The files are written once and kept alongside the checkpoint, so calling
        this again resumes an interrupted replay and adds nothing to a completed one.
        """
        setup_tasks = [
            partial(_LandingFolder, table, self.path(f"replay/{i}"))
            for i, table in enumerate(tables)
        ]
        landing_folders = run_concurrently(self.spark, setup_tasks)
        for num_batches in (REPLAY_BATCHES - 1, REPLAY_BATCHES):
            self.start(
                *[folder.deliver(num_batches) for folder in landing_folders]
            ).awaitTermination()
        return self.result()


class _LandingFolder:
    """A file stream source directory that is populated incrementally with a table's rows."""

    def __init__(self, table: DataFrame, root: str):
        self._spark = table.sparkSession
        self._schema = table.schema
        self._outbox = f"{root}/outbox"
        self._folder = f"{root}/inbox"
        self._files = FileStore(self._spark, root)
        self._files.make_folder(self._folder)
        if not self._files.exists(self._outbox):
            rows_per_batch = math.ceil(table.count() / REPLAY_BATCHES)
            options = {
                "maxRecordsPerFile": rows_per_batch,
                "parquet.block.size": _ROW_GROUP_BYTES,
            }
            with self._files.scratch(root) as temp_dir:
                table.write.options(**options).parquet(f"{temp_dir}/rows")
                self._files.move(f"{temp_dir}/rows", self._outbox)

    def deliver(self, num_batches: int) -> DataFrame:
        """Move in pending files of the first ``num_batches`` batches and return the file stream."""
        pending = self._files.names(self._outbox)
        delivered = self._files.names(self._folder)
        num_files = len(pending) + len(delivered)
        for name in pending[
            : max(num_files * num_batches // REPLAY_BATCHES - len(delivered), 0)
        ]:
            self._files.move(f"{self._outbox}/{name}", f"{self._folder}/{name}")
        reader = self._spark.readStream.schema(self._schema)
        files_per_batch = max(math.ceil(num_files / REPLAY_BATCHES), 1)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._folder
        )
