"""SparkSession setup, shared intermediate storage and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LISTING_JOB_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_INTERMEDIATE_FOLDER: ContextVar[str | None] = ContextVar("steps_folder", default=None)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The daily job alone compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Unlike the default INT96, this encoding has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("scoremill").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # In local mode, one partition per core is enough and file listing is faster on the driver.
        local_defaults = {
            _SHUFFLE_PARTITIONS_KEY: sc.defaultParallelism,
            _LISTING_JOB_THRESHOLD: 10_000,
        }
        for key, value in local_defaults.items():
            if not sc.getConf().contains(key):
                spark.conf.set(key, value)
    return spark


def get_work_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoremill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/scoremill-{sc.applicationId}"


def new_work_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique folder path under ``parent``, which defaults to ``get_work_root(spark)``."""
    return f"{parent or get_work_root(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, for reuse or to truncate lineage.

    The Parquet copy survives executor loss and gives Spark accurate sizes for join planning. It is
    written to ``folder``, which must not exist yet, or by default to a new intermediate folder.
    """
    spark = rows.sparkSession
    folder = folder or new_work_path(spark, "step", _INTERMEDIATE_FOLDER.get())
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def steps_in(folder: str) -> Iterator[None]:
    """Use ``folder`` for intermediate results of this thread and its ``run_concurrently`` jobs."""
    token = _INTERMEDIATE_FOLDER.set(folder)
    try:
        yield
    finally:
        _INTERMEDIATE_FOLDER.reset(token)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in order.

    This lets small jobs use the cores that a large one leaves idle. All jobs finish before the
    first error is raised, so none is still writing when the caller handles it.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]
