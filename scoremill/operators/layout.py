"""Partitioning of DataFrames for writes by run date, with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.operators.sieve import split_duplicate_candidates
from scoremill.schemas import RUN_DATE

# Rebalance only if the output file count would exceed the combined budget from these two settings.
_FILES_PER_DATE = 16
_ROWS_PER_FILE = 100_000


def partition_by_date(source_df: DataFrame) -> DataFrame:
    """Cluster each run date into a few partitions. Rows already in load order need no shuffle."""
    return (
        source_df if _is_clustered_by_date(source_df) else _rebalance_by_date(source_df)
    )


def deduplicate_by_date(
    source_df: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate on ``key`` and run date using ``merge``, partitioned as in ``partition_by_date``.

    Only potential duplicates are shuffled by key and then back by date. Unique rows go through
    ``convert``, which must return the same result as ``merge`` for a key with a single row.
    """
    candidates_df, unique_df = split_duplicate_candidates(source_df, [key, RUN_DATE])
    if _is_clustered_by_date(source_df):
        return _rebalance_by_date(merge(candidates_df)).unionByName(convert(unique_df))
    return _rebalance_by_date(merge(candidates_df).unionByName(convert(unique_df)))


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", RUN_DATE)


def _is_clustered_by_date(source_df: DataFrame) -> bool:
    """Check whether one file per task and date fits the file budget. Reads only the date column."""
    rows_per_file = (
        source_df.withColumn("_task", F.spark_partition_id())
        .groupBy("_task", RUN_DATE)
        .count()
    )
    max_files = _FILES_PER_DATE + F.sum("count") / _ROWS_PER_FILE
    excess_files = (
        rows_per_file.groupBy(RUN_DATE).agg(F.count("*") - max_files).collect()
    )
    return sum(count for _, count in excess_files) <= 0
