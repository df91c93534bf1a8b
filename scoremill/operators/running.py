"""Ordered window calculations over groups that may be too large for one task.

Rows are range-partitioned by key and sort order, so a hot key spans many partitions. Each partition
receives a small summary of the preceding partitions and is then processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import add_up, union_all
from scoremill.session import materialize


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each key. ``order`` must have no ties."""
    partitioned_df = _partition_by_range(df, key, order)
    previous_partition_value = F.lag(value).over(
        Window.partitionBy(key).orderBy("_slice")
    )
    boundary_df = (
        partitioned_df.groupBy(key, "_slice")
        .agg(F.max_by(value, F.struct(*order)).alias(value))
        .withColumn(value, previous_partition_value)
        .where(F.col(value).isNotNull())
    )
    boundary_first_window = Window.partitionBy(key, "_slice").orderBy(
        F.asc_nulls_first("_own"), *order
    )
    return (
        union_all([partitioned_df.withColumn("_own", F.lit(True)), boundary_df])
        .withColumn("previous", F.lag(value).over(boundary_first_window))
        .where("_own")
        .drop("_own", "_slice")
    )


def with_running_sums(
    df: DataFrame, key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the sum ``<column>_total`` per key.

    Keys must not be null, and ``order`` must have no ties.
    """
    partitioned_df = _partition_by_range(df, key, [order])
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = add_up(
        partitioned_df.select(key, "_slice", *columns), [key, "_slice"]
    ).select(
        key,
        "_slice",
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in columns
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_total") for name in columns],
    )
    partition_window = Window.partitionBy(key, "_slice").orderBy(order)
    sums = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(partition_window)
        for c in columns
    }
    return (
        partitioned_df.join(offsets, [key, "_slice"]).withColumns(sums).drop("_slice")
    )


def allocate_credits_fifo(
    debits: DataFrame, credits: DataFrame, key: str, order: Sequence[str], time: str
) -> DataFrame:
    """Apply each key's credits to its debits, first in, first out.

    Both inputs must have a positive ``amount``. ``order`` must sort a key's debits without ties, and
    ``time`` names the time column of the credits. Adds ``running_total`` (including the current
    debit), ``credit_total`` (all credits for the key) and ``covered_at`` (the earliest time at which
    cumulative credits reach the running total, or null) to each debit.
    """
    partitioned_df = _partition_by_range(debits, key, order)
    offsets = _compute_partition_offsets(partitioned_df, credits, key, time)
    combined_df = union_all([partitioned_df.withColumn("_debit", F.lit(True)), offsets])

    partition_window = Window.partitionBy(key, "_slice")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_first_window = running_window.orderBy(
        F.col("_debit").asc_nulls_first(), *order
    )
    totals = combined_df.withColumns(
        {
            "running_total": F.max("_brought_forward").over(offsets_first_window)
            + F.sum("amount").over(offsets_first_window),
            "credit_total": zero_if_null(F.max("_level").over(offsets_first_window)),
        }
    )
    descending_window = running_window.orderBy(
        F.coalesce("_level", "running_total").desc(), F.col("_debit").asc_nulls_first()
    )
    return (
        totals.withColumn("covered_at", F.min("_reached_at").over(descending_window))
        .where("_debit")
        .select(*debits.columns, "running_total", "credit_total", "covered_at")
    )


def _partition_by_range(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``.

    The result is materialised because re-evaluation could sample different range boundaries.
    """
    partitioned_df = df.repartitionByRange(key, *order)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _compute_partition_offsets(
    partitioned_df: DataFrame, credits: DataFrame, key: str, time: str
) -> DataFrame:
    """Return the preceding debit total and the cumulative credits over time, per key and partition."""
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    debit_offsets = (
        partitioned_df.groupBy(key, "_slice")
        .agg(F.sum("amount").alias("amount"))
        .select(
            key,
            "_slice",
            zero_if_null(F.sum("amount").over(preceding_window)).alias(
                "_brought_forward"
            ),
        )
    )
    running_sum = F.sum("amount").over(key_window.orderBy("_reached_at"))
    cumulative_credits = (
        credits.groupBy(key, F.col(time).alias("_reached_at"))
        .agg(F.sum("amount").alias("amount"))
        .select(key, "_reached_at", running_sum.alias("_level"))
    )
    return debit_offsets.join(cumulative_credits, key, "left")
