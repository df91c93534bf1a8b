"""Key salting to spread the rows of a hot key over many tasks without changing results.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. Most
joins here have an aggregate on one side, and windows are never split, so both need salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.operators.frames import join_null_safe
from scoremill.session import get_shuffle_partitions

# Salt buckets are sized to hold at most 1 / _SALTS_PER_TASK of the average rows per task.
_SALTS_PER_TASK = 4


def find_hot_keys(
    rows: DataFrame, key: str, weight_col: str | None = None
) -> DataFrame:
    """Return the ``_key_hash`` and salt count (``_pieces``) of each key too frequent for one task.

    Each hot key holds more than 1/n of the rows, where n is four times the number of shuffle
    partitions, so there are fewer than n of them and the result can always be broadcast.
    Counting shuffles 8-byte hashes instead of keys; a collision only causes unnecessary salting.
    For pre-aggregated input, ``weight_col`` names the column that holds the row counts.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    total_rows = rows.agg(row_count).scalar()
    num_salts = F.ceil(F.col("count") / total_rows * max_salts).alias("_pieces")
    key_counts = (
        _with_key_hash(rows, key).groupBy("_key_hash").agg(row_count.alias("count"))
    )
    return key_counts.select("_key_hash", num_salts).where(F.col("_pieces") > 1)


def salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    gauge: DataFrame | None = None,
    weight_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both inputs and drop null join keys, which never match.

    A hot key's rows in ``skewed_df`` are distributed over its salts, and its rows in ``other_df``
    are replicated for each salt. Key frequencies are counted in ``gauge``, which defaults to
    ``skewed_df``; pass the underlying table to scan one column instead of evaluating ``skewed_df``
    twice.
    """
    gauge = skewed_df if gauge is None else gauge
    if (
        len(
            {
                rows.schema[key].dataType.simpleString()
                for rows in (skewed_df, other_df, gauge)
            }
        )
        > 1
    ):
        raise TypeError(
            f"{key} needs the same type in all inputs, or equal keys would hash apart"
        )
    hot_keys = F.broadcast(find_hot_keys(gauge, key, weight_col))
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt_count(rows: DataFrame) -> DataFrame:
        return _with_key_hash(rows, key).join(hot_keys, "_key_hash", "left")

    row_salt = F.when(
        num_salts > 1, F.pmod(F.xxhash64(*skewed_df.columns), num_salts)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        with_salt_count(skewed_df).select(*skewed_df.columns, row_salt.alias("_salt")),
        with_salt_count(other_df).select(*other_df.columns, all_salts.alias("_salt")),
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    gauge: DataFrame | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``skewed_df``."""
    skewed_df, other_df = salt_join_inputs(skewed_df, other_df, key, gauge, weight_col)
    return skewed_df.join(other_df, [key, "_salt"]).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add the group aggregates ``totals`` to each row, treating null as a regular key value.

    A window would shuffle a whole group into one task. This broadcasts one row per group instead,
    so ``keys`` must have bounded cardinality. ``rows`` is read twice.
    """
    group_totals = rows.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return join_null_safe(rows, F.broadcast(group_totals), keys, "inner")


def _with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).withColumn("_key_hash", F.xxhash64(key))
