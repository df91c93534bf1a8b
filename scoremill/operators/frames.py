"""Small helpers for building, combining and expanding DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BROADCAST_ROWS = 500_000
_COPIES_PER_BLOCK = 4096


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, such as a list of files.

    Using Arrow avoids starting a Python worker and gives the planner the exact size.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Collection[Sequence], schema: StructType
) -> DataFrame:
    """Create a lookup table with ``create_local_df``, adding a broadcast hint unless it is too large."""
    df = create_local_df(spark, rows, schema)
    return F.broadcast(df) if len(rows) <= _MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def prepend_literal_columns(rows: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns that identify the source of ``rows``."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.drop(*keys).columns]
    )


def column_named(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the named columns with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in on]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    re-parse every date and amount for each predicate that references them.
    """
    return rows.select(F.inline(F.array(F.struct(*map(column_named, rows.columns)))))


def repeat_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), exploding in blocks to limit array size."""
    block_starts = F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_BLOCK))
    block = F.sequence(
        "_block", F.least(F.col("_block") + (_COPIES_PER_BLOCK - 1), copies)
    )
    return (
        rows.withColumn("_block", F.explode(block_starts))
        .withColumn("_copy", F.explode(block))
        .drop("_block", "_copy")
    )
