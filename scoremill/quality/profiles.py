"""Feed profiling: column statistics, cast losses and schema drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from scoremill.functions.calendar import month_start
from scoremill.functions.collections import to_named_map
from scoremill.functions.parsing import strict_number, parse_as_type
from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import (
    column_named,
    prepend_literal_columns,
    create_local_df,
    union_all,
)
from scoremill.schemas import (
    DATE,
    INTEGER,
    DOUBLE,
    RUN_DATE,
    TEXT,
    Feed,
    FeedTables,
    build_schema,
)
from scoremill.sources.archive import read_archive
from scoremill.sources.drops import Drops
from scoremill.sources.inputs import StagingTables

_WIDE_DECIMAL = DecimalType(38, 18)


def profile_columns(staged: FeedTables) -> DataFrame:
    """Compute monthly null and distinct counts, length range and mode for each data column."""
    keys = ["table_name", "column_name", "run_month"]
    unpivoted_df = union_all(
        _unpivot_columns(
            df, feed, [name for name in df.columns if not name.startswith("_")]
        )
        for feed, df in staged.items()
    ).withColumn("run_month", month_start(RUN_DATE))
    value, count = F.col("value"), F.col("count")
    mode_sort_key = F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    return (
        unpivoted_df.groupBy(*keys, value)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("row_count"),
            zero_if_null(F.sum(F.when(value.isNull(), count))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).cast(INTEGER).alias("min_length"),
            F.max(F.length(value)).cast(INTEGER).alias("max_length"),
            F.min(mode_sort_key)["value"].alias("top_value"),
            zero_if_null(-F.min(mode_sort_key)["rarity"]).alias("top_count"),
        )
    )


def count_cast_losses(staged: FeedTables) -> DataFrame:
    """Count the values that casting keeps, alters, zeroes or nulls in each non-string column.

    Raw values are aggregated first, so each distinct string is parsed only once.
    """

    def classify_feed_values(feed: Feed) -> DataFrame:
        column_types = {
            name: dtype for name, dtype in feed.types.items() if dtype != TEXT
        }
        outcomes = [
            F.when(
                F.col("column_name") == name,
                _classify_cast_outcome(F.col("value"), dtype),
            )
            for name, dtype in column_types.items()
        ]
        unpivoted_df = _unpivot_columns(staged[feed], feed, list(column_types))
        value_counts_df = unpivoted_df.groupBy(
            "table_name", "column_name", "value"
        ).count()
        return value_counts_df.withColumn("outcome", F.coalesce(*outcomes))

    return (
        union_all(map(classify_feed_values, staged))
        .groupBy("table_name", "column_name", "outcome")
        .agg(F.sum("count").alias("value_count"), F.min("value").alias("example"))
    )


def detect_schema_drift(drops: Drops) -> DataFrame:
    """Report the run date range, drop counts and populated value count per file and column."""
    presence_rows, populated_count_dfs = [], []
    for file_name in drops.file_names:
        headers = drops.columns_by_drop(file_name)
        dates_by_column = defaultdict(list)
        for drop, columns in headers.items():
            for name in columns:
                dates_by_column[name].append(drop.run_date)
        presence_rows += [
            (
                file_name,
                name,
                min(dates),
                max(dates),
                len(dates),
                len(headers) - len(dates),
            )
            for name, dates in dates_by_column.items()
        ]
        if dates_by_column:
            populated_count_dfs.append(
                _count_populated_values(drops, file_name, list(dates_by_column))
            )

    column_types = {
        "file_name": TEXT,
        "column_name": TEXT,
        "first_run_date": DATE,
        "last_run_date": DATE,
        "drops_with": INTEGER,
        "drops_without": INTEGER,
    }
    report_df = create_local_df(drops.spark, presence_rows, build_schema(column_types))
    if not populated_count_dfs:
        return report_df.withColumn("filled_values", F.lit(0).cast(INTEGER))
    return report_df.join(union_all(populated_count_dfs), ["file_name", "column_name"])


def _unpivot_columns(df: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot(
        RUN_DATE, list(map(column_named, columns)), "column_name", "value"
    )
    return prepend_literal_columns(unpivoted_df, table_name=feed.name)


def _classify_cast_outcome(text: Column, dtype: DataType) -> Column:
    parsed = parse_as_type(text, dtype)
    null_outcome = F.when(text.isNull(), "missing").when(parsed.isNull(), "nulled")
    if dtype == DATE:
        return null_outcome.otherwise("kept")
    # Compare as both types: doubles lose precision on large numbers, decimals on very small ones.
    is_lossless = F.when(
        strict_number(text) == parsed.cast(DOUBLE),
        (parsed == 0)
        | (strict_number(text, _WIDE_DECIMAL) == parsed.cast(_WIDE_DECIMAL)),
    )
    return (
        null_outcome.when(is_lossless, "kept")
        .when(parsed == 0, "zeroed")
        .otherwise("altered")
    )


def _count_populated_values(
    drops: Drops, file_name: str, columns: list[str]
) -> DataFrame:
    aliases = {name: f"slot_{i}" for i, name in enumerate(columns)}
    counts = to_named_map(
        {name: F.count(alias) for name, alias in aliases.items()}, INTEGER
    )
    counts_df = drops.records(file_name, aliases).agg(counts.alias("counts"))
    return prepend_literal_columns(
        counts_df.select(F.explode("counts").alias("column_name", "filled_values")),
        file_name=file_name,
    )


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column by month, to help define quality rules and detect drift."""
    return profile_columns(StagingTables(spark, data_dir, with_added_columns=True))


def dq_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often casting silently turns staged strings into zero, another number or null."""
    return count_cast_losses(StagingTables(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and in how many drops each file's columns appeared, with populated counts."""
    return detect_schema_drift(read_archive(spark, data_dir))
