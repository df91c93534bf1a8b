"""Approximate distinct counts, quantiles and heavy hitters using fixed-size, mergeable sketches.

The grouping keys have low cardinality, and every task builds a sketch per group. Sketches are
merged in two stages, first within salt buckets and then across them, so that no single reducer
receives the sketches from all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.calendar import date_range, month_start
from scoremill.operators.frames import add_pushdown_barrier
from scoremill.operators.skew import salted_join
from scoremill.schemas import INTEGER, MONEY, MONEY_TOTAL, RUN_DATE, TRANSACTIONS
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.current import current
from scoremill.warehouse.outcomes import map_accounts_to_applications, with_application
from scoremill.warehouse.store import Warehouse

# 2**15 HyperLogLog registers: at most 32 KiB per day, with a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# A KLL sketch of this size has a rank error of about 0.04% and uses roughly 200 KiB.
_KLL_K = 8192
_NUM_SALT_BUCKETS = 256


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return the staged row count and a HyperLogLog ``sketch`` of account IDs per run date."""
    # Hash the ID first, because the sketch would otherwise treat an empty string as null.
    account_hash = F.when(F.col("account_id").isNotNull(), F.xxhash64("account_id"))
    partials = _build_salted_sketches(
        transactions, [RUN_DATE], F.hll_sketch_agg(account_hash, _HLL_LG_CONFIG_K)
    )
    return partials.agg(
        F.sum("rows").alias("staged_rows"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_accounts(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct accounts per run date and trailing window using only daily sketches."""
    window_ends = date_range("day", F.date_add("day", window_days))
    is_last_day = F.col("day") == F.col(RUN_DATE)
    return (
        sketches.withColumnRenamed(RUN_DATE, "day")
        .withColumn("accounts", F.hll_sketch_estimate("sketch"))
        .withColumn(RUN_DATE, F.explode(window_ends))
        .groupBy(RUN_DATE)
        .agg(
            F.max(F.when(is_last_day, F.col("staged_rows"))).alias("staged_rows"),
            F.max(F.when(is_last_day, F.col("accounts"))).alias("day_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_accounts"),
        )
        .dropna(subset="staged_rows")
    )


def amount_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of ``amount`` per group, without interpolation.

    The sketch stores integer cents because doubles lose precision for very large amounts.
    """
    sketch = F.kll_sketch_agg_bigint((F.col("amount") * 100).cast(INTEGER), _KLL_K)
    cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    quantiles = F.map_from_arrays(F.lit(list(percentiles)).cast("array<long>"), cents)
    return (
        _build_salted_sketches(
            add_pushdown_barrier(df.select(*group_cols, "amount")).dropna(
                subset="amount"
            ),
            group_cols,
            sketch,
        )
        .agg(
            F.sum("rows").alias("amount_count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select(
            *group_cols,
            F.explode(quantiles).alias("percentile", "cents"),
            "amount_count",
        )
        .withColumn("amount", (F.col("cents").cast(MONEY_TOTAL) / 100).cast(MONEY))
        .drop("cents")
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find all accounts with more than ``share`` of a month's rows.

    Accounts below ``share / 2`` are never returned. The frequent-items sketch tracks enough
    accounts to keep its error below ``share / 4``, and the filter threshold is the midpoint of
    the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("account_id"), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_accounts = F.call_function("approx_top_k_estimate", merged, F.lit(top_k))
    df = transactions.select(
        month_start(RUN_DATE).alias("run_month"), "account_id"
    ).dropna()
    return (
        _build_salted_sketches(df, ["run_month"], sketch)
        .agg(top_accounts.alias("top"), F.sum("rows").alias("month_rows"))
        .select(
            "run_month",
            F.inline("top").alias("account_id", "estimated_rows"),
            "month_rows",
        )
        .where(F.col("estimated_rows") >= 0.75 * share * F.col("month_rows"))
    )


def _build_salted_sketches(
    df: DataFrame, group_cols: Sequence[str], sketch: Column
) -> GroupedData:
    """Build a partial sketch and row count per group and salt bucket, regrouped for merging."""
    salted = df.withColumn("_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *group_cols, "_lane"
    )
    return salted.agg(sketch.alias("sketch"), F.count("*").alias("rows")).groupBy(
        *group_cols
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate daily and trailing 30-day active accounts."""
    sketches = daily_account_sketches(StagingTables(spark, data_dir)[TRANSACTIONS])
    return estimate_active_accounts(
        Warehouse(spark, out_dir).save("account_sketches", sketches)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles per scorecard and product."""
    staged = StagingTables(spark, data_dir)
    group_cols = ["scorecard_version", "product"]
    accounts = with_application(
        map_accounts_to_applications(staged), staged, group_cols
    ).select("account_id", *group_cols)
    purchases = current(staged[TRANSACTIONS], TRANSACTIONS)
    amounts = purchases.select("transaction_id", "account_id", "amount")
    return amount_quantiles(
        salted_join(amounts, accounts, "account_id", staged[TRANSACTIONS]), group_cols
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter accounts in the transaction feed using bounded memory."""
    return find_heavy_hitter_accounts(StagingTables(spark, data_dir)[TRANSACTIONS])
