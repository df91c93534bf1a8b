"""Daily account balances and allocation of payments to purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import money_total
from scoremill.operators.frames import add_up, add_pushdown_barrier, union_all
from scoremill.operators.running import allocate_credits_fifo
from scoremill.schemas import MONEY, PAYMENTS, TRANSACTIONS, Feed, FeedTables
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import current


def get_spend_and_payment_totals(staged: FeedTables) -> DataFrame:
    """Sum ``spend`` and ``paid`` per account over current records, regardless of date or sign."""
    movements = union_all(
        current(staged[feed], feed).select("account_id", F.col("amount").alias(name))
        for feed, name in ((TRANSACTIONS, "spend"), (PAYMENTS, "paid"))
    )
    return add_up(movements, ["account_id"])


def amount_owed() -> Column:
    """Return ``spend`` minus ``paid``, floored at zero."""
    return F.greatest(money_total("spend") - money_total("paid"), F.lit(0))


def get_valid_movements(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Union purchases and payments, dropping rows with a null account ID or amount.

    The result has ``account_id``, ``activity_date``, ``spend`` and ``paid`` columns.
    """
    movements = union_all(
        df.select(
            "account_id",
            F.col(feed.event_date).alias("activity_date"),
            F.col("amount").alias(name),
        )
        for df, feed, name in (
            (purchases, TRANSACTIONS, "spend"),
            (payments, PAYMENTS, "paid"),
        )
    )
    return (
        add_pushdown_barrier(movements)
        .dropna(subset="account_id")
        .dropna(subset=["spend", "paid"], how="all")
    )


def daily_balances(
    purchases: DataFrame, payments: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute daily totals, the running balance and rolling totals per account and activity date.

    Rows are pre-aggregated by day, so each window partition has at most one row per date, even for
    high-volume accounts.
    """
    keys = ["account_id", "activity_date"]
    daily_totals = (
        get_valid_movements(purchases, payments)
        .dropna(subset="activity_date")
        .groupBy(*keys)
        .agg(*[money_total(F.sum(name)).alias(name) for name in ("spend", "paid")])
    )
    running_window = Window.partitionBy("account_id").orderBy(
        F.unix_date("activity_date")
    )
    trailing_window = running_window.rangeBetween(-window_days, Window.currentRow)
    return daily_totals.select(
        *keys,
        "spend",
        "paid",
        money_total(F.sum(F.col("spend") - F.col("paid")).over(running_window)).alias(
            "balance"
        ),
        money_total(F.sum("spend").over(trailing_window)).alias(
            f"spend_{window_days}d"
        ),
        money_total(F.sum("paid").over(trailing_window)).alias(f"paid_{window_days}d"),
    )


def allocate_repayments(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each dated, positive purchase with its FIFO settlement date and unpaid amount."""

    def filter_valid(df: DataFrame, feed: Feed) -> DataFrame:
        return (
            add_pushdown_barrier(df.select(*feed.columns))
            .dropna()
            .where(F.col("amount") > 0)
        )

    allocations = allocate_credits_fifo(
        filter_valid(purchases, TRANSACTIONS),
        filter_valid(payments, PAYMENTS),
        key="account_id",
        order=["transaction_date", "transaction_id"],
        time="payment_date",
    )
    settled_date = F.when(
        F.col("covered_at").isNotNull(), F.greatest("covered_at", "transaction_date")
    )
    shortfall = F.greatest(F.col("running_total") - F.col("credit_total"), F.lit(0))
    return allocations.select(
        *TRANSACTIONS.columns,
        settled_date.alias("settled_date"),
        F.least(shortfall, "amount").cast(MONEY).alias("unpaid_amount"),
    )


def load_purchases_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the current version of each purchase and payment from ``data_dir``."""
    staged = read_source_tables(spark, data_dir)
    return current(staged[TRANSACTIONS], TRANSACTIONS), current(
        staged[PAYMENTS], PAYMENTS
    )


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance and trailing 30-day totals per account and activity date."""
    return daily_balances(*load_purchases_and_payments(spark, data_dir))


def repayment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's payments to purchases in FIFO order and report settlement dates."""
    return allocate_repayments(*load_purchases_and_payments(spark, data_dir))
