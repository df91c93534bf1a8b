"""Top-spending accounts and purchases made by delinquent accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction, money_total
from scoremill.operators.frames import add_pushdown_barrier, join_null_safe
from scoremill.operators.temporal import asof_join
from scoremill.schemas import INTEGER, RUN_DATE, TRANSACTIONS, FeedTables
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import current
from scoremill.warehouse.history import get_account_snapshots
from scoremill.warehouse.outcomes import booked


def get_top_spenders(
    staged: FeedTables,
    group_cols: Sequence[str] = ("scorecard_version", "product"),
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` accounts by spend per application group, with their share of its spend.

    Ranks and group totals are computed separately so that Spark can apply the top-N limit within
    each task before the shuffle.
    """
    account_totals = (
        current(staged[TRANSACTIONS], TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            F.count("amount").alias("purchases"),
            money_total(F.sum("amount")).alias("spend"),
        )
        .where(F.col("spend") > 0)
    )
    spenders = materialize(
        booked(account_totals, staged, group_cols).select(
            *group_cols, *account_totals.columns
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("spend"), "account_id")
    top_accounts = spenders.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top_n
    )
    group_totals = spenders.groupBy(*group_cols).agg(
        F.sum("spend").alias("group_spend")
    )
    return join_null_safe(top_accounts, group_totals, group_cols, "inner").select(
        *group_cols,
        F.col("rank").cast(INTEGER).alias("spend_rank"),
        *account_totals.columns,
        fraction(F.col("spend"), F.col("group_spend")).alias("spend_share"),
    )


def purchases_in_arrears(staged: FeedTables, min_days_past_due: int = 30) -> DataFrame:
    """Return purchases whose account snapshot as of the purchase date is overdue or in default."""
    purchases = current(staged[TRANSACTIONS], TRANSACTIONS).select(
        *TRANSACTIONS.columns
    )
    snapshots = get_account_snapshots(staged).withColumnRenamed(
        RUN_DATE, "snapshot_date"
    )
    matched = asof_join(
        add_pushdown_barrier(purchases),
        snapshots.select(
            "account_id", "snapshot_date", "days_past_due", "default_flag"
        ),
        key="account_id",
        event_time="transaction_date",
        state_time="snapshot_date",
        gauge=staged[TRANSACTIONS],
    )
    return matched.where(
        (F.col("days_past_due") >= min_days_past_due) | (F.col("default_flag") == 1)
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the highest spend per scorecard and product."""
    return get_top_spenders(read_source_tables(spark, data_dir))


def spend_while_delinquent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made while the account's last known status was overdue or in default."""
    return purchases_in_arrears(read_source_tables(spark, data_dir))
