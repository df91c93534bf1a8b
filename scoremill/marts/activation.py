"""Post-approval reports on late-arriving accounts, first purchases and first repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import union_all
from scoremill.quality.integrity import get_arrival_dates, classify_arrival_timing
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
    FeedTables,
)
from scoremill.warehouse.clean import clean, read_source_tables
from scoremill.warehouse.current import current, drop_null_keys
from scoremill.warehouse.fact import is_approved
from scoremill.warehouse.outcomes import map_accounts_to_applications, applicants


def activation_timing(staged: FeedTables) -> DataFrame:
    """Count approvals per run date and version by when their first account arrived."""
    accounts = clean(drop_null_keys(staged[ACCOUNTS], ACCOUNTS), ACCOUNTS)
    labels = {
        "earlier": "arrived_earlier",
        "later": "arrived_later",
        "never": "never_activated",
    }
    timing = F.col("timing")
    delay = F.when(
        timing == labels["later"], F.datediff(F.array_min("arrived_on"), RUN_DATE)
    )
    return (
        clean(drop_null_keys(staged[APPLICATIONS], APPLICATIONS), APPLICATIONS)
        .where(is_approved())
        .join(get_arrival_dates(accounts, "application_id"), "application_id", "left")
        .withColumn("timing", classify_arrival_timing(**labels))
        .groupBy(RUN_DATE, "scorecard_version")
        .agg(
            F.count("*").alias("approved"),
            *[
                F.count_if(timing == name).alias(name)
                for name in ("same_day", *labels.values())
            ],
            F.avg(delay).alias("avg_delay_days"),
        )
    )


def build_funnel(staged: FeedTables) -> DataFrame:
    """Count applications that reach each funnel stage and all prior ones, per version and channel."""
    purchases, payments = (
        current(staged[feed], feed).select(
            "account_id",
            F.when(F.col("amount") > 0, F.col(feed.event_date)).alias(feed.event_date),
        )
        for feed in (TRANSACTIONS, PAYMENTS)
    )
    # Aggregate purchases to one row per account, and payments to one row per account and day.
    account_days = (
        union_all([purchases, payments])
        .groupBy("account_id", "payment_date")
        .agg(F.min("transaction_date").alias("first_purchase"))
    )
    per_application = (
        map_accounts_to_applications(staged)
        .join(account_days, "account_id", "left")
        .groupBy("application_id")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.collect_set("payment_date").alias("payment_dates"),
        )
    )
    approved = F.col("approved")
    first_purchase = F.col("first_purchase")
    first_repayment = F.array_min(
        F.filter("payment_dates", lambda day: day >= first_purchase)
    )
    return (
        applicants(staged)
        .join(per_application, "application_id", "left")
        .withColumn(
            "days_to_repay",
            F.when(approved, F.datediff(first_repayment, first_purchase)),
        )
        .groupBy("scorecard_version", "channel")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(approved).alias("approved"),
            F.count_if(approved & F.col("payment_dates").isNotNull()).alias(
                "activated"
            ),
            F.count_if(approved & first_purchase.isNotNull()).alias("spent"),
            F.count("days_to_repay").alias("repaid"),
            # The exact median stores one counter per distinct value instead of buffering rows.
            F.median("days_to_repay").alias("median_days_to_repay"),
        )
    )


def missed_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activations the daily report misses because the account arrived on another day."""
    return activation_timing(read_source_tables(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application funnel: approval, activation, first purchase and first repayment."""
    return build_funnel(read_source_tables(spark, data_dir))
