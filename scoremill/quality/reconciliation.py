"""Amount reconciliation: control totals from staging to the fact table, and duplicate charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.parsing import leading_amount
from scoremill.functions.ratios import money_total, zero_if_null
from scoremill.operators.frames import (
    add_up,
    add_pushdown_barrier,
    prepend_literal_columns,
    union_all,
)
from scoremill.operators.skew import salted_join
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.activity import APPLICATION_DAY_KEYS
from scoremill.warehouse.clean import clean
from scoremill.warehouse.current import current

_MONEY_FEEDS = (TRANSACTIONS, PAYMENTS)


def count_fact_rows_per_account(staged: FeedTables) -> DataFrame:
    """For each account in the fact table, count the ``fact_rows`` that include its activity.

    An application with k accounts and m snapshots fans out to k * m rows, so the count can be
    computed without building them.
    """
    application_key = F.struct(*APPLICATION_DAY_KEYS).alias("owner")
    accounts_df = clean(staged[ACCOUNTS], ACCOUNTS).dropna(subset="application_id")
    snapshots_df = staged[DELINQUENCY].select("account_id", RUN_DATE).distinct()
    fanout_df = (
        accounts_df.join(
            snapshots_df.groupBy("account_id").count(), "account_id", "left"
        )
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg((F.count("*") * F.sum(F.coalesce("count", F.lit(1)))).alias("fact_rows"))
        .join(
            staged[APPLICATIONS].select(*APPLICATION_DAY_KEYS).distinct(),
            APPLICATION_DAY_KEYS,
        )
    )
    account_fanout_df = salted_join(
        accounts_df.select("account_id", application_key),
        fanout_df.select(application_key, "fact_rows"),
        "owner",
        gauge=staged[ACCOUNTS].select(application_key),
    )
    return add_up(account_fanout_df.drop("owner"), ["account_id"])


def compute_control_totals(staged: FeedTables) -> DataFrame:
    """Reconcile staged amounts to the fact table for each monetary feed and run date.

    Deduplication removes ``superseded`` deliveries. The fact table then omits ``unreported``
    amounts, whose account was never delivered on the same run date as its application, and adds
    ``repeated`` amounts through join fan-out. Summed over all run dates, ``fact_amount`` equals
    the fact table's total.
    """
    keys = ["table_name", RUN_DATE]
    staged_amount = leading_amount(F.col("amount")).alias("staged")
    staged_amounts_df = union_all(
        prepend_literal_columns(
            staged[feed].select(RUN_DATE, staged_amount), table_name=feed.name
        )
        for feed in _MONEY_FEEDS
    )
    clean_amounts_df = union_all(
        prepend_literal_columns(clean(staged[feed], feed), table_name=feed.name)
        for feed in _MONEY_FEEDS
    ).select(*keys, "account_id", "amount")
    account_totals_df = add_up(clean_amounts_df, [*keys, "account_id"])

    amount = F.col("amount")
    fact_rows = zero_if_null("fact_rows")
    staged_total = money_total(F.sum("staged"))
    clean_total = money_total(F.sum(amount))
    totals = {
        "staged_amount": staged_total,
        "superseded_amount": staged_total - clean_total,
        "clean_amount": clean_total,
        "unreported_amount": F.sum(F.when(fact_rows == 0, amount)),
        "repeated_amount": F.sum(F.when(fact_rows > 1, amount * (fact_rows - 1))),
        "fact_amount": F.sum(amount * fact_rows),
    }
    weighted_df = account_totals_df.join(
        count_fact_rows_per_account(staged), "account_id", "left"
    )
    return (
        union_all([add_up(staged_amounts_df, keys), weighted_df])
        .groupBy(*keys)
        .agg(*[money_total(total).alias(name) for name, total in totals.items()])
    )


def find_duplicate_charges(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per account, event date and positive amount that occurs under multiple ids.

    Cleaning deduplicates by id, so it keeps all of these records. ``excess_amount`` is the total
    of all but one of them.
    """
    current_df = current(staged_df, feed).select(*feed.columns)
    return (
        add_pushdown_barrier(current_df)
        .dropna()
        .where(F.col("amount") > 0)
        .groupBy("account_id", F.col(feed.event_date).alias("event_date"), "amount")
        .agg(
            F.count("*").alias("records"),
            F.min(feed.key).alias("least_id"),
            F.max(feed.key).alias("greatest_id"),
        )
        .where(F.col("records") > 1)
        .withColumn(
            "excess_amount", money_total(F.col("amount") * (F.col("records") - 1))
        )
    )


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals that fully reconcile staged amounts to the fact table."""
    return compute_control_totals(StagingTables(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate purchases and payments: same account, date and amount, other id."""
    staged = StagingTables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            find_duplicate_charges(staged[feed], feed), table_name=feed.name
        )
        for feed in _MONEY_FEEDS
    )
