"""Aggregate spend and payments per account and then per application.

Activity is always aggregated before the join to accounts to avoid skew: even an account with a
third of all purchases enters the join as one row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction, money_total, zero_if_null
from scoremill.operators.frames import add_up, union_all
from scoremill.operators.layout import deduplicate_by_date
from scoremill.operators.sieve import split_by_bloom_filter
from scoremill.operators.temporal import compute_trailing_totals
from scoremill.schemas import (
    ACCOUNTS,
    INTEGER,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.session import run_concurrently
from scoremill.sources.inputs import StagingTables
from scoremill.sources.tables import DatePartitionedTable
from scoremill.warehouse.clean import clean
from scoremill.warehouse.store import Warehouse

APPLICATION_DAY_KEYS = ["application_id", RUN_DATE]
MEASURE_PREFIXES = {TRANSACTIONS: "txn", PAYMENTS: "pmt"}


class History(StrEnum):
    """Which run dates of activity to include, relative to the account row's own run date."""

    ALL = "all"
    UP_TO_RUN_DATE = "up-to-run-date"
    SAME_RUN_DATE = "same-run-date"

    def matters_for(self, run_dates: Collection[date]) -> Column:
        """Return a partition-pruning predicate for rows in scope for any of ``run_dates``."""
        if self == History.SAME_RUN_DATE:
            return F.col(RUN_DATE).isin(*run_dates)
        if self == History.UP_TO_RUN_DATE:
            return F.col(RUN_DATE) <= F.lit(max(run_dates, default=None))
        return F.lit(True)


def build_activity_events(
    tables: FeedTables,
    feeds: Sequence[Feed] = tuple(MEASURE_PREFIXES),
    by_event_date: bool = False,
) -> DataFrame:
    """Convert clean purchases and payments to additive measures with account id and run date.

    With ``by_event_date``, ``_run_date`` holds the date of the purchase or payment instead.
    """
    return union_all(
        tables[feed].select(
            "account_id",
            F.col(feed.event_date if by_event_date else RUN_DATE).alias(RUN_DATE),
            F.col(feed.key)
            .isNotNull()
            .cast(INTEGER)
            .alias(f"{MEASURE_PREFIXES[feed]}_ids"),
            F.col("amount")
            .isNotNull()
            .cast(INTEGER)
            .alias(f"{MEASURE_PREFIXES[feed]}_priced"),
            F.col("amount").alias(f"{MEASURE_PREFIXES[feed]}_amount"),
        )
        for feed in feeds
    )


def get_measure_names(events: DataFrame) -> list[str]:
    return [name for name in events.columns if name not in ("account_id", RUN_DATE)]


def sum_measures(events: DataFrame) -> list[Column]:
    """Return a sum expression for each measure in ``events``, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in get_measure_names(events)]


def refresh_stored_events(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the stored sums of ``build_activity_events`` per account and run date.

    Only run dates updated in the clean layer since the last call are re-aggregated.
    """

    def refresh_totals(feed: Feed) -> DataFrame:
        source = warehouse.clean(feed)
        source_dates = set(source.dates())
        source_commit = source.last_commit().number

        def compute_totals(dates: Collection[date]) -> DataFrame:
            events = build_activity_events({feed: source.read_dates(dates)}, [feed])
            aggregate = partial(add_up, keys=["account_id", RUN_DATE])
            return (
                deduplicate_by_date(events, "account_id", aggregate)
                if len(dates) > 1
                else aggregate(events)
            )

        path = warehouse.path(f"account_{feed.name}")
        schema = compute_totals([]).schema.toNullable()
        table = DatePartitionedTable(warehouse.spark, path, schema)
        if stale_dates := source_dates - table.dates_in_step_with(source):
            table.replace_dates(
                compute_totals(stale_dates), stale_dates, source_commit, arranged=True
            )
        return table.read_dates(source_dates)

    return union_all(
        run_concurrently(
            warehouse.spark,
            [partial(refresh_totals, feed) for feed in MEASURE_PREFIXES],
        )
    )


def attach_totals(
    accounts: DataFrame, events: DataFrame, history: History
) -> DataFrame:
    """Join event totals to each account row. Totals are null for accounts without events."""
    if history == History.ALL:
        return accounts.join(
            add_up(events.drop(RUN_DATE), ["account_id"]), "account_id", "left"
        )
    lookback = None if history == History.UP_TO_RUN_DATE else 0
    return compute_trailing_totals(
        accounts, events, "account_id", RUN_DATE, get_measure_names(events), lookback
    )


def prefilter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bloom-filter ``df`` to ``accounts`` without a shuffle. A few false positives may remain."""
    return split_by_bloom_filter(df, accounts.select("account_id"))[0]


def activity_columns(feed: Feed) -> dict[str, Column]:
    """Derive a feed's count, total and mean fact columns from its summed measures; 0 if none."""
    prefix = MEASURE_PREFIXES[feed]
    amount = F.col(f"{prefix}_amount")
    return {
        f"{prefix}_count_30d": zero_if_null(f"{prefix}_ids"),
        f"{prefix}_amount_30d": money_total(amount),
        f"avg_{prefix}_amount": zero_if_null(
            fraction(amount, F.col(f"{prefix}_priced"))
        ),
    }


def summarize_activity(
    staged: FeedTables, feed: Feed, history: History = History.ALL
) -> DataFrame:
    """Compute a feed's count, total and mean per application id and run date that has accounts."""
    accounts = clean(staged[ACCOUNTS], ACCOUNTS).dropna(subset="application_id")
    events = build_activity_events({feed: clean(staged[feed], feed)}, [feed])
    columns = [expr.alias(name) for name, expr in activity_columns(feed).items()]
    return (
        attach_totals(accounts, events, history)
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg(*sum_measures(events))
        .select(*APPLICATION_DAY_KEYS, *columns)
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total and mean of account purchases per application and run date."""
    return summarize_activity(StagingTables(spark, data_dir), TRANSACTIONS)


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total and mean of account payments per application and run date."""
    return summarize_activity(StagingTables(spark, data_dir), PAYMENTS)
