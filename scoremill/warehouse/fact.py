"""Build the application performance fact table at two grains.

``build_fact`` feeds the published reports. For each application and run date, it has one row per
combination of an account and a delinquency snapshot of any of the application's accounts. Its
``_30d`` columns are not limited to 30 days. ``build_windowed_fact`` has one row per application
and run date, and aggregates activity over a true trailing window.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null, rounded_ratio
from scoremill.operators.frames import add_pushdown_barrier, repeat_rows
from scoremill.operators.temporal import compute_trailing_totals
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    CHANNEL_LOOKUP,
    DELINQUENCY,
    FACT,
    INTEGER,
    PRODUCT_LOOKUP,
    RUN_DATE,
    SCORECARD_LOOKUP,
    SEGMENT_LOOKUP,
    FeedTables,
    Layout,
)
from scoremill.sources.inputs import read_lookups
from scoremill.warehouse.activity import (
    APPLICATION_DAY_KEYS,
    MEASURE_PREFIXES,
    History,
    activity_columns,
    build_activity_events,
    attach_totals,
    get_measure_names,
    prefilter_by_accounts,
    refresh_stored_events,
    sum_measures,
)
from scoremill.warehouse.clean import filter_by_run_dates, open_clean_tables
from scoremill.warehouse.lookups import join_lookup
from scoremill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_ARREARS_COLUMNS = DELINQUENCY.attributes
_ACCOUNT_PIECES = 2**12


@dataclass(frozen=True)
class FactWriteResult:
    """The rows, record count and columns written by a fact rebuild."""

    rows: DataFrame
    record_count: int
    columns: list[str]


def is_approved() -> Column:
    """Check whether the decision is exactly ``approved``; a null decision yields false."""
    return F.col("decision").eqNullSafe("approved")


def build_fact(
    tables: FeedTables, history: History = History.ALL, events: DataFrame | None = None
) -> DataFrame:
    """Build fact rows from clean tables, using precomputed activity ``events`` if provided.

    Identical snapshots are collapsed into one row with a count and expanded after the joins.
    Accounts are joined by hash bucket to mitigate skew, so the join and expansion for an
    application with many accounts are spread across tasks.
    """
    # Use a bitmask: modulo is nullable, and its inferred null filter would clean accounts twice.
    account_bucket = F.xxhash64("account_id").bitwiseAND(_ACCOUNT_PIECES - 1)
    accounts = tables[ACCOUNTS].select(*ACCOUNTS.columns, RUN_DATE)
    events = build_activity_events(tables) if events is None else events
    activity = (
        attach_totals(accounts, events, history)
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg(*sum_measures(events), F.collect_set(account_bucket).alias("pieces"))
    )
    joined = (
        tables[APPLICATIONS]
        .join(activity, APPLICATION_DAY_KEYS, "left")
        .join(
            _count_snapshots(accounts, tables[DELINQUENCY], history),
            APPLICATION_DAY_KEYS,
            "left",
        )
        .withColumn("piece", F.explode_outer("pieces"))
        .join(
            accounts.withColumn("piece", account_bucket),
            [*APPLICATION_DAY_KEYS, "piece"],
            "left",
        )
    )
    collapsed_df = joined.select(
        *_fact_columns(), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    return repeat_rows(collapsed_df, F.col("copies")).drop("copies")


def build_windowed_fact(tables: FeedTables, window_days: int = 30) -> DataFrame:
    """Build one row per application and run date, with activity totals over a trailing window.

    The window is based on event date and ends on the run date. Each row has the earliest
    activated account and the maximum arrears values across the latest snapshots of all the
    application's accounts.
    """
    accounts = (
        tables[ACCOUNTS].select(*ACCOUNTS.columns, RUN_DATE).dropna(subset="account_id")
    )
    events = add_pushdown_barrier(build_activity_events(tables, by_event_date=True))
    latest_snapshots = (
        tables[DELINQUENCY]
        .groupBy("account_id")
        .agg(*[F.max_by(name, RUN_DATE).alias(name) for name in _ARREARS_COLUMNS])
    )
    is_date_missing = F.col("activation_date").isNull().alias("undated")
    per_application = (
        compute_trailing_totals(
            accounts,
            events,
            "account_id",
            RUN_DATE,
            get_measure_names(events),
            window_days,
        )
        .join(latest_snapshots, "account_id", "left")
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg(
            F.min(F.struct(is_date_missing, "activation_date", "account_id")).alias(
                "first"
            ),
            *sum_measures(events),
            *[F.max(name).alias(name) for name in _ARREARS_COLUMNS],
        )
        .select("*", "first.account_id", "first.activation_date")
    )
    joined = tables[APPLICATIONS].join(per_application, APPLICATION_DAY_KEYS, "left")
    return joined.select(*_fact_columns())


def filter_fact_inputs(
    tables: FeedTables, run_dates: Collection[date] | None, version: str | None = None
) -> FeedTables:
    """Filter the clean tables to the rows needed for the given run dates and scorecard version."""
    tables = dict(tables)
    if version is not None:
        tables[APPLICATIONS] = tables[APPLICATIONS].where(
            F.col("scorecard_version") == version
        )
    if run_dates is None:
        return tables
    filtered = {
        feed: filter_by_run_dates(tables.pop(feed), run_dates)
        for feed in (APPLICATIONS, ACCOUNTS)
    }
    return filtered | {
        feed: prefilter_by_accounts(df, filtered[ACCOUNTS])
        for feed, df in tables.items()
    }


def build_fact_from_warehouse(
    warehouse: Warehouse,
    applications: DataFrame,
    accounts: DataFrame,
    run_dates: Collection[date],
    history: History = History.ALL,
) -> DataFrame:
    """Build fact rows for a subset of the clean applications and accounts on ``run_dates``.

    Activity is read from stored aggregates and prefiltered, so other accounts are never shuffled.
    """
    events, snapshots = (
        prefilter_by_accounts(df.where(history.matters_for(run_dates)), accounts)
        for df in (
            refresh_stored_events(warehouse),
            warehouse.clean(DELINQUENCY).read(),
        )
    )
    tables = {APPLICATIONS: applications, ACCOUNTS: accounts, DELINQUENCY: snapshots}
    return build_fact(tables, history, events)


def rebuild_fact(
    warehouse: Warehouse,
    run_dates: Collection[date] | None = None,
    tables: FeedTables | None = None,
    history: History = History.ALL,
    name: str = FACT.name,
) -> FactWriteResult:
    """Overwrite the ``run_dates`` partitions of the fact table ``name``.

    Defaults to all dates that have applications; other partitions are untouched. Reads from the
    warehouse's clean layer unless ``tables`` is provided.
    """
    fact = warehouse.fact(name)
    if tables or run_dates is None:
        fact_df = build_fact(
            filter_fact_inputs(tables or warehouse.read_clean(), run_dates), history
        )
    else:
        input_dfs = [
            warehouse.clean(feed).read_dates(run_dates)
            for feed in (APPLICATIONS, ACCOUNTS)
        ]
        fact_df = build_fact_from_warehouse(warehouse, *input_dfs, run_dates, history)
    stored_df = fact.read_dates(fact.replace_dates(fact_df, run_dates))
    result = FactWriteResult(stored_df, stored_df.count(), stored_df.columns)
    log.info("stored %d fact rows with columns %s", result.record_count, result.columns)
    return result


def enrich_fact(fact: DataFrame, lookups: Mapping[Layout, DataFrame]) -> DataFrame:
    """Join product, channel, segment and scorecard attributes onto the fact rows."""
    enriched_df = join_lookup(
        fact,
        "product",
        lookups[PRODUCT_LOOKUP],
        "product_name",
        "annual_fee",
        "interest_rate",
        "credit_limit_min",
        "credit_limit_max",
        "rewards_rate",
    )
    enriched_df = join_lookup(
        enriched_df,
        "channel",
        lookups[CHANNEL_LOOKUP],
        "channel_name",
        "cost_per_acquisition",
        channel_conversion_rate="conversion_rate",
    )
    enriched_df = join_lookup(
        enriched_df,
        "segment",
        lookups[SEGMENT_LOOKUP],
        "segment_name",
        "risk_profile",
        segment_target_approval_rate="target_approval_rate",
    )
    return join_lookup(
        enriched_df,
        "scorecard_version",
        lookups[SCORECARD_LOOKUP],
        "scorecard_name",
        "model_type",
        "approval_threshold",
        "expected_default_rate",
    )


def _count_snapshots(
    accounts: DataFrame, delinquency: DataFrame, history: History
) -> DataFrame:
    """Count each distinct account snapshot per application and run date, as ``copies``."""
    snapshots = delinquency.select(
        F.col("account_id").alias("snapshot_account"),
        F.col(RUN_DATE).alias("seen_on"),
        *_ARREARS_COLUMNS,
    )
    in_scope = {
        History.ALL: F.lit(True),
        History.UP_TO_RUN_DATE: F.col("seen_on") <= F.col(RUN_DATE),
        History.SAME_RUN_DATE: F.col("seen_on") == F.col(RUN_DATE),
    }[history]
    return (
        accounts.join(
            snapshots,
            [F.col("account_id") == F.col("snapshot_account"), in_scope],
            "left",
        )
        .groupBy(*APPLICATION_DAY_KEYS, *_ARREARS_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def _fact_columns() -> list[Column]:
    activated = F.col("account_id").isNotNull()
    spend = F.col("txn_amount")
    paid = F.col("pmt_amount")
    derived = {
        **{
            name: value
            for feed in MEASURE_PREFIXES
            for name, value in activity_columns(feed).items()
        },
        **{name: zero_if_null(name) for name in _ARREARS_COLUMNS},
        "activated_flag": activated.cast(INTEGER),
        "activation_success": (activated & is_approved()).cast(INTEGER),
        "payment_ratio": zero_if_null(
            F.when((spend > 0) & (paid > 0), rounded_ratio(paid, spend, 3))
        ),
    }
    return [
        derived[name].alias(name) if name in derived else F.col(name)
        for name in FACT.columns
    ]


def application_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Build and write the fact table of applications with accounts, spend, payments and arrears."""
    tables = open_clean_tables(spark, data_dir)
    return rebuild_fact(Warehouse(spark, out_dir), run_dates, tables).rows


def application_performance_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fact row per application and run date, using a trailing 30-day window."""
    return build_windowed_fact(open_clean_tables(spark, data_dir))


def enriched_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return fact rows enriched with product, channel, segment and scorecard attributes."""
    tables = filter_fact_inputs(
        open_clean_tables(spark, data_dir), run_date and [run_date], version
    )
    return enrich_fact(build_fact(tables), read_lookups(spark, data_dir))
