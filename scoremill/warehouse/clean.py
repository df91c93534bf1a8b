"""The clean layer: the latest delivery per key and run date, cast to the target types.

Cleaning only removes superseded deliveries. No row is rejected for its values, and strings are
never trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.deliveries import (
    RECENCY_COLUMNS,
    build_delivery_struct,
    get_latest_deliveries,
    cast_attributes,
)
from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.operators.layout import deduplicate_by_date
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    FEEDS,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.session import run_concurrently
from scoremill.sources.inputs import StagingTables, is_export
from scoremill.warehouse.store import Warehouse


def is_clean(df: DataFrame, feed: Feed) -> bool:
    """Return whether ``df`` has the columns and types of the feed's clean table."""
    return df.schema.simpleString() == feed.clean_schema.simpleString()


def clean(
    staged: DataFrame,
    feed: Feed,
    extras: Sequence[str] = (),
    null_malformed: bool = False,
) -> DataFrame:
    """Deduplicate to one row per key and run date, and cast columns to their target types.

    ``extras`` are additional columns to pass through as strings. ``null_malformed`` converts
    values such as ``12,50`` to null instead of parsing their numeric prefix. Input that already
    has the clean schema is returned unchanged.
    """
    if is_clean(staged, feed):
        return staged
    latest_df = get_latest_deliveries(staged, feed, [feed.key, RUN_DATE], extras)
    return _select_typed_rows(latest_df, feed, extras, null_malformed)


def _clean_by_date(staged: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``clean``, partitioned for writing by run date. Unique keys need no extra shuffle."""

    def cast_unique_rows(df: DataFrame) -> DataFrame:
        delivery = build_delivery_struct(feed, [feed.key, RUN_DATE])
        return _select_typed_rows(df.withColumn("delivery", delivery), feed)

    projected_df = staged.select(*feed.columns, *RECENCY_COLUMNS)
    return deduplicate_by_date(
        projected_df, feed.key, partial(clean, feed=feed), cast_unique_rows
    )


def _select_typed_rows(
    latest_df: DataFrame,
    feed: Feed,
    extras: Sequence[str] = (),
    null_malformed: bool = False,
) -> DataFrame:
    return latest_df.select(
        feed.key,
        *cast_attributes(feed, null_malformed),
        RUN_DATE,
        *[f"delivery.{name}" for name in ("_ingested_at", *extras)],
    )


def clean_tables(staged: FeedTables) -> FeedTables:
    """Apply ``clean`` to each of the given staging tables."""
    return {feed: clean(df, feed) for feed, df in staged.items()}


def read_clean_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's clean rows from ``data_dir``, reusing stored partitions where possible.

    In a warehouse, clean partitions that are in sync with staging are read directly, with no
    shuffle or parsing. Only stale or missing dates, e.g. after a failed run, are cleaned here.
    """
    if not is_export(spark, data_dir, feed.staging_name):
        warehouse = Warehouse(spark, data_dir)
        source = warehouse.staging(feed)
        clean_table = warehouse.clean(feed)
        if synced_dates := clean_table.dates_in_step_with(source):
            pending_df = source.read_dates(set(source.dates()) - synced_dates)
            return clean_table.read_dates(synced_dates).unionByName(
                clean(pending_df, feed)
            )
    return clean(StagingTables(spark, data_dir)[feed], feed)


def open_clean_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """Call ``read_clean_table`` for all five feeds."""
    return {feed: read_clean_table(spark, data_dir, feed) for feed in FEEDS}


def read_source_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """Return the cheapest input for ``current``: the clean layer if present, otherwise staging.

    Staging tables are not cleaned here, since ``current`` deduplicates them in its own shuffle.
    """
    has_clean_layer = Warehouse(spark, data_dir).clean(APPLICATIONS).versions()
    return (open_clean_tables if has_clean_layer else StagingTables)(spark, data_dir)


def rebuild_clean_table(
    warehouse: Warehouse,
    feed: Feed,
    dates: Collection[date] | None,
    staged: DataFrame | None,
) -> None:
    """Rebuild one feed's clean table. See ``rebuild_clean_layer``."""
    if staged is None:
        source = warehouse.staging(feed)
        # Capture the commit before reading, so that a concurrent load leaves its date stale.
        source_commit = source.last_commit().number
        df = source.read() if dates is None else source.read_dates(dates)
    else:
        source_commit = 0
        df = staged if dates is None else filter_by_run_dates(staged, dates)
    # A single date needs no repartitioning after cleaning, so it takes one shuffle either way.
    prepartitioned = (dates is None or len(dates) > 1) and not is_clean(df, feed)
    clean_df = _clean_by_date(df, feed) if prepartitioned else clean(df, feed)
    warehouse.clean(feed).replace_dates(clean_df, dates, source_commit, prepartitioned)


def rebuild_clean_layer(
    warehouse: Warehouse,
    run_dates: date | Collection[date] | None = None,
    staged: FeedTables | None = None,
) -> None:
    """Overwrite the clean tables' partitions for ``run_dates``, by default all staged dates.

    Other dates are untouched, and a date without staged rows ends up empty. Rows come from the
    warehouse's own staging tables unless ``staged`` is given.
    """
    dates = [run_dates] if isinstance(run_dates, date) else run_dates

    def rebuild(feed: Feed) -> None:
        rebuild_clean_table(warehouse, feed, dates, staged[feed] if staged else None)

    run_concurrently(
        warehouse.spark, [partial(rebuild, feed) for feed in staged or FEEDS]
    )


def filter_by_run_dates(df: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Filter to rows delivered on ``run_dates``. On a stored table this prunes partitions."""
    return df.where(F.col(RUN_DATE).isin(*run_dates))


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per application and run date, with an integer bureau score."""
    return read_clean_table(spark, data_dir, APPLICATIONS)


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per account and run date, with a typed activation date."""
    return read_clean_table(spark, data_dir, ACCOUNTS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per transaction and run date, with a typed date and amount."""
    return read_clean_table(spark, data_dir, TRANSACTIONS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per payment and run date, with a typed date and amount."""
    return read_clean_table(spark, data_dir, PAYMENTS)


def clean_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest arrears snapshot per account and run date, with integer days and flag."""
    return read_clean_table(spark, data_dir, DELINQUENCY)


def clean_layer_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean layer, rebuild its latest run date, and reconcile row counts with staging."""
    staged = StagingTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    keys = ["table_name", RUN_DATE]

    def select_lineage(tables: FeedTables) -> DataFrame:
        return union_all(
            prepend_literal_columns(
                df.select(RUN_DATE, "_ingested_at"), table_name=feed.clean_name
            )
            for feed, df in tables.items()
        )

    rebuild_clean_layer(warehouse, staged=staged)
    if stored_dates := [
        run_date for feed in FEEDS for run_date in warehouse.clean(feed).dates()
    ]:
        rebuild_clean_layer(warehouse, max(stored_dates), staged)

    staged_counts = (
        select_lineage(staged).groupBy(*keys).agg(F.count("*").alias("staged_rows"))
    )
    clean_counts = (
        select_lineage(warehouse.read_clean())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("clean_rows"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    superseded = F.col("staged_rows") - F.col("clean_rows")
    return staged_counts.join(clean_counts, keys, "left").select(
        *keys,
        "staged_rows",
        "clean_rows",
        superseded.alias("superseded_rows"),
        "last_ingested_at",
    )
