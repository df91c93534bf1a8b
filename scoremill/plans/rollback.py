"""Batch rollback: remove loaded batches and restore the record versions they superseded."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.operators.layout import partition_by_date
from scoremill.plans.late_drops import StagingChange, collect_run_dates
from scoremill.schemas import (
    APPLICATIONS,
    FACT,
    FEEDS,
    DOUBLE,
    RUN_DATE,
    RUN_EVENTS,
    Feed,
)
from scoremill.session import run_concurrently
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.sources.tables import StoredTable
from scoremill.warehouse.clean import rebuild_clean_layer
from scoremill.warehouse.fact import rebuild_fact
from scoremill.warehouse.ledger import compute_run_states
from scoremill.warehouse.store import Warehouse


def roll_back_batches(warehouse: Warehouse, batch_ids: Collection[str]) -> set[date]:
    """Remove batches from staging, update downstream tables, and return the restated dates.

    The rows are first copied to ``withdrawn_<feed>``, which determines the rebuild scope, so an
    interrupted rollback can always be completed by retrying the same call.
    """
    spark = warehouse.spark
    in_target_batches = F.col("_batch_id").isin(*batch_ids)
    staged = warehouse.read_staging()
    dates = collect_run_dates(
        {feed: df.where(in_target_batches) for feed, df in staged.items()}
    )

    def withdraw_batches(feed: Feed) -> DataFrame:
        staging_table = warehouse.staging(feed)
        withdrawn_table = StoredTable(
            spark, warehouse.path(f"withdrawn_{feed.name}"), feed.staging_schema
        )
        if dates[feed]:
            staged_df = staging_table.read_dates(dates[feed])
            withdrawn_table.append(staged_df.where(in_target_batches))
            staging_table.replace_dates(
                staged_df.where(~in_target_batches), dates[feed]
            )
        return withdrawn_table.read().where(in_target_batches)

    withdrawn = dict(
        zip(
            FEEDS,
            run_concurrently(spark, [partial(withdraw_batches, f) for f in FEEDS]),
        )
    )
    change = StagingChange(warehouse, withdrawn)
    change.merge_clean_layer()
    restated_dates = change.refresh_fact()
    # A patch cannot delete an application's fact rows, so rebuild dates with removed applications.
    if dates_to_rebuild := change.dates[APPLICATIONS]:
        rebuild_fact(warehouse, dates_to_rebuild)
    return restated_dates


def count_differences(
    before_df: DataFrame,
    after_df: DataFrame,
    changed_dates: Collection[date] | None = None,
) -> DataFrame:
    """Compare two snapshots of a table and count the total, removed and added rows per run date.

    Ingestion timestamps and floating-point columns are ignored. If ``changed_dates`` is given,
    rows on other dates are only counted, which avoids shuffling them for comparison.
    """
    compare_columns = [
        c.name
        for c in before_df.schema
        if c.dataType != DOUBLE and c.name != "_ingested_at"
    ]
    may_differ = (
        F.lit(True) if changed_dates is None else F.col(RUN_DATE).isin(*changed_dates)
    )
    net_removed = F.col("old") - F.col("new")

    def tag_snapshot(df: DataFrame, flag_column: str) -> DataFrame:
        parts = [df.where(may_differ), df.where(~may_differ).select(RUN_DATE)]
        return union_all(parts).withColumn(flag_column, F.lit(1))

    return (
        union_all([tag_snapshot(before_df, "old"), tag_snapshot(after_df, "new")])
        .groupBy(*compare_columns)
        .agg(F.count("old").alias("old"), F.count("new").alias("new"))
        .groupBy(RUN_DATE)
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum(F.greatest(net_removed, F.lit(0))).alias("removed"),
            F.sum(F.greatest(-net_removed, F.lit(0))).alias("added"),
            F.sum("new").alias("rows_after"),
        )
    )


def failed_batch_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all layers, roll back the batches of failed runs, and count the changed rows."""
    warehouse = Warehouse(spark, out_dir)
    staged = StagingTables(spark, data_dir, with_added_columns=True)

    def write_staging(feed: Feed) -> None:
        warehouse.staging(feed).replace_dates(
            partition_by_date(staged[feed]), arranged=True
        )

    run_concurrently(spark, [partial(write_staging, feed) for feed in FEEDS])
    rebuild_clean_layer(warehouse)
    rebuild_fact(warehouse)

    def read_snapshots() -> dict[str, DataFrame]:
        clean_dfs = {feed.clean_name: df for feed, df in warehouse.read_clean().items()}
        return clean_dfs | {FACT.name: warehouse.fact().read()}

    tables = {f.clean_name: warehouse.clean(f) for f in FEEDS} | {
        FACT.name: warehouse.fact()
    }
    before_dfs = read_snapshots()
    commits = {name: table.last_commit() for name, table in tables.items()}
    runs_df = compute_run_states(read_table(spark, data_dir, RUN_EVENTS))
    roll_back_batches(
        warehouse,
        [run.batch_id for run in runs_df.where("status = 'failed'").collect()],
    )
    changed_dates = {
        name: table.dates_changed_since(commits[name]) for name, table in tables.items()
    }
    return union_all(
        prepend_literal_columns(
            count_differences(before_dfs[name], after_df, changed_dates[name]),
            table_name=name,
        )
        for name, after_df in read_snapshots().items()
    )
