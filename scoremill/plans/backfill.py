"""Point-in-time backfill of historical daily reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.marts.comparison import REPORT, daily_report
from scoremill.marts.kpis import application_terms
from scoremill.operators.frames import union_all
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DIMENSIONS,
    INTEGER_TOTAL,
    RUN_DATE,
    FeedTables,
)
from scoremill.sources.inputs import StagingTables
from scoremill.sources.tables import DatePartitionedTable
from scoremill.warehouse.activity import History
from scoremill.warehouse.clean import clean_tables, filter_by_run_dates
from scoremill.warehouse.store import Warehouse

# Rows from these feeds affect only their own run date. Other feeds also affect all later dates.
_SAME_DAY_FEEDS = (APPLICATIONS, ACCOUNTS)


def get_report_history_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of backfilled reports."""
    path = warehouse.path("scorecard_history")
    return DatePartitionedTable(
        warehouse.spark, path, REPORT.schema, "run_date", DIMENSIONS
    )


def backfill(
    warehouse: Warehouse,
    staged: FeedTables,
    first: date = date.min,
    last: date = date.max,
    dates_per_commit: int = 180,
) -> list[date]:
    """Rebuild missing or stale run dates from ``first`` to ``last`` inclusive, and return them.

    A date is stale if its staged source rows have changed. Running totals allow a batch of dates to
    be computed in one pass over the activity. Each batch is one commit, so repeating an interrupted
    call resumes without duplicating or skipping a date.
    """
    history = get_report_history_table(warehouse)
    stored_checksums = history.last_commit().built_from
    staged_dates = {
        day for (day,) in staged[APPLICATIONS].select(RUN_DATE).distinct().collect()
    }
    candidate_dates = sorted(
        day for day in staged_dates.union(history.dates()) if first <= day <= last
    )
    rebuilt_dates = []
    for start in range(0, len(candidate_dates), dates_per_commit):
        checksums = _compute_source_checksums(
            staged, candidate_dates[start : start + dates_per_commit]
        )
        if stale_dates := [
            day for day in checksums if stored_checksums.get(str(day)) != checksums[day]
        ]:
            terms = application_terms(
                clean_tables(_select_source_rows(staged, stale_dates)),
                History.UP_TO_RUN_DATE,
            )
            history.replace_dates(daily_report(terms), stale_dates, checksums)
            rebuilt_dates += stale_dates
    return rebuilt_dates


def _select_source_rows(staged: FeedTables, dates: list[date]) -> FeedTables:
    """Select the staged rows that the reports for ``dates`` depend on."""
    as_of_tables = {
        feed: df.where(F.col(RUN_DATE) <= dates[-1]) for feed, df in staged.items()
    }
    return as_of_tables | {
        feed: filter_by_run_dates(staged[feed], dates) for feed in _SAME_DAY_FEEDS
    }


def _compute_source_checksums(staged: FeedTables, dates: list[date]) -> dict[date, int]:
    """Compute a checksum for each date by summing the hashes of its report's source rows."""
    hashes = union_all(
        df.select(
            RUN_DATE,
            F.lit(feed not in _SAME_DAY_FEEDS).alias("counts_later"),
            F.xxhash64(*feed.staging_schema.names, *map(F.isnull, feed.columns)).alias(
                "hash"
            ),
        )
        for feed, df in _select_source_rows(staged, dates).items()
    )
    hash_sum = F.sum(F.col("hash").cast(INTEGER_TOTAL))
    sums = hashes.groupBy(RUN_DATE, "counts_later").agg(hash_sum).collect()
    return {
        day: sum(
            int(subtotal)
            for run_date, is_cumulative, subtotal in sums
            if run_date == day or (is_cumulative and run_date < day)
        )
        for day in dates
    }


def scorecard_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill and return the daily report for every past run date, using only drops up to that date."""
    warehouse = Warehouse(spark, out_dir)
    backfill(warehouse, StagingTables(spark, data_dir))
    return get_report_history_table(warehouse).read()
