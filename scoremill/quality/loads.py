"""Load monitoring: batch audits, volume anomalies and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.calendar import date_range
from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import (
    add_pushdown_barrier,
    prepend_literal_columns,
    union_all,
)
from scoremill.schemas import (
    INTEGER,
    PAYMENTS,
    RUN_DATE,
    RUN_EVENTS,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.warehouse.current import current
from scoremill.warehouse.ledger import compute_run_states
from scoremill.warehouse.staging import count_by_load

_MICROS_PER_SECOND = 1_000_000


def audit_batches(staged: FeedTables, runs_df: DataFrame) -> DataFrame:
    """Return the status and staged and deduplicated row counts of each ledger or staging batch."""
    load_counts_df = (
        count_by_load(staged, "rows")
        .groupBy("batch_id")
        .agg(
            F.size(F.collect_set("table_name")).cast(INTEGER).alias("tables_loaded"),
            F.sum("rows").alias("staged_rows"),
        )
    )
    # Rows that tie on these two columns share a batch, so the data columns need not be read.
    latest_batch_id = F.max(F.struct("_ingested_at", "_batch_id"))["_batch_id"].alias(
        "batch_id"
    )
    latest_df = union_all(
        df.groupBy(feed.key, RUN_DATE).agg(latest_batch_id).select("batch_id")
        for feed, df in staged.items()
    )
    deduplicated_counts_df = latest_df.groupBy("batch_id").agg(
        F.count("*").alias("surviving_rows")
    )
    duration_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    status = F.when(F.col("started_at").isNull(), "unrecorded").otherwise(
        F.col("status")
    )
    return runs_df.join(
        load_counts_df.join(deduplicated_counts_df, "batch_id", "left"),
        "batch_id",
        "full",
    ).select(
        "batch_id",
        status.alias("status"),
        F.floor(duration_micros / _MICROS_PER_SECOND).alias("duration_seconds"),
        *[
            zero_if_null(name).alias(name)
            for name in ("tables_loaded", "staged_rows", "surviving_rows")
        ],
    )


def detect_volume_anomalies(
    staged: FeedTables, baseline_days: int = 14, tolerance: float = 2.0
) -> DataFrame:
    """Compare each table's daily row count with the median of the preceding ``baseline_days``."""
    lineage_df = union_all(
        prepend_literal_columns(
            df.select(F.col(RUN_DATE).alias("run_date")), table_name=feed.name
        )
        for feed, df in staged.items()
    )
    daily_counts_df = lineage_df.groupBy("table_name", "run_date").count()
    date_spine_df = (
        lineage_df.agg(date_range(F.min("run_date"), F.max("run_date")).alias("days"))
        .select(F.explode("days").alias("run_date"))
        .select(
            F.explode(F.lit([feed.name for feed in staged])).alias("table_name"),
            "run_date",
        )
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("run_date")
        .rowsBetween(-baseline_days, -1)
    )
    row_count = F.col("staged_rows")
    baseline = F.col("baseline")
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    volume_status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count > baseline * tolerance, "high")
        .when(row_count < baseline / tolerance, "low")
        .otherwise("normal")
    )
    return (
        date_spine_df.join(daily_counts_df, date_spine_df.columns, "left")
        .select(*date_spine_df.columns, zero_if_null("count").alias("staged_rows"))
        .withColumn(
            "baseline",
            F.when(has_baseline, F.percentile(row_count, 0.5).over(baseline_window)),
        )
        .withColumn("verdict", volume_status)
    )


def compute_arrival_lag(staged: FeedTables) -> DataFrame:
    """Count purchases and payments by days from event date to first delivery, skipping null dates.

    ``share_arrived`` is cumulative. Records delivered before their event date get a lag of 0.
    """

    def compute_feed_lag(feed: Feed) -> DataFrame:
        lag = F.datediff("first_run_date", feed.event_date).alias("lag")
        return prepend_literal_columns(
            current(staged[feed], feed).select(lag), table_name=feed.name
        )

    lag_days = F.greatest("lag", F.lit(0)).cast(INTEGER).alias("lag_days")
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("records").over(table_window.orderBy("lag_days"))
    return (
        add_pushdown_barrier(union_all(map(compute_feed_lag, (TRANSACTIONS, PAYMENTS))))
        .dropna()
        .groupBy("table_name", lag_days)
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("records").over(table_window)
        )
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each drop loaded into each staging table, using the lineage columns."""
    return count_by_load(StagingTables(spark, data_dir), "inserted_rows")


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with staging to find rows from failed, unfinished or unrecorded runs."""
    runs_df = compute_run_states(read_table(spark, data_dir, RUN_EVENTS))
    return audit_batches(StagingTables(spark, data_dir), runs_df)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a feed is missing or its volume is far from the trailing two-week median."""
    return detect_volume_anomalies(StagingTables(spark, data_dir))


def activity_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase and payment arrival lag, which shows how long daily KPIs keep changing."""
    return compute_arrival_lag(StagingTables(spark, data_dir))
