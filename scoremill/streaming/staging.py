"""Streaming ingestion of raw lines into staging, and data quality monitoring of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.functions.calendar import hour_start
from scoremill.operators.frames import column_named, prepend_literal_columns, union_all
from scoremill.quality.checks import BATCH_KEYS
from scoremill.quality.rules import Rules, load_rules, get_feed_rules
from scoremill.schemas import (
    DROP_LINES,
    FEEDS,
    TIMESTAMP,
    INTEGER,
    LINEAGE,
    TEXT,
    TRANSACTIONS,
    FeedTables,
    build_schema,
)
from scoremill.session import materialize
from scoremill.sources.archive import ArchivedDrops
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.sources.keyed import TotalsTable
from scoremill.sources.tables import StoredTable
from scoremill.streaming.jobs import StreamJob
from scoremill.warehouse.staging import stage_batch
from scoremill.warehouse.store import Warehouse


class DropStaging(StreamJob):
    """Appends a stream of archived lines to the staging tables, deduplicated by line id.

    Headers are re-read in every batch, so a new column evolves the schema without a restart.
    The load log gets an entry for each file in each batch.
    """

    name = "drop_staging"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._seen = StoredTable(
            self.spark, self.path("seen"), build_schema({"line_id": INTEGER})
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.where(F.col("file_name").isin([feed.file_name for feed in FEEDS]))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Line ids mostly increase, so this lower bound lets the scan skip nearly all earlier files.
        min_line_id = batch_df.agg(F.min("line_id")).scalar()
        seen_ids = self._seen.read().where(F.col("line_id") >= min_line_id)
        new_lines = materialize(
            batch_df.dropDuplicates(["line_id"]).join(seen_ids, "line_id", "anti")
        )
        self.pass_on(
            stage_batch(self.warehouse, ArchivedDrops(new_lines), batch_id), batch_id
        )
        # Mark the ids as seen last, so that a retry after a crash reprocesses the same lines.
        self._seen.append(new_lines.select("line_id"), batch_id)

    def pass_on(self, staged_batch: FeedTables, batch_id: int) -> None:
        """Hook for subclasses to process a batch's staged rows. Retries receive the same rows."""

    def result(self) -> DataFrame:
        """Return row counts and non-null value counts per staging table and drop."""

        def count_non_nulls(df: DataFrame) -> DataFrame:
            columns = [column_named(name) for name in df.columns if name not in LINEAGE]
            return df.select(
                *BATCH_KEYS,
                sum(c.isNotNull().cast(INTEGER) for c in columns).alias("n"),
            )

        non_null_counts = union_all(
            prepend_literal_columns(count_non_nulls(df), table_name=feed.staging_name)
            for feed, df in self.warehouse.read_staging().items()
        )
        return non_null_counts.groupBy("table_name", *BATCH_KEYS).agg(
            F.count("*").alias("staged_rows"), F.sum("n").alias("filled_values")
        )


class QualityMonitor(StreamJob):
    """Counts staged transactions per hour with an invalid date, invalid amount or duplicate id."""

    name = "quality_monitor"

    _WATCHED = {"bad_dates": "transaction_date", "bad_amounts": "amount"}
    _COUNTS = dict.fromkeys(["row_count", *_WATCHED, "failed_rows"], INTEGER)

    def __init__(self, warehouse: Warehouse, rules: Rules):
        super().__init__(warehouse)
        self._checks = get_feed_rules(TRANSACTIONS, rules).value_checks
        window_key = {"window_start": TIMESTAMP}
        self._per_id = TotalsTable(
            self.spark,
            self.path("per_id"),
            {"transaction_id": TEXT, "_batch_id": TEXT, **window_key},
            self._COUNTS,
        )
        count_types = {**self._COUNTS, "duplicate_rows": INTEGER}
        self._hourly = TotalsTable(
            self.spark, self.path("hourly"), window_key, count_types, buckets=1
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        failure_flags = dict.fromkeys(self._WATCHED, F.lit(False))
        for name, column in self._WATCHED.items():
            for check in self._checks:
                if check.column == column:
                    failure_flags[name] |= check.fails(F.col(column))
        return transactions.select(
            "transaction_id",
            "_batch_id",
            hour_start("_ingested_at").alias("window_start"),
            F.lit(1).alias("sign"),
            F.lit(1).alias("row_count"),
            *[flag.cast(INTEGER).alias(name) for name, flag in failure_flags.items()],
        ).withColumn("failed_rows", F.greatest(*self._WATCHED))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._per_id.add(batch_df, batch_id)
        duplicate_count = F.when(F.col("row_count") > 1, F.col("row_count"))
        self._hourly.add(
            changes.withColumn("duplicate_rows", duplicate_count), batch_id
        )

    def result(self) -> DataFrame:
        should_alert = (F.col("failed_rows") > 0) | (F.col("duplicate_rows") > 0)
        return self._hourly.read().withColumn("alert", should_alert)


def stream_drop_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the line archive into staging, exactly once across a restart, and return counts."""
    return DropStaging(Warehouse(spark, out_dir)).replay(
        read_table(spark, data_dir, DROP_LINES)
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
) -> DataFrame:
    """Monitor a stream of staged transactions, flagging every hour that has invalid rows."""
    job = QualityMonitor(Warehouse(spark, out_dir), load_rules(rule_file))
    return job.replay(StagingTables(spark, data_dir)[TRANSACTIONS])
