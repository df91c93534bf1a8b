"""Streaming payments and weekly spend, handling duplicates, corrections and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.calendar import week_start
from scoremill.schemas import (
    DATE,
    INTEGER,
    MONEY_TOTAL,
    PAYMENTS,
    RUN_DATE,
    TEXT,
    TRANSACTIONS,
    Feed,
)
from scoremill.sources.inputs import StagingTables
from scoremill.sources.keyed import TotalsTable
from scoremill.streaming.jobs import StreamJob
from scoremill.warehouse.current import LatestRecordTable, drop_null_keys
from scoremill.warehouse.store import Warehouse


class CleanFeed(StreamJob):
    """Upserts a stream of a feed's staged rows into a clean table."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse)
        self.name = feed.clean_name
        self._feed = feed
        self._table = LatestRecordTable(
            self.spark, self.path("rows"), feed, [feed.key, RUN_DATE]
        )

    def prepare(self, staged: DataFrame) -> DataFrame:
        return staged.drop("_source_file")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.absorb(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().select(
            *self._feed.columns, RUN_DATE, "delivery._ingested_at"
        )


class WeeklySpend(StreamJob):
    """Aggregates purchases per account and week. A correction retracts the previous version."""

    name = "weekly_spend"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._purchases = LatestRecordTable(
            self.spark, self.path("purchases"), TRANSACTIONS, [TRANSACTIONS.key]
        )
        self._weeks = TotalsTable(
            self.spark,
            self.path("weeks"),
            {"account_id": TEXT, "week_start": DATE},
            {"purchases": INTEGER, "spend": MONEY_TOTAL},
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return drop_null_keys(transactions, TRANSACTIONS).drop("_source_file")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._purchases.absorb(batch_df, batch_id).select(
            "account_id",
            week_start("transaction_date").alias("week_start"),
            F.lit(1).alias("purchases"),
            F.col("amount").alias("spend"),
            "sign",
        )
        self._weeks.add(changes.dropna(), batch_id)

    def result(self) -> DataFrame:
        return self._weeks.read()


def stream_clean_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the clean payments table from a stream, deduplicating to the latest delivery."""
    job = CleanFeed(Warehouse(spark, out_dir), PAYMENTS)
    return job.replay(StagingTables(spark, data_dir)[PAYMENTS])


def stream_weekly_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute weekly spend per account from the latest version of each streamed transaction."""
    job = WeeklySpend(Warehouse(spark, out_dir))
    return job.replay(StagingTables(spark, data_dir)[TRANSACTIONS])
