"""Alerts for accounts whose days past due increase or that enter default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null
from scoremill.schemas import DATE, DELINQUENCY, INTEGER, RUN_DATE, TEXT
from scoremill.sources.inputs import StagingTables
from scoremill.sources.keyed import KeyedTable
from scoremill.streaming.jobs import StreamJob
from scoremill.warehouse.current import LatestRecordTable, drop_null_keys
from scoremill.warehouse.store import Warehouse


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compare each snapshot with its account's previous one; null ``alert_type`` means no alert."""
    window = Window.partitionBy("account_id").orderBy(RUN_DATE)
    days = zero_if_null("days_past_due")
    flag = zero_if_null("default_flag")
    previous_days, previous_flag = (
        F.lag(column, 1, 0).over(window) for column in (days, flag)
    )
    alert_type = F.when((flag == 1) & (previous_flag != 1), "default")
    return snapshots.select(
        "account_id",
        RUN_DATE,
        alert_type.when(days > previous_days, "worsened").alias("alert_type"),
        previous_days.alias("previous_days"),
        days.alias("days_past_due"),
    )


class _AlertTable(KeyedTable):
    def is_live(self, values: Column) -> Column:
        return values["alert_type"].isNotNull()


class DelinquencyAlerts(StreamJob):
    """Maintains an alerts table. Late or corrected snapshots can insert, update or delete alerts.

    Each batch reclassifies all snapshots of the affected accounts. An account has at most one
    snapshot per run date.
    """

    name = "delinquency_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        keys = {"account_id": TEXT, RUN_DATE: DATE}
        values = {
            "alert_type": TEXT,
            "previous_days": INTEGER,
            "days_past_due": INTEGER,
        }
        self._snapshots = LatestRecordTable(
            self.spark, self.path("snapshots"), DELINQUENCY, list(keys)
        )
        self._alerts = _AlertTable(self.spark, self.path("alerts"), keys, values)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return drop_null_keys(snapshots, DELINQUENCY).drop("_source_file")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        account_ids = self._snapshots.absorb(batch_df, batch_id).select("account_id")
        self._alerts.merge(
            classify_snapshots(self._snapshots.lookup(account_ids)), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_delinquency_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return an alert for each streamed snapshot with increased days past due or a new default."""
    job = DelinquencyAlerts(Warehouse(spark, out_dir))
    return job.replay(StagingTables(spark, data_dir)[DELINQUENCY])
