"""End-to-end streaming pipeline from raw input lines to the scorecard report."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.marts.comparison import REPORT, daily_report
from scoremill.marts.kpis import fact_terms
from scoremill.plans.daily import SimulatedFailure
from scoremill.plans.late_drops import StagingChange
from scoremill.schemas import DIMENSIONS, DROP_LINES, LOAD_LOG, FeedTables
from scoremill.sources.inputs import read_table
from scoremill.sources.tables import DatePartitionedTable
from scoremill.streaming.staging import DropStaging
from scoremill.warehouse.store import Warehouse


class ScorecardRun(DropStaging):
    """Stages lines and refreshes the affected clean partitions, fact rows and report partitions."""

    name = "scorecard_run"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        path = self.path("report")
        self._report = DatePartitionedTable(
            self.spark, path, REPORT.schema, "run_date", DIMENSIONS
        )

    def pass_on(self, staged_batch: FeedTables, batch_id: int) -> None:
        change = StagingChange(self.warehouse, staged_batch)
        change.merge_clean_layer()
        affected_dates = change.refresh_fact()
        measures = fact_terms(self.warehouse.fact().read_dates(affected_dates))
        self._report.replace_dates(daily_report(measures), affected_dates)

    def result(self) -> DataFrame:
        """Return the stored report with each run date's file and row counts from the load log."""
        file_count = F.count_distinct("batch_id", "table_name").alias("logged_files")
        load_log = self.warehouse.table(LOAD_LOG).read()
        load_stats = load_log.groupBy("run_date").agg(
            file_count, F.sum("inserted_rows").alias("logged_rows")
        )
        return self._report.read().join(load_stats, "run_date", "left")


class _FailingRun(ScorecardRun):
    """Injects a failure in the second batch, after staging and before cleaning."""

    has_failed = False

    def pass_on(self, staged_batch: FeedTables, batch_id: int) -> None:
        if batch_id == 1:
            self.has_failed = True
            raise SimulatedFailure("recovery drill: stopped after staging")
        super().pass_on(staged_batch, batch_id)


def stream_scorecard_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on a stream of lines, recovering from one injected mid-batch failure."""
    warehouse = Warehouse(spark, out_dir)
    lines = read_table(spark, data_dir, DROP_LINES)
    failing_job = _FailingRun(warehouse)
    try:
        failing_job.replay(lines)
    except StreamingQueryException:
        if not failing_job.has_failed:
            raise
    return ScorecardRun(warehouse).replay(lines)
