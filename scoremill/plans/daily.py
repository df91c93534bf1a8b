"""The daily job: validate, stage and clean a drop, then rebuild its fact rows and scorecard report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.functions.ratios import money_total
from scoremill.marts.comparison import REPORT, publish_reports
from scoremill.operators.frames import create_local_df, union_all
from scoremill.quality.drop_report import check_drops, publish_report
from scoremill.quality.rules import Rules, load_rules
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DATE,
    LOAD_LOG,
    RUN_DATE,
    TEXT,
    Feed,
    Layout,
    build_schema,
)
from scoremill.session import run_concurrently
from scoremill.sources.archive import read_archive, restored_archive
from scoremill.sources.drops import DropFolder, DropId, Drops, read_drops
from scoremill.sources.exports import read_exported_csv
from scoremill.sources.inputs import read_lookup_sources
from scoremill.warehouse.activity import History
from scoremill.warehouse.clean import rebuild_clean_layer
from scoremill.warehouse.fact import FactWriteResult, rebuild_fact
from scoremill.warehouse.ledger import RunLedger
from scoremill.warehouse.lookups import refresh_lookups, seed_lookups
from scoremill.warehouse.staging import LOAD_KEYS, stage_drops
from scoremill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_SUCCESS_MESSAGE = "checked, staged, cleaned and reported"


class QualityError(RuntimeError):
    """Raised when a drop fails its quality checks and ``stop_on_failed_checks`` is set."""


class SimulatedFailure(RuntimeError):
    """Failure injected by ``daily_run_restart`` to test recovery."""


@dataclass(frozen=True)
class RunResult:
    quality_passed: bool
    fact: FactWriteResult
    report_paths: list[str]


@dataclass(frozen=True)
class DailyJob:
    """The daily job for one warehouse.

    Failed quality checks are reported but only abort the run if ``stop_on_failed_checks`` is set.
    Without ``lookups``, existing lookup tables are left unchanged and a new warehouse is seeded with
    the bundled defaults. The ``before_staging`` hook runs before each table is loaded and can raise
    to fail the load. Any error is recorded in the ledger and re-raised.
    """

    warehouse: Warehouse
    rules: Rules
    lookups: Mapping[Layout, DataFrame] | None = None
    history: History = History.ALL
    stop_on_failed_checks: bool = False
    before_staging: Callable[[Feed], None] | None = None

    def run_folder(self, folder: DropFolder, multiline: bool = False) -> RunResult:
        """Process one drop folder as one run."""
        with RunLedger(self.warehouse).recording([folder.id], _SUCCESS_MESSAGE):
            return self._process(read_drops(self.warehouse.spark, [folder], multiline))

    def run(self, drops: Drops) -> RunResult:
        """Process several drops together, in one pass through each layer."""
        with RunLedger(self.warehouse).recording(drops.ids, _SUCCESS_MESSAGE):
            return self._process(drops)

    def resume(self, drops: Drops) -> RunResult:
        """Process the ``drops`` that are not marked as successful in the ledger.

        Files already recorded in the load log are not staged again.
        """
        ledger = RunLedger(self.warehouse)
        batch_filter = F.col("batch_id").isin([drop.batch_id for drop in drops.ids])
        successful_runs = ledger.states().where(
            batch_filter & (F.col("status") == "success")
        )
        completed_batch_ids = {run.batch_id for run in successful_runs.collect()}
        loads = (
            self.warehouse.table(LOAD_LOG)
            .read()
            .where(batch_filter)
            .select(*LOAD_KEYS)
            .collect()
        )
        pending = drops.only(
            drop for drop in drops.ids if drop.batch_id not in completed_batch_ids
        )
        with ledger.recording(pending.ids, _SUCCESS_MESSAGE):
            return self._process(
                pending, {(DropId(*drop), table) for *drop, table in loads}
            )

    def _process(
        self, drops: Drops, loaded: Collection[tuple[DropId, str]] = ()
    ) -> RunResult:
        spark = self.warehouse.spark
        steps = [lambda: self._load_and_report(drops, loaded), self._reload_lookups]
        if not self.stop_on_failed_checks:
            outputs, _, passed = run_concurrently(
                spark, [*steps, lambda: self._check(drops)]
            )
            return RunResult(passed, *outputs)
        if not self._check(drops):
            raise QualityError(f"checks failed; see {self.warehouse.path('quality')}")
        outputs, _ = run_concurrently(spark, steps)
        return RunResult(True, *outputs)

    def _check(self, drops: Drops) -> bool:
        report = publish_report(self.warehouse, check_drops(drops, self.rules))
        failures = report.where(~F.col("passed")).drop("severity", "passed").collect()
        for failure in failures:
            log.warning("%s batch %s: %s failed %s, %d affected (%s)", *failure)
        return not failures

    def _reload_lookups(self) -> None:
        if self.lookups:
            refresh_lookups(self.warehouse, self.lookups)
        seed_lookups(self.warehouse)

    def _load_and_report(
        self, drops: Drops, loaded: Collection[tuple[DropId, str]]
    ) -> tuple[FactWriteResult, list[str]]:
        run_dates = sorted({drop.run_date for drop in drops.ids})
        stage_drops(self.warehouse, drops, loaded, self.before_staging)
        rebuild_clean_layer(self.warehouse, run_dates)
        fact_result = rebuild_fact(self.warehouse, run_dates, history=self.history)
        return fact_result, publish_reports(self.warehouse, run_dates)


def run_day(
    spark: SparkSession,
    drop_folder: str,
    run_date: date,
    batch_id: str,
    rule_file: ConfigFile,
    warehouse_folder: str,
    lookups: Mapping[Layout, DataFrame] | None = None,
) -> RunResult:
    """Run the daily job with default settings on one folder of CSV files."""
    job = DailyJob(Warehouse(spark, warehouse_folder), load_rules(rule_file), lookups)
    return job.run_folder(DropFolder(drop_folder, run_date, batch_id))


def daily_scorecard_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
) -> DataFrame:
    """Run the daily job on each archived drop in order and return the latest report for each date."""
    warehouse_root = Warehouse(spark, out_dir).root
    lookups = read_lookup_sources(spark, data_dir)
    report_paths = set()
    with restored_archive(spark, data_dir) as folders:
        for folder in folders:
            result = run_day(
                spark, folder.path, *folder.id, rule_file, warehouse_root, lookups
            )
            report_paths.update(result.report_paths)
    return read_exported_csv(spark, sorted(report_paths), REPORT.schema)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
) -> DataFrame:
    """Test recovery: inject a failure during staging, resume the job and summarise the stored data."""
    warehouse = Warehouse(spark, out_dir)
    rules = load_rules(rule_file)
    drops = read_archive(spark, data_dir)

    def inject_failure(feed: Feed) -> None:
        if feed not in (APPLICATIONS, ACCOUNTS):
            raise SimulatedFailure(
                f"recovery drill: stopped before staging {feed.name}"
            )

    def read_ledger_status(alias: str) -> DataFrame:
        return (
            RunLedger(warehouse)
            .states()
            .select("batch_id", F.col("status").alias(alias))
        )

    with suppress(SimulatedFailure):
        DailyJob(warehouse, rules, before_staging=inject_failure).run(drops)
    status_after_failure = read_ledger_status("status_after_stop")
    DailyJob(Warehouse(spark, warehouse.root), rules).resume(drops)

    return (
        create_local_df(
            spark, drops.ids, build_schema({"run_date": DATE, "batch_id": TEXT})
        )
        .join(status_after_failure, "batch_id", "left")
        .join(read_ledger_status("final_status"), "batch_id", "left")
        .join(_count_stored_rows_by_date(warehouse), "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "batch_id",
            "status_after_stop",
            "final_status",
            "clean_rows",
            "fact_rows",
            money_total("txn_amount").alias("txn_amount"),
        )
    )


def _count_stored_rows_by_date(warehouse: Warehouse) -> DataFrame:
    clean_dfs = [
        df.select(RUN_DATE, F.lit(True).alias("is_clean"))
        for df in warehouse.read_clean().values()
    ]
    fact_df = warehouse.fact().read().select(RUN_DATE, "txn_amount_30d")
    return (
        union_all([*clean_dfs, fact_df])
        .groupBy(F.col(RUN_DATE).alias("run_date"))
        .agg(
            F.count("is_clean").alias("clean_rows"),
            F.count("txn_amount_30d").alias("fact_rows"),
            F.sum("txn_amount_30d").alias("txn_amount"),
        )
    )
