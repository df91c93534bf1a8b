"""Tests for the daily job, failure recovery, backfill and incremental refresh."""

from __future__ import annotations

from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES
from scoremill.marts.comparison import REPORT
from scoremill.plans.backfill import backfill, get_report_history_table
from scoremill.plans.daily import DailyJob, QualityError, run_day
from scoremill.plans.late_drops import StagingChange
from scoremill.plans.requests import run_report_request
from scoremill.plans.rollback import roll_back_batches
from scoremill.quality.loads import batch_load_audit
from scoremill.quality.rules import load_rules
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    FEEDS,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
)
from scoremill.session import materialize
from scoremill.sources.drops import DropFolder, read_drops
from scoremill.sources.exports import read_exported_csv
from scoremill.warehouse.clean import clean_tables, rebuild_clean_layer
from scoremill.warehouse.fact import build_fact, rebuild_fact
from scoremill.warehouse.ledger import RunLedger
from scoremill.warehouse.store import Warehouse
from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    VALID_DAY_FILES,
    EXPECTED_REPORT,
    delivery,
    stage_deliveries,
    staging,
    write_drop,
)
from tests.comparing import assert_rows_equal


def get_ledger_entries(warehouse, *columns):
    return RunLedger(warehouse).states().select("batch_id", *columns)


def test_daily_report_is_idempotent_across_reruns(spark, warehouse, tmp_path):
    folder = write_drop(tmp_path / "in", **VALID_DAY_FILES)
    for batch_id in ("first", "second"):
        result = run_day(
            spark, folder.path, DAY, batch_id, QUALITY_RULES, warehouse.root
        )
        assert result.quality_passed and result.fact.record_count == 6
        assert_rows_equal(
            read_exported_csv(spark, result.report_paths, REPORT.schema),
            EXPECTED_REPORT,
        )

    audit_df = batch_load_audit(spark, warehouse.root).drop("duration_seconds")
    assert_rows_equal(
        audit_df, [("first", "success", 5, 17, 0), ("second", "success", 5, 17, 17)]
    )


def test_failed_checks_abort_job_only_when_configured(spark, warehouse, tmp_path):
    folder = write_drop(
        tmp_path / "b", **VALID_DAY_FILES | {"transactions": ["T1,C1,2025-01-10,-50"]}
    )
    with pytest.raises(QualityError):
        DailyJob(warehouse, load_rules(), stop_on_failed_checks=True).run_folder(folder)
    assert_rows_equal(get_ledger_entries(warehouse, "status"), [("b", "failed")])
    assert warehouse.staging(APPLICATIONS).dates() == []

    result = DailyJob(warehouse, load_rules()).run_folder(folder)
    assert not result.quality_passed
    assert result.fact.rows.agg(F.min("txn_amount_30d")).first()[0] == -50
    assert_rows_equal(get_ledger_entries(warehouse, "status"), [("b", "success")])


def test_missing_folder_raises_and_is_recorded_in_ledger(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        DailyJob(warehouse, load_rules()).run_folder(
            DropFolder(str(tmp_path / "none"), DAY, "b")
        )
    assert "no drop folder" in get_ledger_entries(warehouse, "message").first().message


def test_resume_stages_only_missing_feeds(spark, warehouse, tmp_path):
    def inject_failure(feed):
        if feed in (TRANSACTIONS, PAYMENTS, DELINQUENCY):
            raise OSError("made-up outage")

    drops = read_drops(spark, [write_drop(tmp_path / "b", **VALID_DAY_FILES)])
    with pytest.raises(OSError):
        DailyJob(warehouse, load_rules(), before_staging=inject_failure).run(drops)
    assert [feed for feed in FEEDS if warehouse.staging(feed).dates()] == [
        APPLICATIONS,
        ACCOUNTS,
    ]
    assert_rows_equal(
        get_ledger_entries(warehouse, "message"), [("b", "OSError: made-up outage")]
    )

    result = DailyJob(warehouse, load_rules()).resume(drops)
    assert_rows_equal(
        read_exported_csv(spark, result.report_paths, REPORT.schema), EXPECTED_REPORT
    )
    assert [df.count() for df in warehouse.read_staging().values()] == [6, 3, 4, 2, 2]
    assert DailyJob(warehouse, load_rules()).resume(drops).report_paths == []


def test_backfill_resumes_without_duplicates_or_gaps(spark, warehouse):
    days = [DAY_BEFORE, DAY_AFTER]
    other_batches = [
        delivery(day, applications=[f"B{day},pilot,declined,500,gold,web,x"])
        for day in days
    ]
    late_activity = delivery(
        DAY_AFTER, payments=["P9,C1,2025-01-01,5"], delinquency=["C1,90,1"]
    )
    staged_tables = staging(
        spark, delivery(**VALID_DAY_FILES), *other_batches, late_activity
    )
    failure_expr = F.when(F.col(RUN_DATE) == DAY, F.raise_error("made-up outage"))
    decision = failure_expr.otherwise(F.col("decision"))
    failing_df = materialize(staged_tables[APPLICATIONS]).withColumn(
        "decision", decision
    )

    with pytest.raises(Exception, match="made-up outage"):
        backfill(
            warehouse, {**staged_tables, APPLICATIONS: failing_df}, dates_per_commit=1
        )
    assert get_report_history_table(warehouse).dates() == [DAY_BEFORE]
    assert backfill(warehouse, staged_tables, first=DAY_AFTER) == [DAY_AFTER]
    assert backfill(warehouse, staged_tables) == [DAY]
    assert get_report_history_table(warehouse).read().count() == 5
    assert_rows_equal(
        get_report_history_table(warehouse).read_dates([DAY]), EXPECTED_REPORT
    )


def test_backfill_applies_corrections_and_deletions(spark, warehouse, tmp_path):
    days = [DAY_BEFORE, DAY_AFTER]
    previous_batch, next_batch = (
        delivery(d, applications=[f"B{d},pilot,declined,,,,"]) for d in days
    )
    valid_batch = delivery(**VALID_DAY_FILES)
    backfill(warehouse, staging(spark, previous_batch, valid_batch, next_batch))

    corrected_tables = staging(
        spark,
        previous_batch,
        valid_batch,
        delivery(hour=22, applications=["A3,,approved,,,,"]),
    )
    assert backfill(warehouse, corrected_tables) == [DAY, DAY_AFTER]
    assert backfill(warehouse, corrected_tables) == []
    backfill(
        fresh_warehouse := Warehouse(spark, str(tmp_path / "fresh")), corrected_tables
    )
    assert_rows_equal(
        get_report_history_table(warehouse).read(),
        get_report_history_table(fresh_warehouse).read().collect(),
    )


def test_rollback_recovers_from_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    bad_batch = delivery(
        hour=22, applications=["A9,,,,,,"], transactions=["T3,C5,2025-01-20,7"]
    )
    stage_deliveries(warehouse, delivery(**VALID_DAY_FILES), bad_batch)
    rebuild_clean_layer(warehouse)
    rebuild_fact(warehouse)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "fact", Mock(side_effect=OSError("made-up outage")))
        roll_back_batches(warehouse, [f"{DAY}/22"])
    expected = build_fact(
        clean_tables(staging(spark, delivery(**VALID_DAY_FILES)))
    ).collect()
    for _ in range(2):
        assert roll_back_batches(warehouse, [f"{DAY}/22"]) == {DAY}
        assert_rows_equal(warehouse.fact().read(), expected)


def test_report_request_cannot_overwrite_other_tables(spark, warehouse):
    folder = stage_deliveries(warehouse, delivery(**VALID_DAY_FILES))
    for table_name in ("stg_accounts", "../fact"):
        with pytest.raises(ValueError, match="cannot be saved"):
            run_report_request(spark, folder, DAY, fact_table=table_name)


def test_reassigned_transaction_refreshes_both_accounts_after_interruption(
    spark, warehouse, tmp_path
):
    previous_batch = delivery(
        DAY_BEFORE, applications=["B1,pilot,declined,500,gold,web,retail"]
    )
    staged_tables = staging(spark, delivery(**VALID_DAY_FILES), previous_batch)
    rebuild_clean_layer(warehouse, staged=staged_tables)
    rebuild_fact(warehouse)
    files_before = set(warehouse.fact().read().inputFiles())
    drops = read_drops(
        spark, [write_drop(tmp_path / "b", transactions=["T3,C5,2025-01-20,200"])]
    )

    interrupted_change = StagingChange.stage(warehouse, drops, staged_tables)
    assert_rows_equal(
        interrupted_change.merge_clean_layer(),
        [("clean_transactions", DAY, 0, 1, 3, 4)],
    )
    retried_change = StagingChange.stage(warehouse, drops, staged_tables)
    assert_rows_equal(
        retried_change.merge_clean_layer(), [("clean_transactions", DAY, 0, 0, 4, 4)]
    )
    retried_change.refresh_fact()

    assert_rows_equal(
        retried_change.affected_applications(), [("A4", DAY), ("A5", DAY)]
    )
    spend_df = warehouse.fact().read().select("account_id", "txn_amount_30d").dropna()
    assert_rows_equal(spend_df, [("C1", 150), ("C4", 0), ("C5", 200)])
    files_after = set(warehouse.fact().read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*map(unquote, files_after - files_before)).count() == 2
    )
