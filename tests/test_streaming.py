"""Tests for stream recovery from mid-batch failures and corrections that retract earlier results."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from scoremill import reports
from scoremill.operators.frames import create_local_df
from scoremill.schemas import (
    APPLICATIONS,
    DELINQUENCY,
    DROP_LINES,
    LOAD_LOG,
    SCORECARD_LOOKUP,
)
from scoremill.sources.files import FileStore
from scoremill.sources.inputs import read_lookup
from scoremill.sources.tables import StoredTable
from scoremill.streaming.activity import CleanFeed
from scoremill.streaming.alerts import DelinquencyAlerts
from scoremill.streaming.approvals import ApprovalKpis
from scoremill.streaming.staging import DropStaging
from scoremill.warehouse.staging import LOAD_KEYS
from tests.building import DAY, DAY_BEFORE, VALID_DAY_FILES, delivery, staging
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    run_sql_definition,
)


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_clean_payments", "rows"),
        ("stream_weekly_spend", "weeks"),
        ("stream_delinquency_alerts", "alerts"),
        ("stream_approval_kpis", "totals"),
        ("stream_activation_match", "matches"),
        ("stream_drop_staging", "seen"),
        ("stream_quality_monitor", "hourly"),
    ],
)
def test_processes_exactly_once_after_failures_around_final_batch_write(
    spark, warehouse, odd_book, monkeypatch, name, last_table
):
    run_report = partial(getattr(reports, name), spark, odd_book, warehouse.root)
    original_append = StoredTable.append
    pending_failures = ["after the write", "before the write"]

    def append_with_failure(target_table, df, batch=None):
        is_last_table = target_table.path.startswith(
            warehouse.root
        ) and target_table.path.endswith(last_table)
        if batch != 1 or not is_last_table or not pending_failures:
            return original_append(target_table, df, batch)
        if pending_failures.pop() == "after the write":
            original_append(target_table, df, batch)
        raise OSError("made-up outage")

    monkeypatch.setattr(StoredTable, "append", append_with_failure)
    while pending_failures:
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run_report()
    for _ in range(2):
        assert_matches_definition(run_report(), name, odd_book)
    if name == "stream_drop_staging":
        load_counts_df = (
            warehouse.table(LOAD_LOG).read().groupBy(*LOAD_KEYS).sum("inserted_rows")
        )
        assert_rows_equal(
            load_counts_df,
            [row[:4] for row in run_sql_definition("drop_staging_load", odd_book)[1]],
        )


def test_replay_commits_three_micro_batches(spark, warehouse):
    job = CleanFeed(warehouse, APPLICATIONS)
    assert (
        job.replay(staging(spark, delivery(**VALID_DAY_FILES))[APPLICATIONS]).count()
        == 6
    )
    assert FileStore(spark, warehouse.root).names(job.path("progress/commits")) == [
        "0",
        "1",
        "2",
    ]


def test_staging_deduplicates_redelivered_lines(spark, warehouse):
    def create_lines_df(*line_ids):
        line_fields = (DAY, "b", "accounts.csv", datetime.now(UTC), "account_id", "C1")
        return create_local_df(
            spark, [(line_id, *line_fields) for line_id in line_ids], DROP_LINES.schema
        )

    job = DropStaging(warehouse)
    job.absorb(create_lines_df(1, 1, 2), 0)
    job.absorb(create_lines_df(2, 3), 1)
    assert_rows_equal(job.result(), [("stg_accounts", DAY, "b", 3, 3)])


def test_correction_removes_empty_kpi_group(spark, warehouse, odd_book):
    job = ApprovalKpis(warehouse, read_lookup(spark, odd_book, SCORECARD_LOOKUP))
    for batch_id, line in enumerate(
        ["A1,existing,declined,500,,,", "A1,pilot,approved,,,,"]
    ):
        job.absorb(
            staging(spark, delivery(hour=batch_id, applications=[line]))[APPLICATIONS],
            batch_id,
        )
    assert_rows_equal(job.result(), [(DAY, "pilot", 1, 100, None, 0.5)])


def test_late_arriving_snapshot_moves_alert_to_earlier_date(spark, warehouse):
    job = DelinquencyAlerts(warehouse)
    for batch_id, run_date in enumerate([DAY, DAY_BEFORE]):
        job.absorb(
            staging(spark, delivery(run_date, delinquency=["C1,30,0"]))[DELINQUENCY],
            batch_id,
        )
        assert_rows_equal(job.result(), [("C1", run_date, "worsened", 0, 30)])
