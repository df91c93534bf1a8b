"""Tests for physical plan properties that jobs need in order to scale on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from scoremill import reports
from scoremill.accounts.sketches import (
    daily_account_sketches,
    find_heavy_hitter_accounts,
)
from scoremill.schemas import ACCOUNTS, APPLICATIONS, PAYMENTS, TRANSACTIONS
from scoremill.session import new_work_path
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.activity import (
    History,
    prefilter_by_accounts,
    refresh_stored_events,
)
from scoremill.warehouse.clean import clean, filter_by_run_dates, rebuild_clean_layer
from scoremill.warehouse.current import current
from scoremill.warehouse.fact import build_fact_from_warehouse
from tests.building import (
    DAY,
    DAY_BEFORE,
    VALID_DAY_FILES,
    EXPECTED_REPORT,
    delivery,
    get_physical_plan,
    setting,
    iter_shuffle_subplans,
    stage_deliveries,
    staging,
)
from tests.comparing import assert_matches_definition, assert_rows_equal


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_deduplication_shuffles_once_after_partial_aggregation(spark, odd_book):
    staged_df = StagingTables(spark, odd_book)[TRANSACTIONS]
    for df in (clean(staged_df, TRANSACTIONS), current(staged_df, TRANSACTIONS)):
        _, map_side_plan = get_physical_plan(df).split("Exchange")
        assert "partial_max" in map_side_plan and "_source_file" not in map_side_plan


def test_run_date_filter_prunes_partitions_before_deduplication(spark, warehouse):
    staged_df = warehouse.staging(PAYMENTS).append(
        staging(spark, delivery(**VALID_DAY_FILES))[PAYMENTS]
    )
    plan = get_physical_plan(filter_by_run_dates(clean(staged_df, PAYMENTS), [DAY]))
    assert re.search(r"PartitionFilters: \[[^\]]*2025-01-31", plan)


@pytest.mark.parametrize("history", [History.SAME_RUN_DATE, History.UP_TO_RUN_DATE])
def test_bounded_history_scope_prunes_partitions(spark, warehouse, history):
    staged_df = warehouse.staging(PAYMENTS).append(
        staging(spark, delivery(**VALID_DAY_FILES))[PAYMENTS]
    )
    plan = get_physical_plan(
        clean(staged_df, PAYMENTS).where(history.matters_for([DAY]))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-01-31", plan)


def test_daily_fact_filters_out_unrelated_accounts_before_shuffle(spark, warehouse):
    previous_batch = delivery(
        DAY_BEFORE, transactions=[f"X{n},old{n},,1" for n in range(500)]
    )
    stage_deliveries(warehouse, delivery(**VALID_DAY_FILES), previous_batch)
    rebuild_clean_layer(warehouse)
    daily_dfs = [
        warehouse.clean(feed).read_dates([DAY]) for feed in (APPLICATIONS, ACCOUNTS)
    ]
    fact_df = build_fact_from_warehouse(warehouse, *daily_dfs, [DAY])

    assert not any(
        re.search("clean_(transactions|payments)", f) for f in fact_df.inputFiles()
    )
    activity_subplans = [
        subplan
        for subplan in iter_shuffle_subplans(get_physical_plan(fact_df))
        if "txn_amount" in subplan
    ]
    assert activity_subplans and all(
        "_bits" in subplan for subplan in activity_subplans
    )
    assert (
        prefilter_by_accounts(refresh_stored_events(warehouse), daily_dfs[1]).count()
        == 4
    )


def test_single_day_report_reads_one_applications_partition(spark, warehouse):
    previous_batch = delivery(
        DAY_BEFORE, applications=["B1,pilot,declined,500,gold,web,retail"]
    )
    folder = stage_deliveries(warehouse, delivery(**VALID_DAY_FILES), previous_batch)
    rebuild_clean_layer(warehouse)
    assert_rows_equal(
        reports.scorecard_comparison(spark, folder, None, DAY, "pilot"),
        EXPECTED_REPORT[1:],
    )
    for job, expected_count in (
        (reports.scorecard_version_metrics, 1),
        (reports.enriched_performance, 3),
    ):
        report_df = job(spark, folder, DAY, "pilot")
        assert re.search(
            r"decision.*PartitionFilters: \[[^\]]*2025-01-31",
            get_physical_plan(report_df),
        )
        assert report_df.count() == expected_count


def test_risk_and_account_reports_read_warehouse_clean_layer(
    spark, warehouse, odd_book
):
    for feed, df in StagingTables(spark, odd_book).items():
        warehouse.staging(feed).append(df)
    rebuild_clean_layer(warehouse)
    for name in (
        "application_outcomes",
        "account_daily_balance",
        "spend_while_delinquent",
    ):
        df = getattr(reports, name)(spark, warehouse.root)
        assert all("/clean_" in path for path in df.inputFiles())
        assert_matches_definition(df, name, odd_book)


def test_only_lookups_within_size_threshold_are_broadcast(spark, odd_book, monkeypatch):
    assert (
        get_physical_plan(reports.enriched_performance(spark, odd_book)).count(
            "BroadcastHash"
        )
        == 4
    )
    monkeypatch.setattr("scoremill.sources.files.BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(
        reports.enriched_performance(spark, odd_book)
    )


@pytest.mark.parametrize(
    "name", ["dq_value_checks", "dq_violation_samples", "scorecard_pivot"]
)
def test_each_table_is_scanned_once(spark, odd_book, name):
    assert (
        get_physical_plan(getattr(reports, name)(spark, odd_book)).count("FileScan")
        == 5
    )


@pytest.mark.parametrize(
    "name", ["configured_metrics", "kpi_restatement", "kpi_quality_impact"]
)
def test_table_referenced_twice_reuses_exchange(spark, odd_book, name):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = get_physical_plan(getattr(reports, name)(spark, odd_book))
    assert plan.count("FileScan") == 5 and "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["top_spenders", "dq_violation_samples"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_book, name):
    plan = get_physical_plan(getattr(reports, name)(spark, odd_book))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["weight_of_evidence", "approval_parity", "pilot_gap_decomposition"]
)
def test_characteristic_reports_avoid_window_functions(spark, odd_book, name):
    assert "Window" not in get_physical_plan(getattr(reports, name)(spark, odd_book))


def test_sketches_prune_unused_columns(spark, odd_book):
    transactions_df = StagingTables(spark, odd_book)[TRANSACTIONS]
    for df in (
        find_heavy_hitter_accounts(transactions_df),
        daily_account_sketches(transactions_df),
    ):
        assert (
            "ReadSchema: struct<account_id:string,_run_date:date>"
            in get_physical_plan(df)
        )


def test_work_path_uses_shared_checkpoint_dir():
    def mock_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", applicationId="7", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = mock_cluster_session({"spark.checkpoint.dir": "/cluster/shared"})
    assert new_work_path(session, "step").startswith("/cluster/shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(mock_cluster_session({}), "step")
