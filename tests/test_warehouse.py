"""Tests for the clean layer, lookups, fact table and run ledger against hand-calculated results."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from scoremill.marts.comparison import daily_report
from scoremill.marts.kpis import application_terms, fact_terms, kpis
from scoremill.operators.frames import create_local_df
from scoremill.schemas import (
    APPLICATIONS,
    CHANNEL_LOOKUP,
    DELINQUENCY,
    FACT,
    FEEDS,
    LOOKUPS,
    PAYMENTS,
    RUN_DATE,
    RUN_EVENTS,
    SEGMENT_LOOKUP,
    TEXT,
    build_schema,
)
from scoremill.session import materialize
from scoremill.warehouse.activity import History
from scoremill.warehouse.clean import (
    clean,
    clean_tables,
    read_clean_table,
    rebuild_clean_layer,
)
from scoremill.warehouse.fact import build_fact, build_windowed_fact, rebuild_fact
from scoremill.warehouse.ledger import RunLedger
from scoremill.warehouse.lookups import (
    LookupKeyError,
    load_lookups,
    refresh_lookups,
    seed_lookups,
)
from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    VALID_DAY_FILES,
    EXPECTED_REPORT,
    delivery,
    get_physical_plan,
    staging,
)
from tests.comparing import assert_rows_equal


def build_clean_tables(spark, *extra_deliveries):
    return clean_tables(staging(spark, delivery(**VALID_DAY_FILES), *extra_deliveries))


def select_application(fact_df, application_id, *columns):
    return fact_df.where(F.col("application_id") == application_id).select(*columns)


def test_deduplication_keeps_latest_delivery_and_breaks_ties_by_lexicographic_max(
    spark,
):
    staged_tables = staging(
        spark,
        delivery(
            delinquency=["C1,90,1", "C2,120,0", "C2,30,0", "C2,,1", ",0,0", ",60,0"]
        ),
        delivery(hour=21, delinquency=["C1,,0"]),
        delivery(DAY_AFTER, delinquency=["C1,0,0"]),
    )
    assert_rows_equal(
        clean(staged_tables[DELINQUENCY], DELINQUENCY).drop("_ingested_at"),
        [
            ("C1", None, 0, DAY),
            ("C2", 30, 0, DAY),
            (None, 60, 0, DAY),
            ("C1", 0, 0, DAY_AFTER),
        ],
    )


def test_null_malformed_option_casts_invalid_numbers_to_null(spark):
    staged_df = staging(
        spark, delivery(payments=['P1,,,"12,50"', "P2,,,void", "P3,,,1e1"])
    )[PAYMENTS]
    assert_rows_equal(clean(staged_df, PAYMENTS).select("amount"), [(12,), (0,), (10,)])
    strict_df = clean(staged_df, PAYMENTS, null_malformed=True)
    assert_rows_equal(strict_df.select("amount"), [(None,), (None,), (10,)])


def test_rebuild_without_staged_rows_clears_only_target_partition(spark, warehouse):
    deliveries = [
        delivery(run_date, **VALID_DAY_FILES) for run_date in (DAY_BEFORE, DAY)
    ]
    rebuild_clean_layer(warehouse, staged=staging(spark, *deliveries))
    assert rebuild_fact(warehouse).record_count == 16

    rebuild_clean_layer(warehouse, DAY, staging(spark, deliveries[0]))
    write_result = rebuild_fact(warehouse, [DAY])
    assert (write_result.record_count, write_result.columns) == (0, FACT.columns)
    assert all(
        table.dates() == [DAY_BEFORE]
        for table in (*map(warehouse.clean, FEEDS), warehouse.fact())
    )


def test_clean_partitions_are_reused_only_when_in_sync_with_staging(spark, warehouse):
    staging_table = warehouse.staging(PAYMENTS)
    clean_table = warehouse.clean(PAYMENTS)

    def assert_dates_in_sync(*run_dates):
        assert clean_table.dates_in_step_with(staging_table) == set(run_dates)
        actual_df = read_clean_table(spark, warehouse.root, PAYMENTS)
        expected_df = clean(staging_table.read(), PAYMENTS)
        assert actual_df.dtypes == expected_df.dtypes
        assert ("Exchange" in get_physical_plan(actual_df)) == (
            list(run_dates) != staging_table.dates()
        )
        assert_rows_equal(actual_df, expected_df.collect())

    deliveries = [
        delivery(run_date, **VALID_DAY_FILES) for run_date in (DAY_BEFORE, DAY)
    ]
    staging_table.append(staging(spark, *deliveries)[PAYMENTS])
    assert_dates_in_sync()
    rebuild_clean_layer(warehouse)
    assert_dates_in_sync(DAY_BEFORE, DAY)

    staging_table.append(
        staging(spark, delivery(hour=21, payments=["P1,C4,,7"]))[PAYMENTS]
    )
    assert_dates_in_sync(DAY_BEFORE)
    rebuild_clean_layer(warehouse, DAY)
    assert_dates_in_sync(DAY_BEFORE, DAY)

    rebuild_clean_layer(warehouse, DAY, staging(spark, delivery(payments=["P8,C8,,8"])))
    assert_dates_in_sync(DAY_BEFORE)
    staging_table.replace_dates(staging(spark)[PAYMENTS], [DAY_BEFORE])
    assert_dates_in_sync()


def test_builds_expected_fact_rows_from_valid_delivery(spark):
    fact_df = build_fact(build_clean_tables(spark))
    no_account_values = (None, *[0] * 11)
    assert fact_df.schema.toNullable() == FACT.schema
    assert_rows_equal(
        fact_df.drop(*APPLICATIONS.attributes, "activation_date", RUN_DATE),
        [
            ("A1", "C1", 1, 2, 150, 75, 1, 100, 100, 0, 0, 0.667, 1),
            ("A4", "C4", 1, 1, 200, 200, 0, 0, 0, 90, 1, 0, 1),
            ("A5", "C5", 1, 0, 0, 0, 1, 40, 40, 0, 0, 0, 1),
            *[
                (application_id, *no_account_values)
                for application_id in ("A2", "A3", "A6")
            ],
        ],
    )
    assert_rows_equal(daily_report(fact_terms(fact_df)), EXPECTED_REPORT)


def test_two_accounts_fan_out_to_four_fact_rows_but_one_windowed_row(spark):
    tables = build_clean_tables(
        spark, delivery(accounts=["C0,A1,2025-01-30"], delinquency=["C0,30,0"])
    )
    columns = ("account_id", "days_past_due", "txn_amount_30d", "payment_ratio")
    assert_rows_equal(
        select_application(build_fact(tables), "A1", *columns),
        [
            (account_id, days_past_due, 150, 0.667)
            for account_id in ("C0", "C1")
            for days_past_due in (0, 30)
        ],
    )
    assert_rows_equal(
        select_application(build_windowed_fact(tables), "A1", *columns),
        [("C1", 30, 100, 1)],
    )


def test_activation_requires_same_run_date_and_success_requires_approval(spark):
    late_delivery = delivery(DAY_AFTER, accounts=["C2,A2,"])
    declined_delivery = delivery(accounts=["C3,A3,"])
    fact_df = build_fact(
        build_clean_tables(spark, late_delivery, declined_delivery)
    ).where("application_id in ('A2', 'A3')")
    assert_rows_equal(
        fact_df.select("decision", "activated_flag", "activation_success"),
        [("approved", 0, 0), ("declined", 1, 0)],
    )


@pytest.mark.parametrize(
    ("history", "spend", "days"),
    [
        (History.ALL, 257, [0, 30, 60]),
        (History.UP_TO_RUN_DATE, 250, [0, 30]),
        (History.SAME_RUN_DATE, 150, [0]),
    ],
)
def test_history_scope_filters_activity_by_run_date(
    spark, warehouse, history, spend, days
):
    tables = build_clean_tables(
        spark,
        delivery(
            DAY_BEFORE,
            transactions=["T1,C1,2025-01-10,100.00"],
            delinquency=["C1,30,0"],
        ),
        delivery(
            DAY_AFTER, transactions=["T9,C1,2025-01-10,7.00"], delinquency=["C1,60,1"]
        ),
    )
    fact_df = materialize(build_fact(tables, history))
    application_df = select_application(
        fact_df, "A1", "txn_amount_30d", "days_past_due"
    )
    assert_rows_equal(
        application_df, [(spend, days_past_due) for days_past_due in days]
    )
    weighted_report_df = daily_report(application_terms(tables, history))
    assert_rows_equal(weighted_report_df, daily_report(fact_terms(fact_df)).collect())
    assert_rows_equal(
        rebuild_fact(warehouse, [DAY], tables, history).rows, fact_df.collect()
    )
    assert rebuild_fact(warehouse, [], tables, history).record_count == 0


def test_seed_lookups_populates_only_uninitialized_tables(spark, warehouse, tmp_path):
    config_path = tmp_path / "lookups.yaml"
    config_path.write_text("ref_channels: [{channel_code: phone}]\nref_segments: []")
    refresh_lookups(warehouse, load_lookups(spark, str(config_path)))
    seed_lookups(warehouse)
    assert [warehouse.table(table_spec).read().count() for table_spec in LOOKUPS] == [
        3,
        1,
        0,
        2,
    ]

    config_path.write_text("ref_channels: [{channel_code: phone, cost: 5}]")
    with pytest.raises(ValueError, match="no columns"):
        load_lookups(spark, str(config_path))


def test_kpis_handle_large_fan_out_without_building_fact_rows(spark):
    account_lines = [f"X{i},A2," for i in range(40_000)]
    terms = application_terms(
        build_clean_tables(spark, delivery(accounts=account_lines))
    )
    assert kpis(terms, []).first().total_applications == 40_000**2 + 5


def test_refresh_lookups_casts_types_and_validates_keys_before_overwrite(
    spark, warehouse
):
    def create_lookup_df(table_spec, *codes):
        string_schema = build_schema(dict.fromkeys(table_spec.columns, TEXT))
        rows = [(code, *["1"] * len(table_spec.attributes)) for code in codes]
        return create_local_df(spark, rows, string_schema)

    refresh_lookups(
        warehouse, {CHANNEL_LOOKUP: create_lookup_df(CHANNEL_LOOKUP, "web", "mail")}
    )
    refresh_lookups(
        warehouse, {CHANNEL_LOOKUP: create_lookup_df(CHANNEL_LOOKUP, "web")}
    )
    for invalid_codes in (["a", "a"], [None]):
        sources = {
            CHANNEL_LOOKUP: create_lookup_df(CHANNEL_LOOKUP, "new"),
            SEGMENT_LOOKUP: create_lookup_df(SEGMENT_LOOKUP, *invalid_codes),
        }
        with pytest.raises(LookupKeyError, match="ref_segments"):
            refresh_lookups(warehouse, sources)
    assert_rows_equal(
        warehouse.table(CHANNEL_LOOKUP).read(), [("web", "1", 1.0, 1.0, 1, 1.0, 1.0)]
    )


def test_ledger_handles_out_of_order_and_duplicate_events(spark, warehouse):
    timestamps = [datetime(2025, 1, 31, hour, tzinfo=UTC) for hour in range(4)]
    events_df = create_local_df(
        spark,
        [
            (1, "done", "start", timestamps[0], DAY, None, None),
            (2, "done", "end", timestamps[0], None, "success", ""),
            (3, "restarted", "start", timestamps[0], DAY_BEFORE, None, None),
            (4, "restarted", "end", timestamps[1], None, "failed", "disk"),
            (5, "restarted", "start", timestamps[2], DAY, None, None),
            (6, "unknown", "end", timestamps[3], None, "success", None),
        ],
        RUN_EVENTS.schema,
    )
    ledger = RunLedger(warehouse)
    for batch_filter in ("event_type = 'end'", "event_id = 5", "event_type = 'start'"):
        ledger.apply(events_df.where(batch_filter))

    assert ledger.apply(events_df).count() == 0
    assert_rows_equal(
        ledger.states(),
        [
            ("done", DAY, timestamps[0], timestamps[0], "success", ""),
            ("restarted", DAY, timestamps[2], None, "started", None),
        ],
    )
