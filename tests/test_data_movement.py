"""Tests for shuffle and write volume during warehouse loads and repairs, using synthetic records."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from scoremill.operators.frames import create_local_df
from scoremill.plans.rollback import failed_batch_rollback
from scoremill.schemas import RUN_DATE, RUN_EVENTS, TRANSACTIONS
from scoremill.session import materialize
from scoremill.sources.tables import DatePartitionedTable
from scoremill.warehouse.activity import refresh_stored_events
from scoremill.warehouse.clean import clean, rebuild_clean_layer, rebuild_clean_table
from scoremill.warehouse.fact import build_fact
from tests.building import (
    DAY,
    DAY_BEFORE,
    VALID_DAY_FILES,
    delivery,
    get_physical_plan,
    setting,
    count_shuffled_rows,
    stage_deliveries,
    staging,
)
from tests.comparing import assert_rows_equal

INACTIVE_ACCOUNTS_DELIVERY = delivery(
    DAY_BEFORE, transactions=[f"X{n},old{n},,{n}" for n in range(500)]
)


@pytest.fixture
def first_writes(monkeypatch) -> dict[str, DataFrame]:
    """Capture the first DataFrame written to each date-partitioned table, keyed by table name."""
    writes_by_table = {}
    original_write = DatePartitionedTable._write

    def capture_write(table, commit, df):
        writes_by_table.setdefault(Path(table.path).name, df)
        return original_write(table, commit, df)

    monkeypatch.setattr(DatePartitionedTable, "_write", capture_write)
    return writes_by_table


def test_cleaning_multiple_dates_shuffles_only_duplicate_keys(
    spark, warehouse, first_writes
):
    redelivery = delivery(
        hour=22, transactions=["T1,C4,,7", ",C1,,1", ",C1,,2", *["T2,C1,,3"] * 300]
    )
    staged_df = staging(
        spark, INACTIVE_ACCOUNTS_DELIVERY, delivery(**VALID_DAY_FILES), redelivery
    )[TRANSACTIONS]
    warehouse.staging(TRANSACTIONS).append(staged_df.coalesce(1))
    rebuild_clean_table(warehouse, TRANSACTIONS, None, None)

    assert_rows_equal(
        warehouse.clean(TRANSACTIONS).read(), clean(staged_df, TRANSACTIONS).collect()
    )
    assert count_shuffled_rows(first_writes["clean_transactions"], "amount") == 2 * 3


def test_overpartitioned_input_is_compacted_to_one_file_per_date(spark, warehouse):
    staged_df = staging(
        spark, INACTIVE_ACCOUNTS_DELIVERY, *[delivery(**VALID_DAY_FILES)] * 2
    )[TRANSACTIONS]
    repartitioned_df = materialize(staged_df.repartition(64))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        rebuild_clean_table(warehouse, TRANSACTIONS, None, repartitioned_df)

    stored_df = warehouse.clean(TRANSACTIONS).read()
    assert_rows_equal(stored_df, clean(staged_df, TRANSACTIONS).collect())
    assert len(stored_df.inputFiles()) == 2


def test_partitioned_tables_use_zstd_unless_session_sets_codec(spark, warehouse):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    for session, codec in ((spark, "zstd"), (snappy_session, "snappy")):
        table = DatePartitionedTable(
            session, warehouse.path(codec), TRANSACTIONS.staging_schema
        )
        (file,) = table.append(
            staging(session, INACTIVE_ACCOUNTS_DELIVERY)[TRANSACTIONS].coalesce(1)
        ).inputFiles()
        assert file.endswith(f".{codec}.parquet")


def test_rollback_does_not_shuffle_transactions_from_unaffected_dates(
    spark, warehouse, first_writes
):
    failed_delivery = delivery(
        hour=22, transactions=["T3,C5,2025-01-20,7", "T9,C5,2025-01-20,8"]
    )
    data_dir = stage_deliveries(
        warehouse,
        INACTIVE_ACCOUNTS_DELIVERY,
        delivery(**VALID_DAY_FILES),
        failed_delivery,
    )
    started_at = datetime(2025, 1, 31, 22, tzinfo=UTC)
    events = [
        (1, f"{DAY}/22", "start", started_at, DAY, "started", None),
        (2, f"{DAY}/22", "end", started_at.replace(minute=5), DAY, "failed", None),
    ]
    warehouse.table(RUN_EVENTS).append(
        create_local_df(spark, events, RUN_EVENTS.schema)
    )
    first_writes.clear()
    rollback_df = failed_batch_rollback(spark, data_dir).where(
        "table_name = 'clean_transactions'"
    )

    assert_rows_equal(
        rollback_df.drop("table_name"),
        [(DAY_BEFORE, 500, 0, 0, 500), (DAY, 5, 2, 1, 4)],
    )
    assert 0 < count_shuffled_rows(rollback_df, "amount") < 20
    assert count_shuffled_rows(first_writes["stg_transactions"], "amount") == 0


def test_stored_aggregates_shuffle_only_accounts_with_multiple_events(
    spark, warehouse, first_writes
):
    null_key_delivery = delivery(transactions=["T5,,,1", "T6,,,2", ",C7,,"])
    stage_deliveries(
        warehouse,
        INACTIVE_ACCOUNTS_DELIVERY,
        delivery(**VALID_DAY_FILES),
        null_key_delivery,
    )
    rebuild_clean_table(warehouse, TRANSACTIONS, None, None)
    totals_df = refresh_stored_events(warehouse).select(
        "account_id", RUN_DATE, "txn_ids", "txn_amount"
    )

    multi_event = [("C1", DAY, 2, 150), (None, DAY, 2, 3)]
    single_event = [("C4", DAY, 1, 200), ("C9", DAY, 1, 999), ("C7", DAY, 0, None)]
    assert_rows_equal(
        totals_df,
        multi_event
        + single_event
        + [(f"old{n}", DAY_BEFORE, 1, n) for n in range(500)],
    )
    assert count_shuffled_rows(
        first_writes["account_transactions"], "account_id"
    ) == 2 * len(multi_event)


def test_activity_and_snapshots_reuse_accounts_exchange(spark, warehouse):
    rebuild_clean_layer(warehouse, DAY, staging(spark, delivery(**VALID_DAY_FILES)))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        plan = get_physical_plan(build_fact(warehouse.read_clean()))
    assert re.search(r"ReusedExchange .*hashpartitioning\(account_id", plan)
