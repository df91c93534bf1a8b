"""Tests for stored tables: atomic commits, partition overwrites, upserts and idempotent batch writes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.schemas import DATE, INTEGER, TEXT, TRANSACTIONS
from scoremill.sources.keyed import TotalsTable
from scoremill.sources.tables import (
    BucketedTable,
    DatePartitionedTable,
    MergeOnReadTable,
    StoredTable,
)
from scoremill.warehouse.current import get_transaction_table
from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    delivery,
    get_physical_plan,
    setting,
    iter_shuffle_subplans,
    staging,
    table,
)
from tests.comparing import assert_rows_equal

TABLE_SCHEMA = "value int, _run_date date"


def inject_partial_failure(df: DataFrame, column: str) -> DataFrame:
    return df.union(
        df.repartition(1).withColumn(column, F.raise_error("made-up outage"))
    )


@pytest.fixture
def dated(spark, warehouse) -> DatePartitionedTable:
    target_table = DatePartitionedTable(
        spark, warehouse.path("dated"), StructType.fromDDL(TABLE_SCHEMA)
    )
    assert target_table.read().count() == 0
    target_table.replace(
        table(spark, TABLE_SCHEMA, [(1, DAY_BEFORE), (2, DAY), (3, DAY_AFTER)])
    )
    return target_table


def test_partition_overwrite_drops_empty_partitions_and_preserves_other_files(
    spark, dated
):
    snapshot_df = dated.read()
    original_files = dated.read_dates([DAY_BEFORE]).inputFiles()
    dated.replace_dates(table(spark, TABLE_SCHEMA, [(9, DAY)]), [DAY, DAY_AFTER])

    assert_rows_equal(dated.read(), [(1, DAY_BEFORE), (9, DAY)])
    assert dated.read_dates([DAY_BEFORE]).inputFiles() == original_files
    assert dated.dates() == [DAY_BEFORE, DAY]
    assert snapshot_df.count() == 3
    assert [path[-10:] for path in dated.superseded_folders()] == [
        str(DAY),
        str(DAY_AFTER),
    ]


def test_partition_overwrite_rejects_rows_outside_target_dates(spark, dated):
    with pytest.raises(ValueError, match="outside"):
        dated.replace_dates(table(spark, TABLE_SCHEMA, [(9, DAY_AFTER)]), [DAY])
    assert dated.read().count() == 3


def test_failed_write_preserves_table_and_leaves_orphan_files_for_retention_cleanup(
    spark, dated
):
    df = table(spark, TABLE_SCHEMA, [(9, DAY)])
    with pytest.raises(Exception, match="made-up outage"):
        dated.replace(inject_partial_failure(df, "value"))
    assert dated.read().count() == 3
    assert dated.superseded_folders() == []

    dated.replace(df)
    (current_version,) = dated.versions()
    assert dated.superseded_folders()
    assert not any(current_version in path for path in dated.superseded_folders())


def test_micro_batch_append_is_idempotent(spark, dated):
    df = table(spark, TABLE_SCHEMA, [(9, DAY)])
    for _ in range(2):
        assert_rows_equal(dated.append(df, batch=5), [(9, DAY)])
    assert dated.read().count() == 4
    with pytest.raises(ValueError, match="lost its progress"):
        dated.append(df, batch=0)


@pytest.mark.parametrize("kind", [StoredTable, DatePartitionedTable])
def test_compaction_preserves_appended_rows_and_batch_progress(spark, warehouse, kind):
    target_table = kind(spark, warehouse.path("log"), StructType.fromDDL(TABLE_SCHEMA))
    target_table.compact_after = 3
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5):
        assert_rows_equal(
            target_table.append(
                table(spark, TABLE_SCHEMA, [(batch_id, DAY)]), batch_id
            ),
            [(batch_id, DAY)],
        )
        assert len(target_table.versions()) <= 3
    assert_rows_equal(target_table.read(), [(batch_id, DAY) for batch_id in range(6)])


@pytest.mark.parametrize(
    "bulk", [0, 3000], ids=["small table", "table larger than its merges"]
)
def test_totals_match_reference_counts_across_merges_and_compaction(
    spark, warehouse, bulk
):
    totals_table = TotalsTable(
        spark, warehouse.path("t"), {"key": TEXT, "day": DATE}, {"n": INTEGER}
    )
    totals_table.compact_after = 3
    rng, expected = random.Random(6), Counter()
    for batch_id in range(5):
        dates = [None, DAY + timedelta(batch_id // 2), DAY_AFTER] + [date.min] * 3 * (
            batch_id == 3
        )
        rows = [
            (rng.choice([None, "", "a"]), rng.choice(dates), 1, sign)
            for sign in (1, 1, -1, -1)
        ]
        rows += (
            [(str(i), DAY, 1, 1) for i in range(bulk)]
            if batch_id == 0
            else [("0", DAY, 1, -1)]
        )
        rows += [("1", DAY, 1, -1)] * (batch_id == 1)
        previous = expected.copy()
        for key, day, _, sign in rows:
            expected[key, day] += sign
        changes_df = totals_table.add(
            table(spark, "key string, day date, n int, sign int", rows), batch_id
        )

        changed_keys = [key for key in expected if expected[key] != previous[key]]
        expected_changes = [
            (*k, counts[k], s)
            for counts, s in ((previous, -1), (expected, 1))
            for k in changed_keys
        ]
        assert_rows_equal(
            changes_df, [change for change in expected_changes if change[2]]
        )
        assert_rows_equal(
            totals_table.read(),
            [(*key, count) for key, count in expected.items() if count],
        )
    matched_df = totals_table.lookup(table(spark, "key string", [(None,), (None,)]))
    assert_rows_equal(
        matched_df,
        [(*key, count) for key, count in expected.items() if count and key[0] is None],
    )


def test_merges_and_compaction_never_shuffle_stored_rows(spark, warehouse, monkeypatch):
    transaction_lines = [f"T{i},C1,2025-01-02,5" for i in range(50)]
    deliveries = [
        delivery(run_date, transactions=transaction_lines)
        for run_date in (DAY_BEFORE, DAY, DAY_AFTER)
    ]
    transaction_table = get_transaction_table(warehouse)
    plans = []
    original_write = BucketedTable._write

    def record_plan_and_write(bucketed_table, previous_commit, df):
        if bucketed_table.path.startswith(warehouse.root):
            plans.append(get_physical_plan(df))
        return original_write(bucketed_table, previous_commit, df)

    monkeypatch.setattr(BucketedTable, "_write", record_plan_and_write)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for daily_delivery in deliveries:
            transaction_table.absorb(staging(spark, daily_delivery)[TRANSACTIONS])
        transaction_table.compact()
    assert [plan.count("Bucketed: true") for plan in plans] == [0, 1, 2, 3]
    assert not any(
        "FileScan" in subplan
        for plan in plans
        for subplan in iter_shuffle_subplans(plan)
    )
    assert transaction_table.read().count() == 50


def test_patches_replace_rows_by_key_before_and_after_compaction(spark, warehouse):
    schema = "key string, value int, _run_date date"
    target_table = MergeOnReadTable(
        spark, warehouse.path("patched"), StructType.fromDDL(schema), "key"
    )
    target_table.compact_after = 3
    unchanged_rows = [("a", 0, DAY_BEFORE), ("b", 0, DAY), ("b", 0, DAY)]
    target_table.replace_dates(
        table(spark, schema, [*unchanged_rows, ("a", 0, DAY), (None, 0, DAY)])
    )
    for num_copies in (3, 1, 2):
        patch_rows = [("a", num_copies, DAY), (None, num_copies, DAY)] * num_copies
        target_table.patch(table(spark, schema, patch_rows))
        assert_rows_equal(target_table.read(), unchanged_rows + patch_rows)
    assert len(target_table.last_commit().folders) == 3


def test_transaction_upsert_handles_out_of_order_data_duplicates_and_failed_merges(
    spark, warehouse
):
    later = delivery(DAY, transactions=["T1,C2,,", "T2,C1,2025-01-02,5"])
    earlier = delivery(DAY_BEFORE, transactions=["T1,C1,2025-01-01,9"])
    later, earlier = (
        staging(spark, daily_delivery)[TRANSACTIONS]
        for daily_delivery in (later, earlier)
    )
    transaction_table = get_transaction_table(warehouse)

    transaction_table.absorb(later)
    with pytest.raises(Exception, match="made-up outage"):
        transaction_table.absorb(inject_partial_failure(earlier, "amount"))
    assert transaction_table.read().count() == 2
    transaction_table.absorb(earlier)
    assert transaction_table.absorb(later).count() == 0
    assert_rows_equal(
        transaction_table.read().select(*TRANSACTIONS.columns, "first_run_date"),
        [("T1", "C2", None, None, DAY_BEFORE), ("T2", "C1", date(2025, 1, 2), 5, DAY)],
    )
