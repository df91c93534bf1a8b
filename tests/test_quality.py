"""Tests for data quality rule files, per-drop reports, the quality gate and quarantine."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoremill.quality.checks import dq_duplicate_ids, dq_value_checks
from scoremill.quality.drop_report import (
    check_drops,
    publish_report,
    summarize_drop_results,
)
from scoremill.quality.gate import HELD_DROPS, stage_valid_drops
from scoremill.quality.quarantine import quarantine
from scoremill.quality.rules import load_rules
from scoremill.schemas import FEEDS, PAYMENTS
from scoremill.session import materialize
from scoremill.sources.drops import read_drops
from tests.books import generate_edge_case_tables
from tests.building import DAY, VALID_DAY_FILES, delivery, staging, write_drop
from tests.comparing import assert_rows_equal


def select_findings(report_df, condition="not passed"):
    return report_df.where(condition).select("table_name", "check_name", "n_affected")


def test_valid_drop_passes_with_and_without_duplicate_checks(spark, tmp_path):
    drops = read_drops(spark, [write_drop(tmp_path / "b", **VALID_DAY_FILES)])
    assert_rows_equal(
        summarize_drop_results(check_drops(drops, load_rules())),
        [(DAY, "b", 19, 0, True)],
    )
    assert_rows_equal(
        summarize_drop_results(check_drops(drops, load_rules(), False)),
        [(DAY, "b", 15, 0, True)],
    )


def test_violations_are_counted_per_check(spark, tmp_path):
    # The input contains intentionally invalid values.
    folder = write_drop(
        tmp_path / "b",
        applications="application_id,decision,bureau_score,promo\n"
        "a,approved,299\na,Approved,300\nb,,850\n,declined,851\n,declined,\n",
        accounts=[
            "1,,2025-01-31",
            "2,,2025-1-5",
            "3,,2025-02-30",
            "4,,31/01/2025",
            "5,,",
        ],
        transactions=[
            f"{n},,2025-01-31,{text}" for n, text in enumerate(["-0.01", "0", "", "x"])
        ],
        delinquency=["c,30,0", "c,30.0,1", "c,45,0", "c,abc,0"],
    )
    report_df = materialize(check_drops(read_drops(spark, [folder]), load_rules()))
    assert_rows_equal(
        select_findings(report_df),
        [
            ("applications", "required_columns_missing", 4),
            ("applications", "invalid_enum(decision)", 2),
            ("applications", "out_of_range(bureau_score)", 3),
            ("applications", "duplicate_id(application_id)", 4),
            ("accounts", "invalid_date(activation_date)", 3),
            ("transactions", "negative_values(amount)", 2),
            ("payments", "file_exists", 1),
            ("delinquency", "invalid_enum(days_past_due)", 2),
        ],
    )
    info_df = select_findings(report_df, "passed and severity = 'INFO'")
    assert_rows_equal(info_df, [("applications", "extra_columns_present", 1)])


def test_custom_rules_check_extra_columns_and_flag_omitted_tables(spark, tmp_path):
    rule_file = tmp_path / "rules.json"
    rule_file.write_text(
        json.dumps({"payments": {"enums": {"pay.status": ["on_time"]}}})
    )
    drops = read_drops(
        spark, [write_drop(tmp_path / "b", payments="pay.status\non_time\nlate\n")]
    )

    omitted_table_findings = [
        (feed.name, "table_in_schema", 1) for feed in FEEDS if feed != PAYMENTS
    ]
    report_df = check_drops(drops, load_rules(rule_file))
    assert_rows_equal(
        select_findings(report_df),
        [("payments", "invalid_enum(pay.status)", 1), *omitted_table_findings],
    )


def test_custom_rules_apply_to_extra_staging_columns(spark, odd_book, tmp_path):
    rule_file = tmp_path / "rules.json"
    rule_file.write_text(
        json.dumps({"payments": {"enums": {"payment_status": ["on_time"]}}})
    )
    statuses = [
        row["payment_status"]
        for row in generate_edge_case_tables(seed=1)["stg_payments"]
    ]

    violation_count_df = dq_value_checks(spark, odd_book, rule_file).agg(
        F.sum("n_affected")
    )
    assert_rows_equal(
        violation_count_df, [(len(statuses) - statuses.count("on_time"),)]
    )
    assert dq_duplicate_ids(spark, odd_book, rule_file).count() == 0


def test_load_rules_raises_on_missing_file_or_unknown_key(tmp_path):
    rule_file = tmp_path / "rules.json"
    with pytest.raises(FileNotFoundError):
        load_rules(rule_file)
    rule_file.write_text(json.dumps({"payments": {"enum": {}}}))
    with pytest.raises(ValueError, match="enum"):
        load_rules(rule_file)


def test_publish_report_writes_json_and_csv_per_drop(spark, warehouse, tmp_path):
    folders = [
        write_drop(tmp_path / "full", **VALID_DAY_FILES),
        write_drop(tmp_path / "bare"),
    ]
    publish_report(warehouse, check_drops(read_drops(spark, folders), load_rules()))

    for batch_id, check_count in (("full", 19), ("bare", 5)):
        stem = Path(warehouse.path(f"quality/batch={batch_id}/dq_report_2025-01-31"))
        json_entries = json.loads(stem.with_suffix(".json").read_text())
        csv_rows = list(
            csv.DictReader(stem.with_suffix(".csv").read_text().splitlines())
        )
        assert len(json_entries) == check_count
        assert list(csv_rows[0]) == [
            "table",
            "check",
            "severity",
            "passed",
            "n_affected",
            "details",
        ]
        assert [row["details"] for row in csv_rows] == [
            entry["details"] for entry in json_entries
        ]


def test_quality_gate_blocks_entire_failing_drop(spark, warehouse, tmp_path):
    extra_column_files = VALID_DAY_FILES | {
        "delinquency": "account_id,days_past_due,default_flag,extra\nC1,0,0,x\n"
    }
    invalid_files = VALID_DAY_FILES | {"payments": ["P1,C1,2025-01-25,-1"]}
    folders = [
        write_drop(tmp_path / "wider", **extra_column_files),
        write_drop(tmp_path / "flawed", **invalid_files),
    ]
    result_df = stage_valid_drops(warehouse, read_drops(spark, folders), load_rules())

    assert_rows_equal(
        result_df,
        [(DAY, "wider", 20, 0, True, 16, 0), (DAY, "flawed", 19, 1, False, 0, 16)],
    )
    held_df = warehouse.table(HELD_DROPS).read().select("batch_id", "check_name")
    assert_rows_equal(held_df, [("flawed", "negative_values(amount)")])


def test_quarantine_preserves_raw_values_in_accepted_and_rejected_rows(
    spark, warehouse
):
    batch = delivery(
        payments=["P1,C1,2025-1-5, 7 ", "P1,C1,2025-1-5, 7 ", ",C1,soon,-1"]
    )
    split = quarantine(warehouse, staging(spark, batch), load_rules())[PAYMENTS]

    reasons = "invalid_date(payment_date),missing_id,negative_values(amount)"
    assert_rows_equal(split.accepted, batch[PAYMENTS][:2])
    assert_rows_equal(split.rejected, [(*batch[PAYMENTS][2], reasons)])
