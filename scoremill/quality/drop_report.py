"""Data quality reports for drops, computed from their CSV files before staging."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.operators.frames import create_local_df
from scoremill.quality.checks import CHECK_KEYS, count_invalid_values
from scoremill.quality.rules import Rules, TableRules, load_rules, get_feed_rules
from scoremill.schemas import DATE, FEEDS, INTEGER, TEXT, Feed, build_schema
from scoremill.session import materialize, run_concurrently
from scoremill.sources.archive import restored_archive
from scoremill.sources.drops import Drops, read_drops
from scoremill.sources.exports import export_csv, export_json
from scoremill.warehouse.store import Warehouse

_REPORT_KEY_TYPES = {
    "table_name": TEXT,
    "run_date": DATE,
    "batch_id": TEXT,
    "check_name": TEXT,
}


class _CheckResult(NamedTuple):
    check_name: str
    n_affected: int
    details: str
    severity: str = "ERROR"


def check_drops(drops: Drops, rules: Rules, check_duplicates: bool = True) -> DataFrame:
    """Validate drops against the rules and return one row per drop, table and check.

    The headers determine which checks apply and the results of the file and column checks.
    Invalid values are then counted in a single pass over the records of all drops.
    """
    if not check_duplicates:
        rules = {
            name: replace(table_rules, duplicate_checks=())
            for name, table_rules in rules.items()
        }
    header_results = []
    for feed in FEEDS:
        columns_by_drop = drops.columns_by_drop(feed.file_name)
        for drop_id in drops.ids:
            file_results = _check_header(
                feed, rules.get(feed.name), columns_by_drop.get(drop_id)
            )
            header_results += [
                (feed.name, *drop_id, *result) for result in file_results
            ]
    column_types = {
        **_REPORT_KEY_TYPES,
        "n_affected": INTEGER,
        "details": TEXT,
        "severity": TEXT,
    }
    header_results_df = create_local_df(
        drops.spark, header_results, build_schema(column_types)
    )

    checks = {feed: get_feed_rules(feed, rules).checks for feed in FEEDS}
    records = {
        feed: drops.records(
            feed.file_name, sorted({check.column for check in feed_checks})
        )
        for feed, feed_checks in checks.items()
    }
    failures_df = (
        count_invalid_values(records, checks).groupBy(*CHECK_KEYS).sum("occurrences")
    )
    report_df = header_results_df.join(
        failures_df.toDF(*_REPORT_KEY_TYPES, "failing"), list(_REPORT_KEY_TYPES), "left"
    ).withColumn("n_affected", F.coalesce("failing", "n_affected"))
    passed = (F.col("severity") == "INFO") | (F.col("n_affected") == 0)
    return report_df.select(
        "run_date",
        "batch_id",
        "table_name",
        "check_name",
        "severity",
        passed.alias("passed"),
        "n_affected",
        "details",
    )


def summarize_drop_results(report_df: DataFrame) -> DataFrame:
    """Aggregate a report to one row per drop, with ``passed`` true if no check failed."""
    return report_df.groupBy("run_date", "batch_id").agg(
        F.count("*").alias("checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        F.bool_and("passed").alias("passed"),
    )


def publish_report(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    """Write each drop's report as a JSON array and as CSV, and return the materialized report.

    The path is ``quality/batch=<id>/dq_report_<run date>``, as one date can have several drops.
    """
    report_df = materialize(report_df)
    export_df = report_df.withColumnsRenamed(
        {"table_name": "table", "check_name": "check"}
    )
    path_stem = F.concat(
        F.lit("batch="), F.url_encode("batch_id"), F.lit("/dq_report_"), "run_date"
    )
    columns = export_df.drop("run_date", "batch_id").columns
    run_concurrently(
        warehouse.spark,
        [
            partial(
                export,
                export_df,
                warehouse.path("quality"),
                path_stem,
                columns,
                ["table", "check"],
            )
            for export in (export_json, export_csv)
        ],
    )
    return report_df


def _check_header(
    feed: Feed, rules: TableRules | None, columns: list[str] | None
) -> Iterator[_CheckResult]:
    """Yield a file's header check results, plus zero-count placeholders for row-level checks."""
    if rules is None:
        yield _CheckResult(
            "table_in_schema", 1, f"the rule file has no entry for {feed.name}"
        )
        return
    if columns is None:
        yield _CheckResult("file_exists", 1, f"{feed.file_name} was not delivered")
        return
    missing = [name for name in rules.required if name not in columns]
    yield _CheckResult("required_columns_missing", len(missing), str(missing))
    if extra := [name for name in columns if name not in rules.required]:
        yield _CheckResult("extra_columns_present", len(extra), str(extra), "INFO")
    for check in rules.checks:
        if check.column in columns:
            yield _CheckResult(check.name, 0, check.details)


def drop_quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
    check_duplicates: bool = True,
) -> DataFrame:
    """Check every drop's CSV files against the rules, and export the reports as JSON and CSV."""
    rules = load_rules(rule_file)
    with restored_archive(spark, data_dir) as drop_dirs:
        report_df = check_drops(read_drops(spark, drop_dirs), rules, check_duplicates)
        return publish_report(Warehouse(spark, out_dir), report_df)
