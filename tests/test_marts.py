"""Tests for report export and config-driven metrics."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
import yaml

from scoremill.marts.comparison import REPORT, daily_report, export_report
from scoremill.marts.configured import MetricError, load_catalog, metrics_by_dimension
from scoremill.marts.kpis import application_terms
from scoremill.operators.frames import create_local_df
from scoremill.schemas import FACT
from scoremill.session import materialize
from scoremill.sources.exports import read_exported_csv
from scoremill.warehouse.clean import clean_tables
from scoremill.warehouse.fact import build_fact
from tests.building import DAY, VALID_DAY_FILES, delivery, staging
from tests.comparing import assert_rows_equal


def catalog(tmp_path, *metrics: dict):
    path = tmp_path / "metrics.yaml"
    path.write_text(
        yaml.safe_dump({"dimensions": ["decision"], "metrics": list(metrics)})
    )
    return load_catalog(path)


def test_exported_report_is_sorted_and_round_trips(spark, warehouse):
    products = ["gold ", '"a,""b"""', "", "gold", " gold"]
    applications = [
        f"A{n},pilot,approved,700,{p},web,retail" for n, p in enumerate(products)
    ]
    tables = clean_tables(staging(spark, delivery(applications=applications)))
    report_df = materialize(daily_report(application_terms(tables)))
    (path,) = export_report(warehouse, report_df)

    csv_rows = csv.DictReader(Path(path).read_text().splitlines())
    assert path.endswith("/scorecard_metrics_2025-01-31.csv")
    assert [row["product"] for row in csv_rows] == [
        "",
        " gold",
        'a,"b"',
        "gold",
        "gold ",
    ]
    assert_rows_equal(
        read_exported_csv(spark, [path], REPORT.schema), report_df.collect()
    )

    export_report(warehouse, report_df.where("false"), [DAY])
    assert Path(path).read_text().splitlines() == [",".join(REPORT.columns)]


def test_metrics_and_dimensions_can_be_added_through_config(spark, tmp_path):
    max_score_metric = {
        "name": "top",
        "sql_expression": "max(bureau_score)",
        "table_columns": ["bureau_score"],
    }
    fact_df = build_fact(clean_tables(staging(spark, delivery(**VALID_DAY_FILES))))
    ratio_metric = max_score_metric | {"name": "8th", "divided_by": "8"}
    assert_rows_equal(
        metrics_by_dimension(
            fact_df, catalog(tmp_path, max_score_metric, ratio_metric)
        ),
        [
            (DAY, "decision", "approved", "top", 800),
            (DAY, "decision", "approved", "8th", 100),
            (DAY, "decision", "declined", "top", 400),
            (DAY, "decision", "declined", "8th", 50),
        ],
    )


def test_invalid_metric_definitions_raise(spark, tmp_path):
    metric = {
        "name": "income",
        "sql_expression": "avg(income)",
        "table_columns": ["income"],
    }
    with pytest.raises(MetricError, match="has no columns"):
        metrics_by_dimension(
            create_local_df(spark, [], FACT.schema), catalog(tmp_path, metric)
        )
    with pytest.raises(MetricError, match="no source table"):
        catalog(tmp_path, metric | {"source_table": "wages"})
    with pytest.raises(MetricError, match="twice"):
        catalog(tmp_path, metric, metric)
