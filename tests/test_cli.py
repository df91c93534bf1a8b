"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import csv
import shutil

import pytest

from scoremill import reports
from scoremill.cli import main
from scoremill.marts.comparison import REPORT
from scoremill.schemas import FACT
from scoremill.sources.exports import read_exported_csv
from scoremill.warehouse.store import Warehouse
from tests.building import DAY, DAY_AFTER, VALID_DAY_FILES, EXPECTED_REPORT, write_drop
from tests.comparing import assert_matches_definition, assert_rows_equal


def test_daily_refresh_backfill_report_and_rollback(spark, tmp_path, odd_book, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output_path = str(tmp_path / "saved")
    warehouse_args = ["--warehouse", warehouse.root]
    first_drop = write_drop(tmp_path / "drops", **VALID_DAY_FILES)
    late_drop = write_drop(
        tmp_path / "drops", DAY_AFTER, applications=["A7"], payments=["P3,C4,,9"]
    )
    main(
        [
            "daily",
            first_drop.path,
            *warehouse_args,
            "--batch-id",
            "first",
            "--lookups",
            odd_book,
        ]
    )
    main(["daily", first_drop.path, *warehouse_args, "--batch-id", "first", "--resume"])
    main(
        [
            "refresh",
            late_drop.path,
            *warehouse_args,
            "--batch-id",
            "late",
            "--restate-reports",
        ]
    )
    main(["backfill", *warehouse_args])
    main(["fact", str(DAY), *warehouse_args, "--table", "january"])
    day = ["--data", warehouse.root, "--run-date", str(DAY)]
    main(["report", "enriched_performance", *day, "--save", output_path])

    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("checks passed", "built 2 run dates", "saved 6 rows")
    )
    for day in (DAY, DAY_AFTER):
        assert (tmp_path / f"warehouse/reports/scorecard_metrics_{day}.csv").is_file()
    assert (
        warehouse.read(FACT.name).count()
        == warehouse.read("stg_applications").count()
        == 7
    )
    fact_rows = warehouse.fact().read_dates([DAY]).collect()
    assert_rows_equal(spark.read.parquet(output_path).select(*FACT.columns), fact_rows)
    assert_rows_equal(warehouse.read("january"), fact_rows)

    main(["rollback", "late", *warehouse_args, "--restate-reports"])
    restated_paths = capsys.readouterr().out.splitlines()
    assert_rows_equal(
        read_exported_csv(spark, restated_paths, REPORT.schema), EXPECTED_REPORT
    )


def test_new_warehouse_uses_bundled_lookups_and_warns(spark, tmp_path, caplog):
    drop = write_drop(tmp_path / "drops", applications=["A1,,,,gold", "A2,,,,unlisted"])
    main(
        [
            "daily",
            drop.path,
            "--warehouse",
            warehouse_dir := str(tmp_path / "warehouse"),
        ]
    )
    fees_df = reports.enriched_performance(spark, warehouse_dir).select(
        "product", "annual_fee"
    )
    assert_rows_equal(fees_df, [("gold", 95), ("unlisted", None)])
    assert "example values" in caplog.text


def test_stream_ingests_files_added_between_runs(spark, odd_book, tmp_path):
    inbox = tmp_path / "inbox"
    output_path = str(tmp_path / "saved")
    command = [
        "stream",
        "activation_match",
        "--inbox",
        str(inbox),
        "--warehouse",
        f"{tmp_path}/w",
    ]
    options_by_table = {"stg_accounts": [], "stg_applications": ["--save", output_path]}
    for table_name in options_by_table:
        (inbox / table_name).mkdir(parents=True)
    for table_name, options in options_by_table.items():
        shutil.copy(f"{odd_book}/{table_name}.parquet", inbox / table_name)
        main([*command, *options])
    assert_matches_definition(
        spark.read.parquet(output_path), "stream_activation_match", odd_book
    )


@pytest.mark.parametrize(
    ("job", "model"),
    [
        ("points_scorecard_fit", "points_scorecard"),
        ("default_model_logistic", "default_logistic"),
    ],
)
def test_saved_model_reproduces_fitted_scores(spark, sample_book, tmp_path, job, model):
    models_dir = str(tmp_path / "models")
    output_path = str(tmp_path / "saved")
    fitted_df = getattr(reports, job)(spark, sample_book, models_dir)
    main(
        [
            "score",
            model,
            "--data",
            sample_book,
            "--models",
            models_dir,
            "--save",
            output_path,
        ]
    )
    columns = ["application_id", "default_probability"]
    assert_rows_equal(
        spark.read.parquet(output_path).select(*columns),
        fitted_df.select(*columns).collect(),
    )


def test_report_export_is_sorted_with_nulls_first(spark, odd_book, tmp_path):
    options = [
        "--save",
        str(tmp_path / "out"),
        "--format",
        "csv",
        "--order-by",
        "application_id",
    ]
    main(["report", "clean_applications", "--data", odd_book, *options])

    parts = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").glob("*.csv"))
    ]
    ids = [row["application_id"] for part in parts for row in csv.DictReader(part)]
    assert ids[0] == "" and ids == sorted(ids)


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == reports.__all__


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="does not take rule_file"):
        main(["report", "top_spenders", "--data", "unused", "--rule-file", "unused"])
