"""The daily scorecard report and related views of its seven KPIs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.functions.calendar import date_range
from scoremill.functions.ratios import zero_if_null
from scoremill.marts.kpis import (
    KPI_TYPES,
    TOTAL_COLUMNS,
    application_terms,
    fact_terms,
    kpi_columns,
    kpis,
    pool,
)
from scoremill.operators.frames import (
    join_null_safe,
    prepend_literal_columns,
    union_all,
)
from scoremill.quality.checks import load_staging_and_rules
from scoremill.quality.quarantine import clean_all_and_accepted
from scoremill.quality.rules import Rules
from scoremill.schemas import (
    APPLICATIONS,
    CODES,
    DATE,
    DIMENSIONS,
    DOUBLE,
    RUN_DATE,
    SCORECARDS,
    TEXT,
    FeedTables,
    Layout,
)
from scoremill.session import materialize
from scoremill.sources.exports import export_csv
from scoremill.sources.files import FileStore
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.activity import History
from scoremill.warehouse.clean import open_clean_tables
from scoremill.warehouse.fact import filter_fact_inputs
from scoremill.warehouse.store import Warehouse

REPORT_GROUP_COLUMNS = ["run_date", *DIMENSIONS]
REPORT = Layout(
    "scorecard_metrics",
    {"run_date": DATE, **dict.fromkeys(DIMENSIONS, TEXT), **KPI_TYPES},
)


def daily_report(kpi_inputs: DataFrame) -> DataFrame:
    """Compute KPIs per run date, scorecard version, product, channel and segment."""
    return kpis(kpi_inputs, REPORT_GROUP_COLUMNS)


def report_path(warehouse: Warehouse, run_date: date) -> str:
    return warehouse.path(f"reports/{REPORT.name}_{run_date}.csv")


def export_report(
    warehouse: Warehouse, report: DataFrame, run_dates: Collection[date] = ()
) -> list[str]:
    """Write one sorted CSV file per run date of ``report``, and return the paths.

    Any date in ``run_dates`` with no rows gets a header-only file, which overwrites any stale
    report for that date.
    """
    stem = F.concat(F.lit(f"{REPORT.name}_"), "run_date")
    paths = export_csv(
        report, warehouse.path("reports"), stem, REPORT.columns, DIMENSIONS
    )
    empty_report_paths = {report_path(warehouse, day) for day in run_dates}.difference(
        paths
    )
    for path in empty_report_paths:
        files = FileStore(warehouse.spark, path)
        with files.scratch(warehouse.path("reports")) as temp_dir:
            files.write_text(f"{temp_dir}/header.csv", ",".join(REPORT.columns) + "\n")
            files.publish(f"{temp_dir}/header.csv", path)
    return sorted([*paths, *empty_report_paths])


def publish_reports(warehouse: Warehouse, run_dates: Collection[date]) -> list[str]:
    """Export the reports for ``run_dates`` from the stored fact table, and return their paths."""
    kpi_inputs = fact_terms(warehouse.fact().read_dates(run_dates))
    return export_report(warehouse, daily_report(kpi_inputs), run_dates)


def headline_kpis_by_version(kpi_inputs: DataFrame) -> DataFrame:
    """Compute KPIs per non-null version and run date, with short names and 0 for empty cohorts."""
    keys = ["scorecard_version", "run_date"]
    return kpis(kpi_inputs.dropna(subset="scorecard_version"), keys).select(
        *keys,
        "total_applications",
        F.col("approval_rate_pct").alias("approval_rate"),
        zero_if_null("activation_rate_pct").alias("activation_rate"),
        "avg_credit_score",
        F.col("default_rate_pct").alias("default_rate"),
        zero_if_null("avg_spend_amount_30d").alias("avg_spend_amount"),
        zero_if_null("avg_payment_amount_30d").alias("avg_payment_amount"),
    )


def compare_scorecard_kpis(kpi_inputs: DataFrame) -> DataFrame:
    """Pivot both scorecards' KPIs into columns over a cube of product, channel and segment.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null codes. It adds 4, 2
    and 1 when product, channel and segment, respectively, are rolled up.
    """
    version = F.col("scorecard_version")
    version_totals = [
        F.sum(F.when(version == scorecard, F.col(name))).alias(f"{scorecard}_{name}")
        for scorecard in SCORECARDS
        for name in TOTAL_COLUMNS
    ]
    measures = [
        column for scorecard in SCORECARDS for column in kpi_columns(f"{scorecard}_")
    ]
    return (
        pool(kpi_inputs.where(version.isin(*SCORECARDS)), DIMENSIONS)
        .cube(*CODES)
        .agg(F.grouping_id().alias("rolled_up"), *version_totals)
        .select("rolled_up", *CODES, *measures)
    )


def rolling_kpis(
    kpi_inputs: DataFrame, run_dates: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute both scorecards' KPIs over a trailing window for every day ``run_dates`` spans."""
    keys = ["scorecard_version", "window_end"]
    date_spine = (
        run_dates.agg(date_range(F.min(RUN_DATE), F.max(RUN_DATE)).alias("days"))
        .select(F.explode("days").alias("window_end"))
        .select(
            F.explode(F.lit(list(SCORECARDS))).alias("scorecard_version"), "window_end"
        )
    )
    window_ends = date_range("run_date", F.date_add("run_date", window_days - 1))
    daily_totals = pool(kpi_inputs, ["scorecard_version", "run_date"])
    window_totals = pool(
        daily_totals.withColumn("window_end", F.explode(window_ends)), keys
    )
    return date_spine.join(window_totals, keys, "left").select(*keys, *kpi_columns())


def find_restatements(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Return one row per report group and KPI whose value differs between two daily reports."""
    baseline = reported.withColumnsRenamed(
        {name: f"reported_{name}" for name in KPI_TYPES}
    )
    metric_pairs = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.col(f"reported_{name}").cast(DOUBLE).alias("reported_value"),
            F.col(name).cast(DOUBLE).alias("restated_value"),
        )
        for name in KPI_TYPES
    ]
    return (
        join_null_safe(baseline, restated, REPORT_GROUP_COLUMNS, "inner")
        .select(*REPORT_GROUP_COLUMNS, F.inline(F.array(*metric_pairs)))
        .where(~F.col("reported_value").eqNullSafe(F.col("restated_value")))
    )


def quality_impact(staged: FeedTables, rules: Rules) -> DataFrame:
    """Compute each version's KPIs from all staged rows and from non-quarantined rows only."""
    kpi_inputs = union_all(
        prepend_literal_columns(application_terms(tables), basis=basis)
        for basis, tables in clean_all_and_accepted(staged, rules).items()
    )
    return kpis(kpi_inputs, ["basis", "scorecard_version"])


def _load_application_terms(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    version: str | None = None,
) -> DataFrame:
    tables = open_clean_tables(spark, data_dir)
    return application_terms(
        filter_fact_inputs(tables, run_date and [run_date], version)
    )


def scorecard_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    version: str | None = None,
) -> DataFrame:
    """Compute the seven KPIs per run date, scorecard, product, channel and segment; export as CSV.

    A report filtered by ``version`` is not exported, as it would overwrite the full daily report.
    """
    report = materialize(
        daily_report(_load_application_terms(spark, data_dir, run_date, version))
    )
    if version is None:
        export_report(Warehouse(spark, out_dir), report, [run_date] if run_date else [])
    return report


def scorecard_version_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    version: str | None = None,
) -> DataFrame:
    """Compute the seven headline KPIs per scorecard version and run date."""
    return headline_kpis_by_version(
        _load_application_terms(spark, data_dir, run_date, version)
    )


def scorecard_pivot(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compare pilot and existing KPIs side by side, with all subtotals and the grand total."""
    return compare_scorecard_kpis(_load_application_terms(spark, data_dir, run_date))


def kpi_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's rolling seven-day KPIs for every calendar date."""
    return rolling_kpis(
        _load_application_terms(spark, data_dir),
        StagingTables(spark, data_dir)[APPLICATIONS],
    )


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published KPI values that would change if their run date were rebuilt today."""
    tables = open_clean_tables(spark, data_dir)
    return find_restatements(
        reported=daily_report(application_terms(tables, History.UP_TO_RUN_DATE)),
        restated=daily_report(application_terms(tables, History.ALL)),
    )


def kpi_quality_impact(
    spark: SparkSession, data_dir: str, rule_file: ConfigFile = QUALITY_RULES
) -> DataFrame:
    """Compare each version's KPIs with and without quarantined rows."""
    return quality_impact(*load_staging_and_rules(spark, data_dir, rule_file))
