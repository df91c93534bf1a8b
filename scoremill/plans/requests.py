"""On-demand reports for a single run date, built from an existing warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.marts.comparison import daily_report, headline_kpis_by_version
from scoremill.marts.kpis import KPI_TYPES, fact_terms
from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.schemas import APPLICATIONS, FACT, INTEGER
from scoremill.session import run_concurrently
from scoremill.sources.inputs import StagingTables, read_lookup_sources, read_lookups
from scoremill.warehouse.clean import rebuild_clean_layer
from scoremill.warehouse.fact import FactWriteResult, enrich_fact, rebuild_fact
from scoremill.warehouse.lookups import refresh_lookups
from scoremill.warehouse.store import Warehouse


@dataclass(frozen=True)
class DailyReports:
    """The fact write result and the three reports produced by a request."""

    saved: FactWriteResult
    comparison: DataFrame
    headlines: DataFrame
    enriched: DataFrame


def run_report_request(
    spark: SparkSession,
    warehouse_dir: str,
    run_date: date,
    version: str | None = None,
    fact_table: str = FACT.name,
) -> DailyReports:
    """Write all fact rows for the date to ``fact_table`` and report on one or all versions."""
    write_result = rebuild_fact(
        Warehouse(spark, warehouse_dir), [run_date], name=fact_table
    )
    fact_df = write_result.rows
    if version is not None:
        fact_df = fact_df.where(F.col("scorecard_version") == version)
    terms = fact_terms(fact_df)
    enriched_df = enrich_fact(fact_df, read_lookups(spark, warehouse_dir))
    return DailyReports(
        write_result, daily_report(terms), headline_kpis_by_version(terms), enriched_df
    )


def run_date_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a warehouse and report on the first date (all versions) and the latest (pilot only)."""
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        [
            lambda: rebuild_clean_layer(
                warehouse, staged=StagingTables(spark, data_dir)
            ),
            lambda: refresh_lookups(warehouse, read_lookup_sources(spark, data_dir)),
        ],
    )
    dates = warehouse.clean(APPLICATIONS).dates() or [date.today()]
    requests = {"fact_first": (dates[0], None), "fact_latest": (dates[-1], "pilot")}
    results = {
        name: run_report_request(spark, warehouse.root, run_date, version, name)
        for name, (run_date, version) in requests.items()
    }

    def combine_reports(fact_table: str, result: DailyReports) -> DataFrame:
        reports = {
            "comparison": result.comparison,
            "version": result.headlines.toDF(
                "scorecard_version", "run_date", *KPI_TYPES
            ),
        }
        saved_df = warehouse.fact(fact_table).read()
        dfs_to_count = {"saved_rows": saved_df, "enriched_rows": result.enriched}
        return union_all(
            prepend_literal_columns(df, fact_table=fact_table, report=name)
            for name, df in reports.items()
        ).withColumns(
            {name: F.lit(df.count()).cast(INTEGER) for name, df in dfs_to_count.items()}
        )

    return union_all(combine_reports(name, result) for name, result in results.items())
