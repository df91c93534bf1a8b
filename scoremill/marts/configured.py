"""Metrics declared in a YAML file. ``config/metrics.yaml`` describes the format."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import ACTIVITY_METRICS, METRICS, ConfigFile, read_config
from scoremill.functions.calendar import month_start
from scoremill.functions.collections import to_named_map
from scoremill.functions.ratios import fraction, rounded_ratio
from scoremill.operators.frames import union_all
from scoremill.operators.skew import salted_join
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    FACT,
    INTEGER_TOTAL,
    PAYMENTS,
    DOUBLE,
    RUN_DATE,
    TEXT,
    TRANSACTIONS,
    FeedTables,
)
from scoremill.session import materialize
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.activity import APPLICATION_DAY_KEYS, sum_measures
from scoremill.warehouse.clean import clean, clean_tables, open_clean_tables
from scoremill.warehouse.fact import build_fact

ACTIVITY_TABLES = {
    feed.clean_name: feed for feed in (TRANSACTIONS, PAYMENTS, DELINQUENCY)
}


class MetricError(ValueError):
    """Raised for an invalid metric configuration, such as an unknown table or column."""


@dataclass(frozen=True)
class Metric:
    name: str
    sql_expression: str
    table_columns: list[str]
    description: str = ""
    source_table: str = FACT.name
    divided_by: str | None = None
    decimals: int | None = None
    join_condition: str = "fact.account_id = source.account_id"

    def aggregate(self) -> Column:
        value = F.expr(self.sql_expression)
        if self.decimals is not None:
            return rounded_ratio(value, F.expr(self.divided_by or "1"), self.decimals)
        return fraction(value, F.expr(self.divided_by)) if self.divided_by else value


@dataclass(frozen=True)
class MetricCatalog:
    dimensions: list[str]
    metrics: list[Metric]

    def aggregates(self, source_table: str, source_df: DataFrame) -> dict[str, Column]:
        """Validate a source table's required columns and return its metric expressions by name."""
        metrics = [
            metric for metric in self.metrics if metric.source_table == source_table
        ]
        if not metrics:
            raise MetricError(f"no metric is declared for {source_table}")
        required = {
            "dimensions": self.dimensions,
            **{m.name: m.table_columns for m in metrics},
        }
        for name, columns in required.items():
            _require_columns(name, columns, source_table, source_df)
        return {metric.name: metric.aggregate() for metric in metrics}


def load_catalog(path: ConfigFile = METRICS) -> MetricCatalog:
    """Read and validate a metric file."""
    config = yaml.safe_load(read_config(path))
    metrics = [Metric(**entry) for entry in config["metrics"]]
    declared = set()
    for metric in metrics:
        if metric.source_table not in SOURCE_TABLES | ACTIVITY_TABLES:
            raise MetricError(
                f"{metric.name}: there is no source table {metric.source_table}"
            )
        if (metric.source_table, metric.name) in declared:
            raise MetricError(f"{metric.name} is declared twice")
        declared.add((metric.source_table, metric.name))
    return MetricCatalog(config["dimensions"], metrics)


def metrics_by_group(
    staged: FeedTables, catalog: MetricCatalog, source_table: str
) -> DataFrame:
    """Compute a source table's metrics in wide format, grouped by run date and all dimensions."""
    source_df = SOURCE_TABLES[source_table](staged)
    aggregates = catalog.aggregates(source_table, source_df)
    return source_df.groupBy(
        F.col(RUN_DATE).alias("run_date"), *catalog.dimensions
    ).agg(*[expr.alias(name) for name, expr in aggregates.items()])


def metrics_by_dimension(fact_df: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """Compute fact metrics in long format, grouped by run date and each dimension separately."""
    aggregates = catalog.aggregates(FACT.name, fact_df)
    keys = ["run_date", "dimension_name", "dimension_value"]
    dim_map = to_named_map({name: F.col(name) for name in catalog.dimensions}, TEXT)
    return (
        fact_df.select(
            "*", F.col(RUN_DATE).alias("run_date"), F.explode(dim_map).alias(*keys[1:])
        )
        .groupBy(*keys)
        .agg(to_named_map(aggregates, DOUBLE).alias("metrics"))
        .select(*keys, F.explode("metrics").alias("metric_name", "metric_value"))
    )


def metrics_on_activity(tables: FeedTables, catalog: MetricCatalog) -> DataFrame:
    """Compute ``ACTIVITY_TABLES`` metrics in long format, grouped by run date and all dimensions.

    Each group aggregates its accounts' rows that satisfy the join condition, across all run dates,
    counting each row once. Metrics with the same table and condition are computed in one pass.
    """
    aggs_by_join: dict[tuple[str, str], dict[str, Column]] = defaultdict(dict)
    for metric in catalog.metrics:
        if feed := ACTIVITY_TABLES.get(metric.source_table):
            _require_columns(
                metric.name, metric.table_columns, metric.source_table, tables[feed]
            )
            aggs_by_join[metric.source_table, metric.join_condition][
                metric.name
            ] = metric.aggregate()
    if not aggs_by_join:
        raise MetricError(f"no metric is declared for any of {list(ACTIVITY_TABLES)}")

    join_key = F.struct(*APPLICATION_DAY_KEYS).alias("day")
    linked_accounts_df = tables[ACCOUNTS].dropna(subset="application_id")
    accounts_df = linked_accounts_df.select(join_key, *ACCOUNTS.columns, RUN_DATE)
    applications_df = tables[APPLICATIONS].select(join_key, *APPLICATIONS.attributes)
    joined_df = materialize(
        salted_join(accounts_df, applications_df, "day").drop("day")
    )
    _require_columns("dimensions", catalog.dimensions, FACT.name, joined_df)
    aliases = {RUN_DATE: "run_date", **{name: name for name in catalog.dimensions}}
    group_columns = [
        F.col("fact")[column].alias(name) for column, name in aliases.items()
    ]
    fact_df = joined_df.select("account_id", F.struct("*").alias("fact"))

    def compute_metrics(source_table: str, join_condition: str) -> DataFrame:
        activity_df = tables[ACTIVITY_TABLES[source_table]]
        source_df = activity_df.select("account_id", F.struct("*").alias("source"))
        return (
            salted_join(source_df, fact_df, "account_id")
            .where(join_condition)
            .select("source.*", "fact")
            .groupBy(*group_columns, F.lit(source_table).alias("source_table"))
            .agg(
                to_named_map(aggs_by_join[source_table, join_condition], DOUBLE).alias(
                    "metrics"
                )
            )
            .select("*", F.explode("metrics").alias("metric_name", "metric_value"))
            .drop("metrics")
        )

    return union_all(compute_metrics(*key) for key in aggs_by_join)


def _require_columns(
    name: str, columns: list[str], table_name: str, df: DataFrame
) -> None:
    if missing_columns := sorted(set(columns) - set(df.columns)):
        raise MetricError(f"{name}: {table_name} has no columns {missing_columns}")


def transaction_activity(staged: FeedTables) -> DataFrame:
    """Count dated ``transactions`` and account-level ``active_months`` for each application."""
    monthly_df = (
        clean(staged[TRANSACTIONS], TRANSACTIONS)
        .groupBy("account_id", month_start("transaction_date").alias("month"))
        .agg(F.count("transaction_date").alias("transactions"))
        .where(F.col("transactions") > 0)
    )
    account_totals_df = monthly_df.groupBy("account_id").agg(
        F.count("*").alias("active_months"), F.sum("transactions").alias("transactions")
    )
    return _aggregate_per_application(account_totals_df, staged)


def payment_activity(staged: FeedTables) -> DataFrame:
    """Count ``payments`` and ``on_time_payments`` for each application.

    Staged payments must be read with ``payment_status``, a column added to the schema later.
    """
    on_time_count = F.count_if(F.col("payment_status") == "on_time")
    account_totals_df = (
        clean(staged[PAYMENTS], PAYMENTS, extras=["payment_status"])
        .groupBy("account_id")
        .agg(F.count("*").alias("payments"), on_time_count.alias("on_time_payments"))
    )
    return _aggregate_per_application(account_totals_df, staged)


def delinquency_activity(staged: FeedTables) -> DataFrame:
    """Aggregate delinquency snapshot counts and total days past due for each application."""
    days_past_due = F.col("days_past_due")
    account_totals_df = (
        clean(staged[DELINQUENCY], DELINQUENCY)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.count(days_past_due).alias("snapshots_with_days"),
            F.sum(days_past_due.cast(INTEGER_TOTAL)).alias("total_days_past_due"),
        )
    )
    return _aggregate_per_application(account_totals_df, staged)


def _aggregate_per_application(
    account_totals_df: DataFrame, staged: FeedTables
) -> DataFrame:
    """Join cleaned applications to totals of their same-run-date accounts, each counted once."""
    totals_df = (
        clean(staged[ACCOUNTS], ACCOUNTS)
        .join(account_totals_df, "account_id")
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg(*sum_measures(account_totals_df))
    )
    return clean(staged[APPLICATIONS], APPLICATIONS).join(
        totals_df, APPLICATION_DAY_KEYS
    )


SOURCE_TABLES = {
    FACT.name: lambda staged: build_fact(clean_tables(staged)),
    "transaction_activity": transaction_activity,
    "payment_activity": payment_activity,
    "delinquency_activity": delinquency_activity,
}


def configured_metrics(
    spark: SparkSession, data_dir: str, metric_file: ConfigFile = METRICS
) -> DataFrame:
    """Compute all configured fact metrics by run date and each configured dimension separately."""
    catalog = load_catalog(metric_file)
    return metrics_by_dimension(build_fact(open_clean_tables(spark, data_dir)), catalog)


def configured_activity_metrics(
    spark: SparkSession, data_dir: str, metric_file: ConfigFile = ACTIVITY_METRICS
) -> DataFrame:
    """Compute all configured metrics on the cleaned activity tables for each report group."""
    return metrics_on_activity(
        open_clean_tables(spark, data_dir), load_catalog(metric_file)
    )


def avg_transaction_frequency(
    spark: SparkSession, data_dir: str, metric_file: ConfigFile = METRICS
) -> DataFrame:
    """Compute the average transaction count per active account-month for each report group."""
    staged = StagingTables(spark, data_dir)
    return metrics_by_group(staged, load_catalog(metric_file), "transaction_activity")


def payment_consistency_rate(
    spark: SparkSession, data_dir: str, metric_file: ConfigFile = METRICS
) -> DataFrame:
    """Compute the percentage of on-time payments for each report group."""
    staged = StagingTables(spark, data_dir, extras={PAYMENTS: ["payment_status"]})
    return metrics_by_group(staged, load_catalog(metric_file), "payment_activity")


def delinquency_severity_score(
    spark: SparkSession, data_dir: str, metric_file: ConfigFile = METRICS
) -> DataFrame:
    """Compute the average days past due for each report group."""
    staged = StagingTables(spark, data_dir)
    return metrics_by_group(staged, load_catalog(metric_file), "delinquency_activity")
