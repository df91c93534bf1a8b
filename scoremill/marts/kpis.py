"""The seven scorecard KPIs, computed as ratios of additive totals.

Subtotals, rolling windows and pivots sum the totals before dividing, so rounded values are never
averaged. The totals match the fact table but can be computed without building it: an application
with k accounts and m snapshots fans out to k * m fact rows, so it is weighted by k * m instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.ratios import money_total, zero_if_null, rounded_ratio
from scoremill.operators.frames import union_all
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    DIMENSIONS,
    INTEGER,
    INTEGER_TOTAL,
    DOUBLE,
    RUN_DATE,
    FeedTables,
)
from scoremill.warehouse.activity import (
    APPLICATION_DAY_KEYS,
    History,
    build_activity_events,
    attach_totals,
)
from scoremill.warehouse.fact import is_approved

KPI_TYPES = {
    "total_applications": INTEGER,
    "approval_rate_pct": DOUBLE,
    "activation_rate_pct": DOUBLE,
    "avg_credit_score": DOUBLE,
    "default_rate_pct": DOUBLE,
    "avg_spend_amount_30d": DOUBLE,
    "avg_payment_amount_30d": DOUBLE,
}
TOTAL_COLUMNS = (
    "rows",
    "approved",
    "approved_and_activated",
    "scored",
    "score_sum",
    "default_sum",
    "activated",
    "spend_sum",
    "payment_sum",
)


def fact_terms(fact_df: DataFrame) -> DataFrame:
    """Return each fact row's ``run_date``, dimensions and contribution to ``TOTAL_COLUMNS``."""
    return _select_terms(
        fact_df, F.lit(1), F.col("activated_flag"), F.col("default_flag")
    )


def application_terms(
    tables: FeedTables, history_scope: History = History.ALL
) -> DataFrame:
    """Compute the ``fact_terms`` totals directly from the cleaned tables, at application grain."""
    snapshots_df = tables[DELINQUENCY].select(
        "account_id",
        RUN_DATE,
        F.lit(1).alias("snapshots"),
        F.col("default_flag").cast(INTEGER_TOTAL).alias("flags"),
    )
    amounts_df = build_activity_events(tables).select(
        "account_id", RUN_DATE, "txn_amount", "pmt_amount"
    )
    events_df = _filter_joinable_rows(
        union_all([amounts_df, snapshots_df]), "account_id"
    )
    accounts_df = _filter_joinable_rows(tables[ACCOUNTS], "application_id").select(
        "account_id", *APPLICATION_DAY_KEYS
    )
    application_totals_df = (
        attach_totals(accounts_df, events_df, history_scope)
        .groupBy(*APPLICATION_DAY_KEYS)
        .agg(
            F.count("*").alias("accounts"),
            F.count("account_id").alias("named_accounts"),
            F.sum(F.coalesce("snapshots", F.lit(1))).alias("snapshots"),
            F.sum("flags").alias("flags"),
            money_total(F.sum("txn_amount")).alias("txn_amount_30d"),
            money_total(F.sum("pmt_amount")).alias("pmt_amount_30d"),
        )
    )
    return _select_terms(
        tables[APPLICATIONS].join(application_totals_df, APPLICATION_DAY_KEYS, "left"),
        rows=F.coalesce(F.col("accounts") * F.col("snapshots"), F.lit(1)),
        activated=zero_if_null(F.col("named_accounts") * F.col("snapshots")),
        defaults=zero_if_null(F.col("accounts") * F.col("flags")),
    )


def pool(terms_df: DataFrame, group_by: Sequence[str | Column]) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` per group. The result can be re-aggregated to a coarser grain."""
    return terms_df.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def kpi_columns(prefix: str = "") -> list[Column]:
    """Build KPI expressions from aggregated totals. ``prefix`` applies to both input and output
    column names. For an empty group, every KPI except the count is null."""
    totals = {name: F.col(prefix + name) for name in TOTAL_COLUMNS}
    kpi_exprs = [
        zero_if_null(totals["rows"]),
        rounded_ratio(100 * totals["approved"], totals["rows"], 2),
        rounded_ratio(100 * totals["approved_and_activated"], totals["approved"], 2),
        rounded_ratio(totals["score_sum"], totals["scored"], 1),
        rounded_ratio(100 * totals["default_sum"], totals["rows"], 2),
        rounded_ratio(totals["spend_sum"], totals["activated"], 2),
        rounded_ratio(totals["payment_sum"], totals["activated"], 2),
    ]
    return [
        expr.alias(prefix + name)
        for name, expr in zip(KPI_TYPES, kpi_exprs, strict=True)
    ]


def kpis(terms_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the seven KPIs for each combination of ``group_by`` values in the data."""
    return pool(terms_df, group_by).select(*group_by, *kpi_columns())


def _filter_joinable_rows(df: DataFrame, join_key: str) -> DataFrame:
    """Drop rows with a null join key or run date.

    Applied for every ``History`` so that reports with different scopes share one shuffle.
    """
    return df.where(F.col(join_key).isNotNull() & F.col(RUN_DATE).isNotNull())


def _select_terms(
    df: DataFrame, rows: Column, activated: Column, defaults: Column
) -> DataFrame:
    approved = is_approved().cast(INTEGER)
    score = F.col("bureau_score").cast(INTEGER_TOTAL)
    terms = {
        "rows": rows,
        "approved": approved * rows,
        "approved_and_activated": approved * activated,
        "scored": F.when(score.isNotNull(), rows),
        "score_sum": score * rows,
        "default_sum": defaults.cast(INTEGER_TOTAL),
        "activated": activated,
        "spend_sum": F.col("txn_amount_30d") * activated,
        "payment_sum": F.col("pmt_amount_30d") * activated,
    }
    return df.select(
        F.col(RUN_DATE).alias("run_date"),
        *DIMENSIONS,
        *[terms[name].alias(name) for name in TOTAL_COLUMNS],
    )
