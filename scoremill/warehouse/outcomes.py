"""Application outcomes across all run dates, used as input to the risk reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null
from scoremill.functions.scores import valid_score
from scoremill.operators.skew import salted_join
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    DIMENSIONS,
    FeedTables,
)
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import current
from scoremill.warehouse.fact import is_approved


def applicants(staged: FeedTables) -> DataFrame:
    """Return one row per application with its first run date and latest attributes and decision."""
    return current(staged[APPLICATIONS], APPLICATIONS).select(
        "application_id",
        *DIMENSIONS,
        F.col("first_run_date").alias("applied_date"),
        valid_score(F.col("bureau_score")).alias("score"),
        is_approved().alias("approved"),
    )


def map_accounts_to_applications(staged: FeedTables) -> DataFrame:
    """Return one row per account with its latest application ID and its opening date."""
    return current(staged[ACCOUNTS], ACCOUNTS).select(
        "account_id", "application_id", F.col("first_run_date").alias("opened_on")
    )


def with_application(
    df: DataFrame, staged: FeedTables, columns: Sequence[str]
) -> DataFrame:
    """Inner join account-level rows to their applications, adding the given ``columns``."""
    applications = applicants(staged).select("application_id", *columns)
    return salted_join(df, applications, "application_id", gauge=staged[ACCOUNTS])


def booked_accounts(staged: FeedTables, columns: Sequence[str]) -> DataFrame:
    """Return accounts that have a matching application, with ``columns`` from that application."""
    return with_application(map_accounts_to_applications(staged), staged, columns)


def booked(df: DataFrame, staged: FeedTables, columns: Sequence[str]) -> DataFrame:
    """Like ``with_application``, but join via ``account_id``. Assumes few rows per account."""
    return with_application(
        df.join(map_accounts_to_applications(staged), "account_id"), staged, columns
    )


def build_application_outcomes(
    staged: FeedTables, account_totals: DataFrame | None = None
) -> DataFrame:
    """Return ``applicants`` with account counts and arrears from the accounts' latest snapshots.

    If provided, ``account_totals`` must have one row per ``account_id``. Its other columns are
    summed per application and added to the result.
    """
    snapshots = current(staged[DELINQUENCY], DELINQUENCY).select(*DELINQUENCY.columns)
    accounts = map_accounts_to_applications(staged).join(
        snapshots, "account_id", "left"
    )
    measure_columns = []
    if account_totals is not None:
        accounts = accounts.join(account_totals, "account_id", "left")
        measure_columns = account_totals.drop("account_id").columns
    per_application = accounts.groupBy("application_id").agg(
        F.count("*").alias("accounts"),
        F.max("days_past_due").alias("days_past_due"),
        F.bool_or(F.col("default_flag") == 1).alias("defaulted"),
        *[F.sum(name).alias(name) for name in measure_columns],
    )
    applications = applicants(staged)
    return applications.join(per_application, "application_id", "left").select(
        *applications.columns,
        zero_if_null("accounts").alias("accounts"),
        F.col("accounts").isNotNull().alias("activated"),
        zero_if_null("days_past_due").alias("days_past_due"),
        F.col("defaulted").eqNullSafe(True).alias("defaulted"),
        *measure_columns,
    )


def application_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application with its latest decision, activation and default status."""
    return build_application_outcomes(read_source_tables(spark, data_dir))
