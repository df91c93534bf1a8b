"""Delinquency analysis: vintage curves, survival curves and monthly roll rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.calendar import month_start
from scoremill.functions.ratios import fraction, zero_if_null
from scoremill.schemas import DELINQUENCY, INTEGER, RUN_DATE, FeedTables
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import last_run_date
from scoremill.warehouse.history import get_account_snapshots
from scoremill.warehouse.outcomes import (
    map_accounts_to_applications,
    booked,
    with_application,
)

STATES = ["current", "30", "60", "90", "default"]


def arrears_state() -> Column:
    """Classify a snapshot as one of ``STATES``. Null days past due are treated as current."""
    state = F.when(F.col("default_flag") == 1, "default")
    for days in (90, 60, 30):
        state = state.when(F.col("days_past_due") >= days, str(days))
    return state.otherwise("current")


def build_survival_data(staged: FeedTables) -> DataFrame:
    """Count ``accounts`` by version, ``opened_on``, ``days_observed`` and ``days_to_default``."""
    first_defaults_df = (
        get_account_snapshots(staged)
        .where(F.col("default_flag") == 1)
        .groupBy("account_id")
        .agg(F.min(RUN_DATE).alias("defaulted_on"))
    )
    accounts_df = map_accounts_to_applications(staged).join(
        first_defaults_df, "account_id", "left"
    )
    days_to_default = F.datediff("defaulted_on", "opened_on").alias("days_to_default")
    return (
        with_application(accounts_df, staged, ["scorecard_version"])
        .groupBy("scorecard_version", "opened_on", days_to_default)
        .agg(F.count("*").alias("accounts"))
        .withColumn(
            "days_observed", F.datediff(last_run_date(staged[DELINQUENCY]), "opened_on")
        )
        .where(F.col("days_observed") >= 0)
    )


def compute_vintage_curves(survival_df: DataFrame, step_days: int = 15) -> DataFrame:
    """Compute cumulative default rates by cohort month and age, over accounts at least that old."""
    ages = F.sequence(F.lit(0).cast(INTEGER), "days_observed", F.lit(step_days))
    defaulted_accounts = F.when(
        F.col("days_to_default") <= F.col("age_days"), F.col("accounts")
    )
    return (
        survival_df.withColumn("age_days", F.explode(ages))
        .groupBy(
            "scorecard_version",
            month_start("opened_on").alias("cohort_month"),
            "age_days",
        )
        .agg(
            F.sum("accounts").alias("observed"),
            zero_if_null(F.sum(defaulted_accounts)).alias("defaults"),
        )
        .withColumn("default_rate", fraction(F.col("defaults"), F.col("observed")))
    )


def compute_survival_curves(survival_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier default-free survival per scorecard version and account age in days.

    Accounts that have not defaulted are right-censored, so all cohorts contribute to one curve. It
    has a row for every age with a default or censoring. ``std_error`` uses Greenwood's formula.
    """
    has_defaulted = F.col("days_to_default").isNotNull()
    exit_age = F.greatest(F.coalesce("days_to_default", "days_observed"), F.lit(0))
    events_df = survival_df.groupBy(
        "scorecard_version", exit_age.cast(INTEGER).alias("age_days")
    ).agg(
        zero_if_null(F.sum(F.when(has_defaulted, F.col("accounts")))).alias("defaults"),
        zero_if_null(F.sum(F.when(~has_defaulted, F.col("accounts")))).alias(
            "censored"
        ),
    )
    version_window = Window.partitionBy("scorecard_version")
    age_asc = version_window.orderBy("age_days")
    age_desc = version_window.orderBy(F.desc("age_days"))
    at_risk = F.col("at_risk")
    defaults = F.col("defaults")
    greenwood_sum = F.sum(
        zero_if_null(fraction(defaults / at_risk, at_risk - defaults))
    ).over(age_asc)
    return (
        events_df.withColumn(
            "at_risk", F.sum(defaults + F.col("censored")).over(age_desc)
        )
        .withColumn("survival", F.product(1 - defaults / at_risk).over(age_asc))
        .withColumn("std_error", F.col("survival") * F.sqrt(greenwood_sum))
    )


def compute_state_durations(staged: FeedTables) -> DataFrame:
    """Return the month-end ``state`` per account and ``month`` with a snapshot, its ``length`` in
    months, and the ``next_state``, which is null if no later month has a snapshot."""
    month_end_df = (
        get_account_snapshots(staged)
        .groupBy("account_id", month_start(RUN_DATE).alias("month"))
        .agg(*[F.max_by(name, RUN_DATE).alias(name) for name in DELINQUENCY.attributes])
        .select("account_id", "month", arrears_state().alias("state"))
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    intervals_df = month_end_df.withColumns(
        {
            f"next_{name}": F.lead(name).over(account_window)
            for name in ("month", "state")
        }
    )
    first_unobserved_month = F.add_months(
        month_start(last_run_date(staged[DELINQUENCY])), 1
    )
    duration = F.months_between(
        F.coalesce("next_month", first_unobserved_month), "month"
    ).cast("int")
    return intervals_df.withColumn("length", duration).drop("next_month")


def count_monthly_transitions(staged: FeedTables) -> DataFrame:
    """Count ``accounts`` by version, ``roll_month``, ``from_state`` and ``to_state``.

    The month after the last observed month holds the closing portfolio, with a null ``to_state``.
    Intervals between snapshots are aggregated before being exploded into months, which avoids
    producing a row per account per month.
    """
    within_interval = F.col("step") < F.col("length")
    to_state = F.when(within_interval, F.col("state")).otherwise(F.col("next_state"))
    return (
        booked(compute_state_durations(staged), staged, ["scorecard_version"])
        .groupBy("scorecard_version", "month", "state", "length", "next_state")
        .count()
        .withColumn("step", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy(
            "scorecard_version",
            F.add_months("month", "step").alias("roll_month"),
            F.col("state").alias("from_state"),
            to_state.alias("to_state"),
        )
        .agg(F.sum("count").alias("accounts"))
    )


def compute_roll_rates(transitions_df: DataFrame) -> DataFrame:
    """Compute each observed transition's share of the accounts in its ``from_state`` that month."""
    from_state_window = Window.partitionBy(
        "scorecard_version", "roll_month", "from_state"
    )
    roll_rate = fraction(F.col("accounts"), F.sum("accounts").over(from_state_window))
    return transitions_df.dropna(subset="to_state").withColumn("roll_rate", roll_rate)


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative default rates by account age for each scorecard and monthly cohort."""
    return compute_vintage_curves(
        build_survival_data(read_source_tables(spark, data_dir))
    )


def default_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a time-to-default survival curve for each scorecard, including censored accounts."""
    return compute_survival_curves(
        build_survival_data(read_source_tables(spark, data_dir))
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorecard's roll rates between month-end arrears states."""
    return compute_roll_rates(
        count_monthly_transitions(read_source_tables(spark, data_dir))
    )
