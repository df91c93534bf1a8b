"""Monthly account statements with balances and interest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.accounts.balances import get_valid_movements, load_purchases_and_payments
from scoremill.functions.calendar import month_start
from scoremill.functions.ratios import fraction, money_total
from scoremill.operators.frames import union_all
from scoremill.schemas import (
    ACCOUNTS,
    PAYMENTS,
    PRODUCT_LOOKUP,
    DOUBLE,
    RUN_DATE,
    TRANSACTIONS,
)
from scoremill.session import materialize
from scoremill.sources.inputs import read_lookup
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.lookups import join_lookup
from scoremill.warehouse.outcomes import booked_accounts

_DAYS_PER_YEAR = 365


def monthly_balances(
    movements: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Compute monthly balances from each account's first movement through ``end_date``'s month.

    Inactive months are included. Movements before the month of ``start_date`` are carried into
    its opening balance, so an outlier date cannot generate centuries of statements. Movements with
    a null date or after the last month are excluded from balances and reported on the final
    statement as ``unplaced_spend`` and ``unplaced_paid``. ``balance_days`` is the sum of the
    month's end-of-day balances.
    """
    day = F.col("activity_date")
    month = F.col("statement_month")
    first_month = month_start(F.lit(start_date))
    last_month = month_start(F.lit(end_date))
    net = money_total("spend") - money_total("paid")
    days_outstanding = F.datediff(F.last_day(day), day) + 1
    measures = {
        "spend": F.col("spend"),
        "paid": F.col("paid"),
        "net_days": net * days_outstanding,
    }
    is_posted = (month_start(day) <= last_month).eqNullSafe(True)
    amounts = {
        name: F.when(is_posted & (day >= first_month), x)
        for name, x in measures.items()
    }
    unposted_amounts = {
        f"unplaced_{name}": F.when(~is_posted, F.col(name))
        for name in ("spend", "paid")
    }
    amounts |= unposted_amounts
    active_month = F.when(
        is_posted, F.greatest(month_start(day), first_month)
    ).otherwise(last_month)
    monthly_totals = movements.groupBy(
        "account_id", active_month.alias("active_month")
    ).agg(
        F.sum(F.when(is_posted, net)).alias("net"),
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
    )

    account_window = Window.partitionBy("account_id").orderBy("active_month")
    period_end = F.coalesce(
        F.lead("active_month").over(account_window), F.add_months(last_month, 1)
    )
    periods = monthly_totals.select(
        "*",
        money_total(F.sum("net").over(account_window)).alias("closing_balance"),
        F.months_between(period_end, "active_month").cast("int").alias("months"),
    )
    gap_filled = periods.withColumn(
        "idle", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    ).select(
        "account_id",
        F.add_months("active_month", "idle").alias("statement_month"),
        *[
            money_total(F.when(F.col("idle") == 0, F.col(name))).alias(name)
            for name in amounts
        ],
        "closing_balance",
    )
    opening_balance = money_total(F.col("closing_balance") - net)
    return gap_filled.select(
        "account_id",
        month,
        opening_balance.alias("opening_balance"),
        "spend",
        "paid",
        "closing_balance",
        (opening_balance * F.day(F.last_day(month)) + F.col("net_days")).alias(
            "balance_days"
        ),
        *unposted_amounts,
    )


def apply_product_terms(balances: DataFrame, products: DataFrame) -> DataFrame:
    """Join ``monthly_balances`` output to terms on ``product`` to add interest and limit flags.

    ``interest`` is simple interest on a positive average daily balance, with no grace period; it
    is not added to the balance. ``interest`` and ``over_limit`` are null if the terms are missing.
    """
    balance_days = F.col("balance_days")
    days_in_month = F.day(F.last_day("statement_month"))
    daily_rate = F.col("interest_rate") / 100 / _DAYS_PER_YEAR
    return join_lookup(
        balances, "product", products, "interest_rate", "credit_limit_max"
    ).select(
        *balances.drop("balance_days").columns,
        fraction(balance_days, days_in_month).alias("average_daily_balance"),
        (F.greatest(balance_days.cast(DOUBLE), F.lit(0.0)) * daily_rate).alias(
            "interest"
        ),
        (F.col("closing_balance") > F.col("credit_limit_max")).alias("over_limit"),
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly balances, interest and limit breaches per booked account since opening."""
    staged = read_source_tables(spark, data_dir)
    dimension_cols = ["scorecard_version", "product"]
    feeds = (ACCOUNTS, TRANSACTIONS, PAYMENTS)
    run_dates = union_all(staged[feed].select(RUN_DATE) for feed in feeds)
    date_bounds = run_dates.agg(F.min(RUN_DATE), F.max(RUN_DATE)).first()
    accounts = materialize(booked_accounts(staged, dimension_cols))
    openings = accounts.select("account_id", F.col("opened_on").alias("activity_date"))
    movements = get_valid_movements(*load_purchases_and_payments(spark, data_dir))
    balances = monthly_balances(union_all([movements, openings]), *date_bounds)
    enriched = balances.join(accounts, "account_id").select(
        *dimension_cols, *balances.columns
    )
    return apply_product_terms(enriched, read_lookup(spark, data_dir, PRODUCT_LOOKUP))
