"""Tests for statements, arrears episodes and control totals against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from scoremill.accounts.balances import get_valid_movements
from scoremill.accounts.statements import monthly_balances, apply_product_terms
from scoremill.quality.reconciliation import (
    find_duplicate_charges,
    compute_control_totals,
)
from scoremill.risk.episodes import find_arrears_episodes
from scoremill.schemas import PAYMENTS, TRANSACTIONS
from scoremill.warehouse.clean import clean_tables
from scoremill.warehouse.current import current
from scoremill.warehouse.fact import build_fact
from scoremill.warehouse.history import get_account_snapshots
from tests.building import DAY, DAY_AFTER, VALID_DAY_FILES, delivery, staging, table
from tests.comparing import assert_rows_equal


def test_statements_carry_balances_forward_and_include_inactive_months(spark):
    purchases = [
        "T1,C1,0001-01-01,100",
        "T2,C1,2025-01-31,50",
        "T3,C1,9999-12-31,7",
        "T4,C1,,9",
    ]
    staged = staging(
        spark, delivery(transactions=purchases, payments=["P1,C1,2025-03-02,200"])
    )
    movements_df = get_valid_movements(
        *[current(staged[feed], feed) for feed in (TRANSACTIONS, PAYMENTS)]
    )
    balances_df = monthly_balances(movements_df, DAY, date(2025, 3, 1))
    assert_rows_equal(
        balances_df,
        [
            ("C1", date(2025, 1, 1), 100, 50, 0, 150, 30 * 100 + 150, 0, 0),
            ("C1", date(2025, 2, 1), 150, 0, 0, 150, 28 * 150, 0, 0),
            ("C1", date(2025, 3, 1), 150, 0, 200, -50, 150 - 30 * 50, 7 + 9, 0),
        ],
    )

    schema = "product_code string, interest_rate double, credit_limit_max long"
    products_df = table(spark, schema, [("gold", 36.5, 149)])
    statements_df = apply_product_terms(
        balances_df.withColumn("product", F.lit("gold")), products_df
    )
    assert_rows_equal(
        statements_df.select("interest", "over_limit"),
        [(3.15, True), (4.2, True), (0, False)],
    )


def test_arrears_after_cure_start_new_episode(spark):
    states = ["0,0", "30,0", "90,0", "30,0", "0,0", "0,0", ",1"]
    days = [DAY + timedelta(offset) for offset in range(len(states))]
    deliveries = [
        delivery(day, delinquency=[f"C1,{state}", "C2,,"])
        for day, state in zip(days, states)
    ]
    assert_rows_equal(
        find_arrears_episodes(get_account_snapshots(staging(spark, *deliveries))),
        [("C1", 1, days[1], days[4], "90"), ("C1", 2, days[6], None, "default")],
    )


def test_control_totals_reconcile_with_fact_table(spark):
    corrections = delivery(
        hour=21, accounts=["C0,A1,"], transactions=["T3,C4,2025-01-20,210"]
    )
    staged = staging(spark, delivery(**VALID_DAY_FILES), corrections)
    assert_rows_equal(
        compute_control_totals(staged),
        [
            ("transactions", DAY, 1559, 200, 1359, 999, 450, 810),
            ("payments", DAY, 140, 0, 140, 0, 300, 440),
        ],
    )
    fact_df = build_fact(clean_tables(staged))
    assert_rows_equal(
        fact_df.agg(F.sum("txn_amount_30d"), F.sum("pmt_amount_30d")), [(810, 440)]
    )


def test_redelivery_is_not_flagged_as_duplicate_charge(spark):
    charges = ["T1,C1,2025-01-05,9", "T2,C1,2025-1-5,9.00", "T3,C2,2025-01-05,9"]
    staged = staging(
        spark, delivery(transactions=charges), delivery(DAY_AFTER, transactions=charges)
    )
    assert_rows_equal(
        find_duplicate_charges(staged[TRANSACTIONS], TRANSACTIONS),
        [("C1", date(2025, 1, 5), 9, 2, "T1", "T2", 9)],
    )
