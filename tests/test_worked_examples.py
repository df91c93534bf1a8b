"""End-to-end report tests on small datasets with hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from scoremill import reports
from scoremill.quality.rules import load_rules
from scoremill.risk.recoveries import aggregate_losses
from scoremill.warehouse.lookups import seed_lookups
from tests.building import (
    DAY,
    DAY_AFTER,
    VALID_DAY_FILES,
    delivery,
    stage_deliveries,
    table,
)
from tests.comparing import assert_rows_equal


def applications(
    version: str, channel: str, num_approved: int, num_declined: int
) -> list[str]:
    decisions = enumerate(["approved"] * num_approved + ["declined"] * num_declined)
    return [
        f"{version}{channel}{i},{version},{decision},700,gold,{channel},retail"
        for i, decision in decisions
    ]


def test_exposure_is_total_outstanding_balance_of_booked_accounts(spark, warehouse):
    # C5 has no delinquency snapshot. In February, C1 defaults and C4 remains in default.
    february_delivery = delivery(
        DAY_AFTER, transactions=["T5,C5,,100"], delinquency=["C1,0,1"]
    )
    input_dir = stage_deliveries(
        warehouse, delivery(**VALID_DAY_FILES), february_delivery
    )
    assert_rows_equal(
        reports.expected_credit_loss(spark, input_dir, loss_given_default=0.5),
        [
            ("existing", "default", 1, 50, 1, 25),
            ("pilot", "default", 1, 200, 1, 100),
            ("pilot", "current", 1, 60, 0, 0),
        ],
    )


def test_loss_given_default_nets_out_reversed_recoveries(spark):
    entries = [("C1", "recovery", cents) for cents in (2500, 2500, -2500)]
    entries += [("C1", "write_off", 7500), ("C1", "fee", 199), ("C9", "write_off", 100)]
    accounts_df = table(
        spark,
        "account_id string, scorecard_version string, product string",
        [("C1", "v", "p")],
    )
    schema = "account_id string, entry_type string, amount_cents long"
    assert_rows_equal(
        aggregate_losses(table(spark, schema, entries), accounts_df),
        [("v", "p", 1, 25, 75, Decimal("1.99"), 0.75), (None, None, 1, 0, 1, 0, 1)],
    )


def test_statements_include_all_booked_accounts_and_unallocated_payments(
    spark, warehouse
):
    extra_delivery = delivery(
        accounts=["C6,A2,"], payments=["P3,C5,,7", "P4,C5,2099-12-31,1"], hour=21
    )
    input_dir = stage_deliveries(
        warehouse,
        delivery(**VALID_DAY_FILES),
        extra_delivery,
        delivery(DAY_AFTER, accounts=["C7,A2,"]),
    )
    january = date(2025, 1, 1)
    columns = ["account_id", "statement_month", "closing_balance", "unplaced_paid"]
    assert_rows_equal(
        reports.monthly_statements(spark, input_dir).select(*columns),
        [
            (account_id, january, balance, 0)
            for account_id, balance in dict(C1=50, C4=200, C5=-40, C6=0).items()
        ]
        + [
            (account_id, DAY_AFTER, balance, 0)
            for account_id, balance in dict(C1=50, C4=200, C6=0).items()
        ]
        + [("C5", DAY_AFTER, -40, 8), ("C7", DAY_AFTER, 0, 0)],
    )


def test_arrears_episodes_include_accounts_without_applications(spark, warehouse):
    unmatched_delivery = delivery(
        DAY_AFTER, accounts=["C7,A9,"], delinquency=["C7,30,0", "C8,60,0"]
    )
    episodes_df = reports.arrears_episodes(
        spark,
        stage_deliveries(warehouse, delivery(**VALID_DAY_FILES), unmatched_delivery),
    )
    assert_rows_equal(
        episodes_df.select(
            "scorecard_version", "account_id", "worst_state", "days_in_arrears"
        ),
        [("pilot", "C4", "default", 1), (None, "C7", "30", 0), (None, "C8", "60", 0)],
    )


def test_rare_code_is_reported_but_not_used_as_parity_reference_group(spark, warehouse):
    decision_counts = {
        "web": (300, 300),
        "branch": (90, 110),
        "broker": (60, 140),
        "wbe": (30, 0),
    }
    lines = [
        line
        for channel in decision_counts
        for line in applications("pilot", channel, *decision_counts[channel])
    ]
    parity_df = reports.approval_parity(
        spark, stage_deliveries(warehouse, delivery(applications=lines))
    )
    assert_rows_equal(
        parity_df.where("characteristic = 'channel'").select(
            "bin", "impact_ratio", "flagged"
        ),
        [
            ("web", 1, False),
            ("branch", 0.9, False),
            ("broker", 0.6, True),
            ("wbe", 2, False),
        ],
    )


def test_pilot_gap_decomposes_into_mix_and_rate_effects(spark, warehouse):
    lines = applications("existing", "web", 3, 3) + applications(
        "existing", "branch", 0, 2
    )
    lines += applications("pilot", "web", 2, 0) + applications("pilot", "branch", 0, 2)
    input_dir = stage_deliveries(warehouse, delivery(applications=lines))
    decomposition_df = reports.pilot_gap_decomposition(spark, input_dir)
    channel_effects_df = decomposition_df.where(
        "characteristic = 'channel' and metric_name = 'approval'"
    )
    assert_rows_equal(
        channel_effects_df.select("bin", "mix_effect", "rate_effect"),
        [("web", -0.25 * 0.75, 0.5 * 0.625), ("branch", 0, 0)],
    )


def test_survival_curve_right_censors_recently_opened_accounts(spark, warehouse):
    input_dir = stage_deliveries(
        warehouse,
        delivery(
            applications=["A1,pilot,,,,,"], accounts=["C1,A1,", "C2,A1,", "C3,A1,"]
        ),
        delivery(DAY + timedelta(2), delinquency=["C1,90,1"]),
        delivery(DAY + timedelta(5), accounts=["C4,A1,"]),
        delivery(DAY + timedelta(10), delinquency=["C2,90,1"]),
    )
    survival_df = reports.default_survival_curves(spark, input_dir)
    early_std_error = 0.75 * math.sqrt(1 / 12)
    late_std_error = 0.375 * math.sqrt(1 / 12 + 1 / 2)
    assert_rows_equal(
        survival_df.select("age_days", "at_risk", "defaults", "survival", "std_error"),
        [
            (2, 4, 1, 0.75, early_std_error),
            (5, 3, 0, 0.75, early_std_error),
            (10, 2, 1, 0.375, late_std_error),
        ],
    )


def test_arrival_lag_uses_first_delivery_date(spark, warehouse):
    first_day_lines = [
        "T1,C1,2025-01-28,1",
        "T2,C1,2025-01-28,1",
        "T3,C1,2025-03-01,1",
        "T4,C1,,1",
    ]
    second_day_lines = ["T1,C1,2025-01-28,1", "T5,C1,2025-01-28,1"]
    input_dir = stage_deliveries(
        warehouse,
        delivery(transactions=first_day_lines),
        delivery(DAY_AFTER, transactions=second_day_lines),
    )
    lags_df = reports.activity_arrival_lag(spark, input_dir).drop("table_name")
    assert_rows_equal(lags_df, [(0, 1, 0.25), (3, 2, 0.75), (4, 1, 1)])


def test_suggests_corrections_only_for_unambiguous_matches(spark, warehouse):
    # IDs and codes are intentionally misspelled.
    malformed_delivery = delivery(
        applications=["a1,,,,Gold ,,", "b2,,,,onyx,,", "B2,,,,gold,,"],
        accounts=["C1, A1,", "C2,b2 ,", "C3,a1,", "C4,z9,"],
    )
    input_dir = stage_deliveries(warehouse, malformed_delivery)
    seed_lookups(warehouse)
    columns = ["value", "row_count", "probably_meant"]
    assert_rows_equal(
        reports.dq_near_miss_keys(spark, input_dir).select(*columns), [(" A1", 1, "a1")]
    )
    unknown_codes_df = reports.dq_unknown_codes(spark, input_dir).select(*columns)
    assert_rows_equal(unknown_codes_df, [("Gold ", 1, "gold"), ("onyx", 1, None)])


def test_value_checks_compare_numbers_without_precision_loss(spark):
    num_digits = 60
    invalid_values = {
        "bureau_score": [
            "850.00000000000001",
            "299.99999999999999",
            f"850.{'0' * num_digits}1",
            "1e400",
        ],
        "days_past_due": [
            "30.000000000000001",
            "1e-400",
            f"89.{'9' * num_digits}",
            "-30",
            None,
        ],
        "default_flag": [f"0.{'9' * num_digits}", f"1.{'0' * num_digits}1", "1d"],
        "amount": ["-1e-400", f"-0.{'0' * 400}1", "NaN"],
    }
    valid_values = {
        "bureau_score": [
            "850.000",
            " 8.5e2 ",
            "0300",
            f"849.{'9' * num_digits}",
            "300.00000000000001",
        ],
        "days_past_due": ["30.0", "+3E1", "-0", "0e99", "900e-1"],
        "default_flag": ["1.", ".1e1"],
        "amount": ["1e-400", "-0.00", "-0e-5", None],
    }
    checks = {
        check.column: check
        for feed_rules in load_rules().values()
        for check in feed_rules.value_checks
    }
    for column in invalid_values:
        input_df = table(
            spark,
            "text string",
            [(value,) for value in invalid_values[column] + valid_values[column]],
        )
        invalid_df = input_df.where(checks[column].fails(F.col("text")))
        assert_rows_equal(invalid_df, [(value,) for value in invalid_values[column]])
