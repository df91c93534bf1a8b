"""Tests for sketches, bootstrap intervals and raking against exact or brute-force results."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scoremill.accounts.sketches import (
    estimate_active_accounts,
    amount_quantiles,
    approx_active_accounts,
    approx_heavy_accounts,
    approx_spend_quantiles,
    daily_account_sketches,
    find_heavy_hitter_accounts,
)
from scoremill.functions.draws import RowRandomGenerator
from scoremill.risk.discrimination import compute_gini_interval
from scoremill.risk.raking import compute_raking_weights, raked_pilot_comparison
from scoremill.risk.significance import run_sequential_tests
from scoremill.schemas import MONEY, RUN_DATE, SCORECARDS
from scoremill.session import materialize
from scoremill.warehouse.outcomes import application_outcomes
from tests.building import DAY, table
from tests.comparing import assert_rows_equal, auc, get_expected_rows


@pytest.fixture(params=["odd_book", "large_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def read_staged_accounts(data_dir: str) -> list[tuple[date, str | None]]:
    transactions = pq.read_table(f"{data_dir}/stg_transactions.parquet")
    return list(
        zip(transactions[RUN_DATE].to_pylist(), transactions["account_id"].to_pylist())
    )


def test_active_account_estimates_are_within_five_percent(spark, book):
    accounts_by_day = defaultdict(list)
    for day, account_id in read_staged_accounts(book):
        accounts_by_day[day].append(account_id)

    estimates = approx_active_accounts(spark, book).collect()
    assert sorted(row[0] for row in estimates) == sorted(accounts_by_day)
    for day, row_count, *window_estimates in estimates:
        assert row_count == len(accounts_by_day[day])
        for estimate, window_days in zip(window_estimates, (1, 31)):
            active_ids = {
                a
                for n in range(window_days)
                for a in accounts_by_day.get(day - timedelta(n), [])
            } - {None}
            assert estimate == pytest.approx(len(active_ids), rel=0.05, abs=2)


def test_finds_all_heavy_hitters_and_excludes_low_volume_accounts(spark, book):
    exact_counts = Counter(
        (d.replace(day=1), a) for d, a in read_staged_accounts(book) if a is not None
    )
    monthly_totals = Counter(month for month, _ in exact_counts.elements())

    heavy_hitters = {
        row[:2]: row for row in approx_heavy_accounts(spark, book).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * monthly_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.month_rows == monthly_totals[key[0]]
        assert (
            exact_counts[key]
            >= 0.005 * row.month_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, book):
    booked_accounts = get_expected_rows("booked_accounts", book)
    group_by_account = {
        row["account_id"]: (row["scorecard_version"], row["product"])
        for row in booked_accounts
    }
    amounts_by_group = defaultdict(list)
    for row in get_expected_rows("current_transactions", book):
        if row["account_id"] in group_by_account and row["amount"] is not None:
            amounts_by_group[group_by_account[row["account_id"]]].append(row["amount"])

    estimates = approx_spend_quantiles(spark, book).collect()
    assert len(estimates) == 5 * len(amounts_by_group)
    for version, product, percentile, count, amount in estimates:
        sorted_amounts = sorted(amounts_by_group[version, product])
        assert count == len(sorted_amounts) and amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) <= (percentile / 100 + 0.002) * count
        assert (
            bisect_right(sorted_amounts, amount) >= (percentile / 100 - 0.002) * count
        )


def test_merging_many_full_sketches_preserves_accuracy(spark):
    # Share of rows by account: one third for 'pooled', 1.1% for 'busy' and 0.4% for 'quiet'.
    account_expr = """case when id % 3 = 0 then 'pooled' when id % 90 = 1 then 'busy'
                      when id % 240 = 2 then 'quiet' else string(id) end"""
    num_rows = 1_440_000
    transactions_df = spark.range(num_rows, numPartitions=12).select(
        F.expr(account_expr).alias("account_id"),
        F.col("id").cast(MONEY).alias("amount"),
        F.lit(DAY).alias(RUN_DATE),
    )

    heavy_hitters = dict(
        find_heavy_hitter_accounts(transactions_df)
        .select("account_id", "estimated_rows")
        .collect()
    )
    assert heavy_hitters == pytest.approx(
        {"pooled": num_rows / 3, "busy": num_rows / 90}, abs=0.0025 * num_rows
    )
    for row in amount_quantiles(transactions_df, [RUN_DATE]).collect():
        assert float(row.amount) / num_rows == pytest.approx(
            row.percentile / 100, abs=0.001
        )
    (estimate,) = estimate_active_accounts(
        daily_account_sketches(transactions_df)
    ).collect()
    assert estimate.day_accounts == pytest.approx(
        num_rows * (1 - 1 / 3 - 1 / 90 - 1 / 240), rel=0.025
    )


def test_bootstrap_matches_row_level_resampling(spark, sample_book):
    applications_df = materialize(application_outcomes(spark, sample_book))
    intervals = sorted(compute_gini_interval(applications_df).collect())
    assert intervals == sorted(
        compute_gini_interval(applications_df.repartition(5)).collect()
    )
    assert [row.scorecard_version for row in intervals] == ["existing", "pilot"]

    scored_pdf = applications_df.where("activated and score is not null").toPandas()
    for row in intervals:
        cohort_pdf = scored_pdf[
            scored_pdf["scorecard_version"] == row.scorecard_version
        ]
        resamples = [
            cohort_pdf.sample(frac=1, replace=True, random_state=n) for n in range(500)
        ]
        ginis = [
            2 * auc(-sample["score"], sample["defaulted"]) - 1 for sample in resamples
        ]
        assert (row.goods + row.bads, row.bads) == (
            len(cohort_pdf),
            cohort_pdf["defaulted"].sum(),
        )
        assert row.gini == pytest.approx(
            2 * auc(-cohort_pdf["score"], cohort_pdf["defaulted"]) - 1
        )
        assert row.std_error == pytest.approx(statistics.stdev(ginis), rel=0.2)
        assert row.gini_high - row.gini_low == pytest.approx(2 * 1.96 * row.std_error)


def test_bootstrap_skips_cohorts_with_single_outcome_class(spark):
    rows = [
        ("pilot", True, 500, True),
        ("pilot", True, 500, False),
        ("pilot", True, 700, False),
    ]
    rows += [
        ("pilot", True, None, True),
        ("pilot", False, 300, False),
        ("PILOT", True, 800, True),
    ]
    rows += [("existing", True, 600, False), (None, True, 600, True)]
    schema = (
        "scorecard_version string, activated boolean, score long, defaulted boolean"
    )
    (interval,) = compute_gini_interval(table(spark, schema, rows)).collect()
    assert interval[:4] == ("pilot", 2, 1, 0.5) and 0 < interval.std_error < 1


def compute_reference_raking_weights(rows: list[dict], sweeps: int) -> dict[str, float]:
    for row in rows:
        row["band"] = row["score"] and min(row["score"] // 50, 16)
    existing, pilot = (
        [r for r in rows if r["scorecard_version"] == v] for v in SCORECARDS
    )
    weights = {row["application_id"]: 1.0 for row in pilot}
    for margin in ["product", "channel", "segment", "band"] * sweeps:
        target_totals = Counter(row[margin] for row in existing)
        weighted_totals = Counter()
        for row in pilot:
            weighted_totals[row[margin]] += weights[row["application_id"]]
        for row in pilot:
            weights[row["application_id"]] *= target_totals[row[margin]] / (
                weighted_totals[row[margin]] or 1
            )
    return weights


def test_raked_rates_and_stored_weights_match_reference(spark, book, warehouse):
    rows = get_expected_rows("application_outcomes", book)
    weights = compute_reference_raking_weights(rows, sweeps=20)

    def compute_cohort_metrics(name, version, get_weight):
        def sum_weights(*flags):
            matching_rows = (
                r
                for r in rows
                if r["scorecard_version"] == version and all(map(r.get, flags))
            )
            return math.fsum(get_weight(row["application_id"]) for row in matching_rows)

        activation_rate = sum_weights("approved", "activated") / sum_weights("approved")
        return (
            name,
            sum_weights(),
            sum_weights("approved") / sum_weights(),
            activation_rate,
            sum_weights("defaulted") / sum_weights(),
        )

    expected = [
        compute_cohort_metrics(version, version, lambda _: 1) for version in SCORECARDS
    ]
    expected.append(compute_cohort_metrics("pilot_raked", "pilot", weights.get))
    result = sorted(raked_pilot_comparison(spark, book, warehouse.root).collect())
    assert [row.cohort for row in result] == [row[0] for row in expected]
    assert [row[1:] for row in result] == [
        pytest.approx(row[1:], rel=1e-9) for row in expected
    ]
    assert dict(warehouse.read("pilot_weights").collect()) == pytest.approx(
        weights, rel=1e-9
    )


def test_join_based_raking_matches_reference_weights(spark, odd_book):
    weighted_df = compute_raking_weights(
        application_outcomes(spark, odd_book), sweeps=2, cells_per_task=0
    )
    pilot_df = weighted_df.where("scorecard_version = 'pilot'").select(
        "application_id", "weight"
    )
    assert_rows_equal(
        pilot_df,
        compute_reference_raking_weights(
            get_expected_rows("application_outcomes", odd_book), 2
        ).items(),
    )


def test_sequential_tests_detect_only_true_effect(spark):
    rng = RowRandomGenerator(5, "id")
    is_pilot = F.col("id") % 2 == 0
    applications_df = spark.range(60_000).select(
        F.when(is_pilot, "pilot").otherwise("existing").alias("scorecard_version"),
        F.date_from_unix_date((F.col("id") / 200).cast("int")).alias("applied_date"),
        (rng.uniform("approved") < F.when(is_pilot, 0.73).otherwise(0.7)).alias(
            "approved"
        ),
        (rng.uniform("activated") < 0.8).alias("activated"),
        (rng.uniform("defaulted") < 0.1).alias("defaulted"),
    )
    daily_results = (
        run_sequential_tests(applications_df).toPandas().sort_values("applied_date")
    )
    assert set(daily_results[daily_results["significant"]]["metric_name"]) == {
        "approval"
    }
    assert daily_results.groupby("metric_name")["p_value"].is_monotonic_decreasing.all()
