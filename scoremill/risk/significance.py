"""Significance tests for rate differences between the pilot and existing scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction
from scoremill.risk.discrimination import Z_95
from scoremill.risk.histograms import filter_compared_versions
from scoremill.schemas import CODES, SCORECARDS
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes

_TRIAL_COLUMNS = [f"{version}_trials" for version in SCORECARDS]
_SUCCESS_COLUMNS = [f"{version}_hits" for version in SCORECARDS]


def run_proportion_tests(applications: DataFrame) -> DataFrame:
    """Run pooled two-proportion z-tests on approval, activation and default rates by ``CODES``."""
    return (
        _count_trials(applications, CODES)
        .withColumn("gap", _rate_difference())
        .withColumn(
            "z_score", F.try_divide("gap", F.sqrt(_pooled_difference_variance()))
        )
        .withColumn("significant", (F.abs("z_score") > Z_95).eqNullSafe(True))
    )


def run_sequential_tests(
    applications: DataFrame,
    effect_size: float = 0.02,
    alpha: float = 0.05,
    min_trials: int = 30,
) -> DataFrame:
    """Test cumulative approval, activation and default rates by date with always-valid p-values.

    Repeating a z-test every day inflates the false positive rate. This mixture sequential
    probability ratio test (Johari, Koomen, Pekelis and Walsh, KDD 2017) keeps it below ``alpha``
    under continuous monitoring. The test is most sensitive to rate differences near
    ``effect_size`` and starts once both scorecards have ``min_trials``. It uses outcomes as
    currently known and does not adjust for applicant mix.
    """
    daily_counts = _count_trials(applications, ["applied_date"])
    running_window = Window.partitionBy("metric_name").orderBy("applied_date")
    variance = F.nullifzero(_pooled_difference_variance())
    prior_variance = effect_size**2
    exponent = (
        F.col("gap") ** 2
        * prior_variance
        / (2 * variance * (variance + prior_variance))
    )
    null_likelihood_ratio = F.sqrt(1 + prior_variance / variance) * F.exp(-exponent)
    running_min = F.min(
        F.when(F.least(*_TRIAL_COLUMNS) >= min_trials, null_likelihood_ratio)
    ).over(running_window)
    return (
        daily_counts.withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*_TRIAL_COLUMNS, *_SUCCESS_COLUMNS)
            }
        )
        .withColumn("gap", _rate_difference())
        .withColumn("p_value", F.least(running_min, F.lit(1.0)))
        .withColumn("significant", F.col("p_value") < alpha)
    )


def _count_trials(applications: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    approved = F.col("approved")
    all_rows = F.lit(True)

    def aggregate_metric(name: str, is_trial: Column, is_success: Column) -> Column:
        counts = []
        for version in SCORECARDS:
            is_version_trial = is_trial & (F.col("scorecard_version") == version)
            counts.append(F.count_if(is_version_trial).alias(f"{version}_trials"))
            counts.append(
                F.count_if(is_version_trial & is_success).alias(f"{version}_hits")
            )
        return F.struct(F.lit(name).alias("metric_name"), *counts)

    metrics = F.array(
        aggregate_metric("approval", all_rows, approved),
        aggregate_metric("activation", approved, F.col("activated")),
        aggregate_metric("default", all_rows, F.col("defaulted")),
    )
    return (
        filter_compared_versions(applications)
        .groupBy(*group_cols)
        .agg(metrics.alias("experiments"))
        .select(*group_cols, F.inline("experiments"))
    )


def _rate_difference() -> Column:
    existing_rate, pilot_rate = map(
        fraction, map(F.col, _SUCCESS_COLUMNS), map(F.col, _TRIAL_COLUMNS)
    )
    return pilot_rate - existing_rate


def _pooled_difference_variance() -> Column:
    """Return the variance of the rate difference under the null hypothesis of equal rates."""
    pooled_rate = fraction(
        sum(map(F.col, _SUCCESS_COLUMNS)), sum(map(F.col, _TRIAL_COLUMNS))
    )
    return (
        pooled_rate
        * (1 - pooled_rate)
        * sum(fraction(F.lit(1), F.col(name)) for name in _TRIAL_COLUMNS)
    )


def pilot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pilot's approval, activation and default rates against the existing scorecard's."""
    return run_proportion_tests(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )


def pilot_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pilot's cumulative rate differences by day, with always-valid p-values."""
    return run_sequential_tests(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
