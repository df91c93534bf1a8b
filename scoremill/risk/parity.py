"""Disparate impact analysis of scorecard approval rates across applicant groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction
from scoremill.functions.scores import score_band
from scoremill.operators.skew import with_group_totals
from scoremill.risk.characteristics import unpivot_bins
from scoremill.risk.histograms import filter_compared_versions
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import applicants


def compute_approval_parity(
    applications: DataFrame,
    characteristics: Sequence[str] = ("segment", "channel"),
    min_applications: int = 30,
    min_reference_share: float = 0.05,
) -> DataFrame:
    """Compare each group's approval rate with a reference and an expected rate, per scorecard.

    ``impact_ratio`` is the group's rate divided by the highest rate among groups that meet both
    ``min_applications`` and ``min_reference_share``, so a rare code never becomes the reference.
    Groups with at least ``min_applications`` are ``flagged`` when the ratio is below 0.8 (the
    four-fifths rule). ``expected_rate`` is the rate implied by the group's score bands alone,
    which shows how much of a disparity the scores explain.
    """
    group_cols = ["scorecard_version", "characteristic"]
    band_counts = materialize(
        unpivot_bins(
            filter_compared_versions(applications),
            {name: F.col(name) for name in characteristics},
        )
        .groupBy(*group_cols, "bin", score_band(F.col("score")).alias("band"))
        .agg(
            F.count("*").alias("applications"), F.count_if("approved").alias("approved")
        )
    )
    band_rate = F.sum("approved") / F.sum("applications")
    group_rates = materialize(
        with_group_totals(band_counts, [*group_cols, "band"], band_rate=band_rate)
        .withColumn("expected", F.col("applications") * F.col("band_rate"))
        .groupBy(*group_cols, "bin")
        .agg(
            F.sum("applications").alias("applications"),
            (F.sum("approved") / F.sum("applications")).alias("approval_rate"),
            (F.sum("expected") / F.sum("applications")).alias("expected_rate"),
        )
    )
    rate = F.col("approval_rate")
    meets_min_size = F.col("applications") >= min_applications
    is_reference = meets_min_size & (F.col("share") >= min_reference_share)
    return (
        with_group_totals(group_rates, group_cols, total=F.sum("applications"))
        .withColumn("share", F.col("applications") / F.col("total"))
        .transform(
            with_group_totals, group_cols, best_rate=F.max(F.when(is_reference, rate))
        )
        .withColumn("impact_ratio", fraction(rate, F.col("best_rate")))
        .withColumn(
            "flagged", (meets_min_size & (F.col("impact_ratio") < 0.8)).eqNullSafe(True)
        )
        .drop("total", "best_rate")
    )


def approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report four-fifths rule checks and score-implied approval rates by segment and channel."""
    return compute_approval_parity(applicants(read_source_tables(spark, data_dir)))
