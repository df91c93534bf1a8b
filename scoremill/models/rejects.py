"""Reject inference by fuzzy augmentation.

Outcomes are observed only for booked applicants, and each scorecard selected its own population.
A model fitted on both booked populations imputes a fractional default for all other applicants, so
the scorecards can be compared on all applicants. The model may understate the risk of declined
applicants by an unobservable amount, so estimates are reported for several odds multipliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction
from scoremill.models.default_risk import logistic_classifier
from scoremill.models.training import (
    FEATURES,
    fit_default_model,
    with_default_probability,
)
from scoremill.risk.histograms import filter_compared_versions
from scoremill.schemas import DOUBLE
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes


def infer_rejects(
    outcomes_df: DataFrame, odds_multipliers: Sequence[float] = (1.0, 1.5, 2.0)
) -> DataFrame:
    """Estimate default rates across all applicants, per scorecard and odds multiplier.

    ``bads_declined`` and ``goods_declined`` are the shares of bads and goods that were declined.
    ``extrapolated`` counts declined applicants below the 1st percentile of booked scores, where
    predictions are unreliable. Estimates are null unless booked applicants include both classes.
    """
    materialized_df = materialize(outcomes_df)
    booked_df = materialized_df.where("activated")
    model = fit_default_model(booked_df, logistic_classifier())
    min_supported_score = booked_df.agg(F.percentile("score", 0.01)).scalar()

    group_columns = [
        "scorecard_version",
        "approved",
        "activated",
        "defaulted",
        *FEATURES,
    ]
    is_declined = ~F.col("approved") & ~F.col("activated")
    model_prob = F.col("default_probability")
    bad_weight = model_prob * F.when(is_declined, F.col("odds_multiplier")).otherwise(1)
    adjusted_prob = F.when(
        F.col("activated"), F.col("defaulted").cast(DOUBLE)
    ).otherwise(bad_weight / (bad_weight + 1 - model_prob))
    augmented_df = (
        with_default_probability(
            filter_compared_versions(materialized_df).groupBy(*group_columns).count(),
            model,
        )
        .withColumn("odds_multiplier", F.explode(F.lit(list(odds_multipliers))))
        .withColumn("chance", F.when(model_prob.isNotNull(), adjusted_prob))
        .withColumn("unsupported", F.col("score") < min_supported_score)
    )

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def estimate_bads(condition: Column) -> Column:
        return F.sum(F.col("chance") * F.when(condition, F.col("count")).otherwise(0))

    all_rows = F.lit(True)
    goods_declined = fraction(
        count(is_declined) - estimate_bads(is_declined),
        count(all_rows) - estimate_bads(all_rows),
    )
    return augmented_df.groupBy("scorecard_version", "odds_multiplier").agg(
        count(all_rows).alias("applicants"),
        count(F.col("activated")).alias("booked"),
        count(F.col("defaulted")).alias("observed_defaults"),
        count(is_declined).alias("declined"),
        count(is_declined & F.col("unsupported")).alias("extrapolated"),
        fraction(estimate_bads(~is_declined), count(~is_declined)).alias(
            "accepted_default_rate"
        ),
        fraction(estimate_bads(is_declined), count(is_declined)).alias(
            "declined_default_rate"
        ),
        fraction(estimate_bads(all_rows), count(all_rows)).alias(
            "applicant_default_rate"
        ),
        fraction(estimate_bads(is_declined), estimate_bads(all_rows)).alias(
            "bads_declined"
        ),
        goods_declined.alias("goods_declined"),
    )


def reject_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate declined applicants' performance to compare the scorecards on all applicants."""
    return infer_rejects(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
