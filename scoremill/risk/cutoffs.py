"""Score cutoff analysis: decile performance, cutoff curves and swap sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction, zero_if_null
from scoremill.functions.scores import MAX_SCORE, MIN_SCORE
from scoremill.risk.histograms import STAGES, stage_counts
from scoremill.schemas import INTEGER, SCORECARD_LOOKUP, SCORECARDS
from scoremill.session import materialize
from scoremill.sources.inputs import read_lookup
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.lookups import join_lookup
from scoremill.warehouse.outcomes import build_application_outcomes


def compute_decile_performance(applications_df: DataFrame) -> DataFrame:
    """Aggregate outcomes by version and global score decile. Unscored rows get decile 0."""
    histogram_df = materialize(
        applications_df.groupBy("scorecard_version", "score").agg(*stage_counts())
    )
    # One row per valid score, which bounds the size of both this window and the broadcast.
    score_counts_df = histogram_df.groupBy("score").agg(
        F.sum("applications").alias("count")
    )
    score_window = Window.partitionBy(F.col("score").isNull()).orderBy("score")
    count_below = F.sum("count").over(score_window) - F.col("count")
    total_scored = F.sum("count").over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    deciles_df = score_counts_df.select(
        "score",
        (1 + F.call_function("div", 10 * count_below, total_scored)).alias("decile"),
    )
    return (
        histogram_df.join(F.broadcast(deciles_df), "score", "left")
        .groupBy("scorecard_version", zero_if_null("decile").alias("decile"))
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *[F.sum(name).alias(name) for name in STAGES],
            fraction(F.sum("approved"), F.sum("applications")).alias("approval_rate"),
            fraction(F.sum("defaults"), F.sum("activated")).alias("bad_rate"),
        )
    )


def compute_cutoff_curve(applications_df: DataFrame, step: int = 5) -> DataFrame:
    """Aggregate outcomes per version for applications scoring at or above each candidate cutoff."""
    cutoffs = F.sequence(F.lit(MIN_SCORE).cast(INTEGER), F.lit(MAX_SCORE), F.lit(step))
    passes_cutoff = F.col("score") >= F.col("cutoff")

    def count_passing(stage: str) -> Column:
        return F.sum(F.when(passes_cutoff, F.col(stage)).otherwise(0))

    return (
        applications_df.groupBy("scorecard_version", "score")
        .agg(*stage_counts())
        .dropna(subset="score")
        .withColumn("cutoff", F.explode(cutoffs))
        .groupBy("scorecard_version", "cutoff")
        .agg(
            count_passing("applications").alias("passing"),
            fraction(count_passing("applications"), F.sum("applications")).alias(
                "pass_rate"
            ),
            count_passing("activated").alias("activated"),
            count_passing("defaults").alias("defaults"),
            fraction(count_passing("defaults"), count_passing("activated")).alias(
                "bad_rate"
            ),
            (F.sum("defaults") - count_passing("defaults")).alias("defaults_avoided"),
        )
    )


def compute_swap_sets(
    applications_df: DataFrame, scorecards_df: DataFrame
) -> DataFrame:
    """Count outcomes and overrides by swap set, i.e. which of the two thresholds a score passes."""
    score = F.col("score")
    approved = F.col("approved")
    passes_existing, passes_pilot = (
        score
        >= scorecards_df.where(F.col("scorecard_version") == version)
        .select("approval_threshold")
        .scalar()
        for version in SCORECARDS
    )
    swap_set = (
        F.when(passes_existing & passes_pilot, "both")
        .when(passes_existing & ~passes_pilot, "existing_only")
        .when(~passes_existing & passes_pilot, "pilot_only")
        .when(~passes_existing & ~passes_pilot, "neither")
        .otherwise("unknown")
    )
    passes_own_threshold = score >= F.col("approval_threshold")
    declined = F.col("applications") - approved
    histogram_df = applications_df.groupBy("scorecard_version", "score").agg(
        *stage_counts()
    )
    return (
        join_lookup(
            histogram_df, "scorecard_version", scorecards_df, "approval_threshold"
        )
        .withColumn("swap_set", swap_set)
        .groupBy("scorecard_version", "swap_set")
        .agg(
            *[F.sum(name).alias(name) for name in STAGES],
            zero_if_null(F.sum(F.when(~passes_own_threshold, approved))).alias(
                "low_overrides"
            ),
            zero_if_null(F.sum(F.when(passes_own_threshold, declined))).alias(
                "high_overrides"
            ),
        )
    )


def score_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorecard's approval and default rates by bureau score decile."""
    return compute_decile_performance(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )


def cutoff_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of passing applicants and remaining defaults at each candidate cutoff."""
    return compute_cutoff_curve(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )


def threshold_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swap sets and override counts for the two scorecards' approval thresholds."""
    scorecards_df = read_lookup(spark, data_dir, SCORECARD_LOOKUP)
    return compute_swap_sets(
        build_application_outcomes(read_source_tables(spark, data_dir)), scorecards_df
    )
