"""Compare application outcomes with the targets, costs and fees in the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.accounts.balances import amount_owed, get_spend_and_payment_totals
from scoremill.functions.calendar import month_start
from scoremill.functions.ratios import money_total
from scoremill.schemas import (
    CHANNEL_LOOKUP,
    PRODUCT_LOOKUP,
    DOUBLE,
    SCORECARD_LOOKUP,
    SEGMENT_LOOKUP,
    FeedTables,
)
from scoremill.sources.inputs import read_lookup
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.lookups import join_lookup
from scoremill.warehouse.outcomes import build_application_outcomes


def compute_target_attainment(
    outcomes_df: DataFrame, scorecards_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Compute monthly approval and default rates and flag whether they meet their targets."""
    monthly_df = outcomes_df.groupBy(
        month_start("applied_date").alias("applied_month"),
        "scorecard_version",
        "segment",
    ).agg(
        F.count("*").alias("applications"),
        (F.count_if("approved") / F.count("*")).alias("approval_rate"),
        (F.count_if("defaulted") / F.count("*")).alias("default_rate"),
    )
    enriched_df = join_lookup(
        monthly_df,
        "scorecard_version",
        scorecards_df,
        "expected_default_rate",
        scorecard_target="target_approval_rate",
    )
    return join_lookup(
        enriched_df, "segment", segments_df, segment_target="target_approval_rate"
    ).select(
        *monthly_df.columns,
        "scorecard_target",
        "segment_target",
        "expected_default_rate",
        (F.col("approval_rate") >= F.col("scorecard_target")).alias(
            "meets_scorecard_target"
        ),
        (F.col("approval_rate") >= F.col("segment_target")).alias(
            "meets_segment_target"
        ),
        (F.col("default_rate") <= F.col("expected_default_rate")).alias(
            "within_expected_default"
        ),
    )


def compute_acquisition_economics(
    staged: FeedTables, products_df: DataFrame, channels_df: DataFrame
) -> DataFrame:
    """Compute costs and revenue of activated applications by version, product and channel."""
    defaulted_balance = F.when(F.col("defaulted"), amount_owed())
    totals_df = (
        build_application_outcomes(staged, get_spend_and_payment_totals(staged))
        .where("activated")
        .groupBy("scorecard_version", "product", "channel")
        .agg(
            F.count("*").alias("customers"),
            F.sum("accounts").alias("accounts"),
            money_total(F.sum("spend")).alias("spend"),
            money_total(F.sum(defaulted_balance)).alias("defaulted_balance"),
        )
    )
    enriched_df = join_lookup(totals_df, "channel", channels_df, "cost_per_acquisition")
    return join_lookup(
        enriched_df, "product", products_df, "annual_fee", "rewards_rate"
    ).select(
        *totals_df.columns,
        (F.col("customers") * F.col("cost_per_acquisition")).alias("acquisition_cost"),
        (F.col("accounts") * F.col("annual_fee")).alias("annual_fees"),
        (F.col("spend").cast(DOUBLE) * F.col("rewards_rate") / 100).alias(
            "rewards_cost"
        ),
    )


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly approval and default rates against scorecard and segment targets."""
    return compute_target_attainment(
        build_application_outcomes(read_source_tables(spark, data_dir)),
        read_lookup(spark, data_dir, SCORECARD_LOOKUP),
        read_lookup(spark, data_dir, SEGMENT_LOOKUP),
    )


def acquisition_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acquisition cost, fees, rewards and defaulted balances by version/product/channel."""
    return compute_acquisition_economics(
        read_source_tables(spark, data_dir),
        read_lookup(spark, data_dir, PRODUCT_LOOKUP),
        read_lookup(spark, data_dir, CHANNEL_LOOKUP),
    )
