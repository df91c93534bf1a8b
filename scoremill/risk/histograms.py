"""Score histograms and count aggregates over application outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.schemas import SCORECARDS

STAGES = ("applications", "approved", "activated", "defaults")


def stage_counts() -> list[Column]:
    """Return count aggregates for ``STAGES``: all, approved, activated and defaulted."""
    counts = [F.count("*"), *map(F.count_if, ("approved", "activated", "defaulted"))]
    return [count.alias(name) for count, name in zip(counts, STAGES)]


def good_bad_counts() -> list[Column]:
    """Return aggregates counting non-defaulted (good) and defaulted (bad) applications."""
    return [
        F.count_if(~F.col("defaulted")).alias("goods"),
        F.count_if("defaulted").alias("bads"),
    ]


def filter_compared_versions(applications: DataFrame) -> DataFrame:
    """Filter to applications handled by one of the two scorecards under comparison."""
    return applications.where(F.col("scorecard_version").isin(*SCORECARDS))


def build_booked_histogram(
    applications: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``goods`` and ``bads`` per group and ``score`` for activated, scored applications."""
    booked_df = applications.where(F.col("activated") & F.col("score").isNotNull())
    return booked_df.groupBy(*group_cols, "score").agg(*good_bad_counts())
