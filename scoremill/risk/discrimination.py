"""Scorecard discrimination metrics (AUC, Gini, KS) and Gini confidence intervals."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction
from scoremill.operators.running import with_running_sums
from scoremill.risk.histograms import (
    build_booked_histogram,
    filter_compared_versions,
    good_bad_counts,
)
from scoremill.schemas import DOUBLE
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes

Z_95 = 1.96


def compute_discrimination_metrics(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute AUC, Gini and KS per group from ``goods`` and ``bads`` counts per ``score``.

    Higher scores mean lower risk. Each group's histogram is processed in a single task, so the
    number of distinct scores must be bounded.
    """
    running_window = Window.partitionBy(*group_cols).orderBy("score")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{name}_{suffix}": F.sum(name).over(window)
        for name in ("goods", "bads")
        for suffix, window in (("so_far", running_window), ("total", total_window))
    }
    return _compute_metrics_from_running_sums(histogram.withColumns(sums), group_cols)


def compare_predictors(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute AUC, Gini and KS against ``defaulted`` for predictors of any cardinality."""
    scores = [expr.cast(DOUBLE).alias(name) for name, expr in predictors.items()]
    histogram = (
        df.unpivot("defaulted", scores, "predictor", "score")
        .groupBy("predictor", "score")
        .agg(*good_bad_counts())
        .dropna()
    )
    cumulative_df = with_running_sums(
        histogram, "predictor", "score", ["goods", "bads"]
    )
    return _compute_metrics_from_running_sums(cumulative_df, ["predictor"])


def _compute_metrics_from_running_sums(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute AUC, Gini and KS from running sums, avoiding a pairwise join of goods and bads."""
    bad_cdf, good_cdf = (
        fraction(F.col(f"{name}_so_far"), F.col(f"{name}_total"))
        for name in ("bads", "goods")
    )
    bads_ranked_below = F.col("bads_so_far") - F.col("bads") / 2
    auc = fraction(fraction(F.sum("wins"), F.sum("goods")), F.sum("bads"))
    return (
        histogram.withColumns(
            {
                "wins": F.col("goods") * bads_ranked_below,
                "gap": F.abs(bad_cdf - good_cdf),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("goods").alias("goods"),
            F.sum("bads").alias("bads"),
            auc.alias("auc"),
            (2 * auc - 1).alias("gini"),
            F.max("gap").alias("ks"),
        )
    )


def compute_gini_interval(
    applications: DataFrame, num_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute each scorecard's Gini with a 95% confidence interval from a Poisson bootstrap.

    The sum of n Poisson(1) row weights is Poisson(n), so resampling the histogram counts is
    equivalent to resampling individual applications.
    """

    def compute_ginis(samples: np.ndarray) -> np.ndarray:
        """Compute Ginis from (sample, outcome, score) counts, skipping samples missing a class."""
        goods, bads = samples[samples.any(axis=2).all(axis=1)].transpose(1, 0, 2)
        concordant_pairs = (goods * (bads.cumsum(axis=1) - bads / 2)).sum(axis=1)
        return 2 * concordant_pairs / (goods.sum(axis=1) * bads.sum(axis=1)) - 1

    def bootstrap_gini(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        version = histogram_pdf["scorecard_version"].iloc[0]
        counts = histogram_pdf.sort_values("score")[["goods", "bads"]].to_numpy(float).T
        rng = np.random.default_rng([seed, zlib.crc32(version.encode())])
        ginis = compute_ginis(
            rng.poisson(counts, (num_resamples, *counts.shape)).astype(float)
        )
        return pd.DataFrame({"gini": compute_ginis(counts[np.newaxis])}).assign(
            scorecard_version=version,
            goods=histogram_pdf["goods"].sum(),
            bads=histogram_pdf["bads"].sum(),
            std_error=ginis.std(ddof=1) if len(ginis) > 1 else 0.0,
        )

    schema = (
        "scorecard_version string, goods long, bads long, gini double, std_error double"
    )
    gini = F.col("gini")
    margin = Z_95 * F.col("std_error")
    return (
        build_booked_histogram(
            filter_compared_versions(applications), ["scorecard_version"]
        )
        .groupBy("scorecard_version")
        .applyInPandas(bootstrap_gini, schema)
        .withColumns({"gini_low": gini - margin, "gini_high": gini + margin})
    )


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bureau score AUC, Gini and KS for booked applications, per version and product."""
    group_cols = ["scorecard_version", "product"]
    return compute_discrimination_metrics(
        build_booked_histogram(
            build_application_outcomes(read_source_tables(spark, data_dir)), group_cols
        ),
        group_cols,
    )


def bootstrap_gini_interval(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Report a Gini confidence interval per scorecard, to assess whether the two differ."""
    return compute_gini_interval(
        build_application_outcomes(read_source_tables(spark, data_dir)), seed=seed
    )
