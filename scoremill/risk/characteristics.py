"""Predictive power (WoE, IV) and population stability (PSI) of application characteristics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.calendar import week_start
from scoremill.functions.collections import array_sum, to_named_map
from scoremill.functions.ratios import smoothed_share
from scoremill.functions.scores import BANDS, score_band
from scoremill.operators.skew import with_group_totals
from scoremill.risk.histograms import good_bad_counts
from scoremill.schemas import APPLICATIONS, CODES, RUN_DATE, TEXT
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import drop_null_keys
from scoremill.warehouse.outcomes import applicants, build_application_outcomes


def standard_bins() -> dict[str, Column]:
    """Return each characteristic's bin expression: the raw code value, or the score band."""
    return {
        **{name: F.col(name) for name in CODES},
        "score": score_band(F.col("score")),
    }


def unpivot_bins(df: DataFrame, bins: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per ``characteristic``, with its ``bin`` as a string."""
    return df.select(
        "*", F.explode(to_named_map(bins, TEXT)).alias("characteristic", "bin")
    )


def evidence(counts_df: DataFrame) -> DataFrame:
    """Add ``woe`` and ``information_value`` to the good/bad counts per characteristic and bin."""
    totals = {
        "all_goods": F.sum("goods"),
        "all_bads": F.sum("bads"),
        "bins": F.count("*"),
    }
    good_share, bad_share = (
        smoothed_share(F.col(name), F.col(f"all_{name}"), F.col("bins"))
        for name in ("goods", "bads")
    )
    information_value = F.sum((good_share - bad_share) * F.col("woe"))
    return (
        with_group_totals(materialize(counts_df), ["characteristic"], **totals)
        .withColumn("woe", F.log(good_share / bad_share))
        .transform(
            with_group_totals, ["characteristic"], information_value=information_value
        )
        .drop(*totals)
    )


def compute_psi(
    applications_df: DataFrame, baseline_start: Column, baseline_days: int = 28
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each version's score bands.

    The baseline is the version's applications in the ``baseline_days`` from ``baseline_start``.
    """
    bands = [*BANDS, None]
    in_baseline = F.col("applied_date") < F.date_add(baseline_start, baseline_days)
    band_filters = [F.col("band").eqNullSafe(band) for band in bands]
    weekly_df = (
        applications_df.withColumns(
            {"band": score_band(F.col("score")), "early": in_baseline}
        )
        .groupBy("scorecard_version", week_start("applied_date").alias("week_start"))
        .agg(
            F.count("*").alias("applications"),
            F.count_if("early").alias("early"),
            F.array(*map(F.count_if, band_filters)).alias("counts"),
            F.array(
                *[F.count_if(in_band & F.col("early")) for in_band in band_filters]
            ).alias("early_counts"),
        )
    )
    version_window = Window.partitionBy("scorecard_version")
    baseline = F.array(
        *[
            F.sum(F.col("early_counts")[i]).over(version_window)
            for i in range(len(bands))
        ]
    )
    with_baseline_df = weekly_df.withColumns(
        {
            "baseline_applications": F.sum("early").over(version_window),
            "baseline_counts": baseline,
        }
    )

    def compute_psi_term(count: Column, baseline_count: Column) -> Column:
        actual_share = smoothed_share(count, F.col("applications"), len(bands))
        expected_share = smoothed_share(
            baseline_count, F.col("baseline_applications"), len(bands)
        )
        return (actual_share - expected_share) * F.log(actual_share / expected_share)

    psi = array_sum(F.zip_with("counts", "baseline_counts", compute_psi_term))
    return with_baseline_df.select(
        "scorecard_version",
        "week_start",
        "applications",
        "baseline_applications",
        F.when(F.col("baseline_applications") > 0, psi).alias("psi"),
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report WoE per bin and information value per characteristic for booked accounts."""
    booked_df = build_application_outcomes(read_source_tables(spark, data_dir)).where(
        "activated"
    )
    grouped_by_bin = unpivot_bins(booked_df, standard_bins()).groupBy(
        "characteristic", "bin"
    )
    return evidence(grouped_by_bin.agg(*good_bad_counts()))


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly PSI of each scorecard's applicant scores against the first four weeks."""
    staged = read_source_tables(spark, data_dir)
    baseline_start = (
        drop_null_keys(staged[APPLICATIONS], APPLICATIONS).agg(F.min(RUN_DATE)).scalar()
    )
    return compute_psi(applicants(staged), baseline_start)
