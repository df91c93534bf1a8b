"""Decompose rate gaps between the pilot and existing scorecards into mix and rate effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.collections import to_named_map
from scoremill.functions.ratios import fraction
from scoremill.operators.skew import with_group_totals
from scoremill.risk.characteristics import unpivot_bins, standard_bins
from scoremill.risk.histograms import filter_compared_versions
from scoremill.schemas import BOOLEAN, SCORECARDS
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes


def decompose_gaps(applications_df: DataFrame) -> DataFrame:
    """Decompose approval and default rate gaps over each characteristic's bins (Kitagawa, 1955).

    ``mix_effect`` comes from the difference in a bin's applicant share between the scorecards, and
    ``rate_effect`` from the difference in its rate. Over one characteristic's bins, they sum to the
    pilot's overall rate minus the existing rate. A bin present in only one scorecard is attributed
    entirely to the mix effect.
    """
    outcomes = to_named_map(
        {"approval": F.col("approved"), "default": F.col("defaulted")}, BOOLEAN
    )
    aggregates = []
    for version in SCORECARDS:
        outcome = F.when(F.col("scorecard_version") == version, F.col("hit"))
        aggregates.append(F.count(outcome).alias(f"{version}_applications"))
        aggregates.append(
            fraction(F.count_if(outcome), F.count(outcome)).alias(f"{version}_rate")
        )
    bin_stats_df = materialize(
        unpivot_bins(filter_compared_versions(applications_df), standard_bins())
        .select("*", F.explode(outcomes).alias("metric_name", "hit"))
        .groupBy("metric_name", "characteristic", "bin")
        .agg(*aggregates)
    )

    totals = {
        f"{version}_total": F.sum(f"{version}_applications") for version in SCORECARDS
    }
    existing_share, pilot_share = (
        fraction(F.col(f"{version}_applications"), F.col(f"{version}_total"))
        for version in ("existing", "pilot")
    )
    existing_rate = F.coalesce("existing_rate", "pilot_rate")
    pilot_rate = F.coalesce("pilot_rate", "existing_rate")
    return (
        with_group_totals(bin_stats_df, ["metric_name", "characteristic"], **totals)
        .withColumn(
            "mix_effect",
            (pilot_share - existing_share) * (pilot_rate + existing_rate) / 2,
        )
        .withColumn(
            "rate_effect",
            (pilot_rate - existing_rate) * (pilot_share + existing_share) / 2,
        )
        .drop(*totals)
    )


def pilot_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mix and rate effects behind the pilot's approval and default rate gaps, by bin."""
    return decompose_gaps(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
