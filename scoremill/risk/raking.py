"""Raking: reweighting pilot applications to the existing scorecard's applicant mix.

Applications with the same values in every margin column share a weight, so iterative proportional
fitting runs on one aggregated row per combination of values (a cell).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction, zero_if_null
from scoremill.functions.scores import score_band
from scoremill.operators.frames import join_null_safe
from scoremill.risk.histograms import filter_compared_versions
from scoremill.schemas import CODES, SCORECARDS, TEXT
from scoremill.session import materialize
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes
from scoremill.warehouse.store import Warehouse

MARGINS = [*CODES, "band"]
# Maximum number of cells to fit in a single task. Clean codes produce only a few hundred.
CELLS_PER_TASK = 200_000


def compute_raking_weights(
    applications: DataFrame, sweeps: int = 20, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return both scorecards' applications with a ``weight``: fitted for the pilot, otherwise 1."""
    version = F.col("scorecard_version")
    band = score_band(F.col("score")).cast(TEXT)
    banded_df = materialize(
        filter_compared_versions(applications).withColumn("band", band)
    )
    cells = materialize(
        banded_df.groupBy(*MARGINS)
        .agg(*[F.count_if(version == name).alias(name) for name in SCORECARDS])
        .withColumn("weight", F.lit(1.0))
    )
    if cells.count() <= cells_per_task:
        weights = F.broadcast(materialize(_fit_in_one_task(cells, sweeps)))
    else:
        weights = _fit_by_joins(cells, sweeps)
    return join_null_safe(
        banded_df, weights.drop(*SCORECARDS), MARGINS, "inner"
    ).withColumn("weight", F.when(version == "pilot", F.col("weight")).otherwise(1.0))


def compute_cohort_rates(weighted_df: DataFrame) -> DataFrame:
    """Compute approval, activation and default rates for existing, pilot and raked cohorts."""

    def aggregate_cohort(name: str, version: str, weight: Column) -> Column:
        def sum_weights(condition: Column) -> Column:
            in_cohort = F.col("scorecard_version") == version
            return zero_if_null(F.sum(F.when(in_cohort & condition, weight)))

        total_weight = sum_weights(F.lit(True))
        approved_weight = sum_weights(F.col("approved"))
        activated_weight = sum_weights(F.col("approved") & F.col("activated"))
        return F.struct(
            F.lit(name).alias("cohort"),
            total_weight.alias("total_weight"),
            fraction(approved_weight, total_weight).alias("approval_rate"),
            fraction(activated_weight, approved_weight).alias("activation_rate"),
            fraction(sum_weights(F.col("defaulted")), total_weight).alias(
                "default_rate"
            ),
        )

    cohorts = F.array(
        *[aggregate_cohort(version, version, F.lit(1.0)) for version in SCORECARDS],
        aggregate_cohort("pilot_raked", "pilot", F.col("weight")),
    )
    return weighted_df.agg(cohorts.alias("cohorts")).select(F.inline("cohorts"))


def _fit_in_one_task(cells: DataFrame, sweeps: int) -> DataFrame:
    def fit_weights(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        for margin in MARGINS * sweeps:
            grouped = cells_pdf.assign(
                have=cells_pdf["pilot"] * cells_pdf["weight"]
            ).groupby(margin, dropna=False)
            target = grouped["existing"].transform("sum")
            actual = grouped["have"].transform("sum")
            cells_pdf["weight"] *= (target / actual).where(actual > 0, 0.0)
        return cells_pdf

    return cells.groupBy().applyInPandas(fit_weights, cells.schema)


def _fit_by_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    factor = zero_if_null(
        fraction(F.sum("existing"), F.sum(F.col("pilot") * F.col("weight")))
    )
    for margin in MARGINS * sweeps:
        factors = materialize(cells.groupBy(margin).agg(factor.alias("factor")))
        adjusted_df = join_null_safe(cells, factors, [margin], "inner").withColumn(
            "weight", F.col("weight") * F.col("factor")
        )
        cells = materialize(adjusted_df.drop("factor"))
    return cells


def raked_pilot_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rake the pilot to the existing applicant mix, save the weights and return cohort rates."""
    weighted_df = compute_raking_weights(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
    pilot_df = weighted_df.where(F.col("scorecard_version") == "pilot")
    Warehouse(spark, out_dir).save(
        "pilot_weights", pilot_df.select("application_id", "weight")
    )
    return compute_cohort_rates(weighted_df)
