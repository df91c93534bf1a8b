"""Calibrate bureau scores to default probabilities using isotonic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scoremill.risk.histograms import build_booked_histogram, filter_compared_versions
from scoremill.schemas import DOUBLE
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes


def fit_isotonic_regression(histogram_df: DataFrame, group_key: str) -> DataFrame:
    """Fit a least-squares ``default_probability`` per group that is non-increasing in ``score``.

    Adjacent scores are pooled while the higher score has the higher default rate. A group has only
    one row per score, so it can be fitted within a single task.
    """

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        pools: list[tuple[int, int, int]] = []
        for defaults, booked in zip(pdf["defaults"].tolist(), pdf["booked"].tolist()):
            pool_size = 1
            while pools and pools[-1][0] * booked < defaults * pools[-1][1]:
                defaults, booked, pool_size = map(
                    sum, zip(pools.pop(), (defaults, booked, pool_size))
                )
            pools.append((defaults, booked, pool_size))
        defaults, booked, pool_size = np.array(pools).T
        return pdf.assign(default_probability=np.repeat(defaults / booked, pool_size))

    counts_df = histogram_df.select(
        group_key,
        "score",
        (F.col("goods") + F.col("bads")).alias("booked"),
        F.col("bads").alias("defaults"),
    )
    output_schema = StructType(
        [*counts_df.schema, StructField("default_probability", DOUBLE)]
    )
    return counts_df.groupBy(group_key).applyInPandas(
        pool_adjacent_violators, output_schema
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's default probability as a non-increasing function of bureau score."""
    applications_df = filter_compared_versions(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
    return fit_isotonic_regression(
        build_booked_histogram(applications_df, ["scorecard_version"]),
        "scorecard_version",
    )
