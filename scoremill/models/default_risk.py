"""Default risk models trained on booked applications and evaluated on the latest month."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.models.training import (
    fit_default_model,
    save_model,
    with_default_probability,
    with_splits,
)
from scoremill.risk.discrimination import compare_predictors
from scoremill.session import run_concurrently
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes
from scoremill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_SCORED_COLUMNS = ["application_id", "split", "defaulted", "default_probability"]


def logistic_classifier() -> LogisticRegression:
    """Build a logistic regression minimising mean log loss + 0.0005 * squared unscaled weights."""
    return LogisticRegression(
        regParam=0.001, standardization=False, maxIter=1000, tol=1e-9
    )


def boosted_classifier(seed: int = 42) -> GBTClassifier:
    """Build a GBT with a few shallow trees and large leaves, since defaults are rare and noisy."""
    return GBTClassifier(
        maxIter=12,
        maxDepth=3,
        stepSize=0.4,
        minWeightFractionPerNode=0.02,
        maxBins=64,
        seed=seed,
    )


def publish_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    scored_df: DataFrame,
    **baselines: Column,
) -> None:
    """Save a model and write test metrics for it and its baselines to ``<name>_evaluation``."""
    predictors = {"model": -F.col("default_probability"), **baselines}
    test_df = scored_df.where(F.col("split") == "test")
    evaluation_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.save(
                f"{name}_evaluation", compare_predictors(test_df, predictors)
            ),
            lambda: save_model(warehouse, name, model),
        ],
    )
    for result in evaluation_df.collect():
        log.info("%s: test AUC of the %s is %s", name, result.predictor, result.auc)


def train_and_score(
    warehouse: Warehouse, name: str, outcomes_df: DataFrame, classifier: Estimator
) -> DataFrame:
    """Fit on the training split and return all rows with their split and default probability.

    The model is saved as ``name``, and its test metrics in the table ``<name>_evaluation``.
    """
    split_df = with_splits(outcomes_df)
    model = fit_default_model(split_df.where(F.col("split") == "train"), classifier)
    scored_df = with_default_probability(split_df, model)
    if model is None:
        log.warning("%s was not fitted: the training rows lack either outcome", name)
    else:
        publish_model(
            warehouse,
            name,
            model,
            scored_df,
            bureau_score=F.coalesce("score", F.lit(650)),
        )
    return scored_df


def default_model_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic default model on booked applications and score all, including declines."""
    outcomes_df = build_application_outcomes(read_source_tables(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    scored_df = train_and_score(
        warehouse, "default_logistic", outcomes_df, logistic_classifier()
    )
    return scored_df.select(*_SCORED_COLUMNS)


def default_model_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Train a boosted-tree challenger to the bureau score, and score the booked applications."""
    outcomes_df = build_application_outcomes(read_source_tables(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    scored_df = train_and_score(
        warehouse, "default_boosted", outcomes_df, boosted_classifier(seed)
    )
    return scored_df.where("activated").select(*_SCORED_COLUMNS)
