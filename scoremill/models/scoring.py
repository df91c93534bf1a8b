"""Score applications with a model saved by an earlier job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoremill.models.points import Scorecard
from scoremill.models.training import load_model, with_default_probability
from scoremill.warehouse.store import Warehouse

SAVED_MODELS = ("points_scorecard", "default_logistic", "default_boosted")


def score_applicants(
    applicants_df: DataFrame, warehouse: Warehouse, model_name: str
) -> DataFrame:
    """Score applicants with the latest version of one of the ``SAVED_MODELS``.

    Every model adds ``default_probability``; the scorecard also adds points and decline reasons.
    """
    if model_name == "points_scorecard":
        return Scorecard.load(warehouse).apply(applicants_df)
    return with_default_probability(applicants_df, load_model(warehouse, model_name))
