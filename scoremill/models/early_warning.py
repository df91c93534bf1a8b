"""Behavioural scoring: predict next-month default from point-in-time features at each month end."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.calendar import month_start
from scoremill.functions.ratios import money_total
from scoremill.models.default_risk import publish_model
from scoremill.models.training import aggregate_training_rows, strip_training_summary
from scoremill.operators.deliveries import get_latest_deliveries, cast_attributes
from scoremill.operators.frames import union_all
from scoremill.operators.temporal import compute_trailing_totals
from scoremill.risk.arrears import STATES, compute_state_durations
from scoremill.schemas import (
    DELINQUENCY,
    PAYMENTS,
    DOUBLE,
    RUN_DATE,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.session import materialize
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.current import drop_null_keys, last_run_date
from scoremill.warehouse.outcomes import booked
from scoremill.warehouse.store import Warehouse

MODEL_NAME = "early_warning"

_SUM_COLUMN_BY_FEED = {TRANSACTIONS: "known_spend", PAYMENTS: "known_paid"}
_FEATURE_EXPRESSIONS = {
    **{f"in_{state}": f"double(state = '{state}')" for state in STATES[1:-1]},
    "spend": "asinh(known_spend / 100)",
    "paid": "asinh(known_paid / 100)",
    "owed": "asinh((known_spend - known_paid) / 100)",
}


def compute_monthly_deltas(
    staged_df: DataFrame, feed: Feed, output_column: str
) -> DataFrame:
    """Return the amount deltas that each month's deliveries apply to each account.

    A record's latest version in a month is added in that month and reversed in the month its next
    version arrives, so later deliveries never leak into running totals.
    """
    monthly_df = drop_null_keys(staged_df, feed).withColumn(
        "month", month_start(RUN_DATE)
    )
    next_version_month = F.lead("month").over(
        Window.partitionBy(feed.key).orderBy("month")
    )
    versions_df = get_latest_deliveries(monthly_df, feed, [feed.key, "month"]).select(
        *cast_attributes(feed), "month", next_version_month.alias("replaced_in")
    )
    deltas = F.stack(F.lit(2), "month", "amount", "replaced_in", -F.col("amount"))
    return versions_df.select("account_id", deltas.alias("score_month", output_column))


def account_months(staged: FeedTables) -> DataFrame:
    """Build month-end features and next-month labels for booked accounts not then in default."""
    month = F.col("score_month")
    last_month = month_start(last_run_date(staged[DELINQUENCY]))
    next_state = F.when(F.col("step") < F.col("length") - 1, F.col("state"))
    split = F.when(month == last_month, "live").when(
        F.add_months(month, 1) == last_month, "test"
    )
    months_df = (
        booked(
            compute_state_durations(staged).where(F.col("state") != "default"),
            staged,
            [],
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumn("score_month", F.add_months("month", "step"))
        .select(
            "account_id",
            month,
            split.otherwise("train").alias("split"),
            "state",
            (F.coalesce(next_state, "next_state") == "default").alias("defaulted"),
        )
    )
    deltas_df = union_all(
        compute_monthly_deltas(staged[feed], feed, name)
        for feed, name in _SUM_COLUMN_BY_FEED.items()
    )
    sum_columns = list(_SUM_COLUMN_BY_FEED.values())
    totals_df = compute_trailing_totals(
        months_df, deltas_df, "account_id", "score_month", sum_columns, days_back=None
    )
    return totals_df.withColumns({name: money_total(name) for name in sum_columns})


def fit_early_warning(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic default model on ``account_months``; return None if a class is missing."""
    weighted_df = aggregate_training_rows(
        train_df, ["state", *_SUM_COLUMN_BY_FEED.values()]
    )
    if weighted_df is None:
        return None
    feature_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"),
    ]
    regression = LogisticRegression(regParam=0.001, weightCol="weight")
    model = regression.fit(PipelineModel(feature_stages).transform(weighted_df))
    return PipelineModel(
        [*feature_stages, strip_training_summary(model, train_df.sparkSession)]
    )


def early_warning_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score next-month default probability per account-month, and save the model and test AUC."""
    features_df = materialize(account_months(StagingTables(spark, data_dir)))
    if model := fit_early_warning(features_df.where(F.col("split") == "train")):
        probability = vector_to_array(F.col("probability"))[1]
        scored_df = model.transform(features_df).withColumn(
            "default_probability", probability
        )
        severity = F.array_position(F.lit(STATES), F.col("state"))
        publish_model(
            Warehouse(spark, out_dir),
            MODEL_NAME,
            model,
            scored_df,
            arrears_state=-severity,
        )
    else:
        scored_df = features_df.withColumn(
            "default_probability", F.lit(None).cast(DOUBLE)
        )
    label = F.col("defaulted").alias("defaults_next")
    return scored_df.select(
        *features_df.drop("defaulted").columns, label, "default_probability"
    )
