"""Train/test splitting, feature encoding, fitting and persistence for the credit default models.

The features have low cardinality, so training data is first aggregated into one weighted row per
combination. The optimisers reach the same optimum without iterating over the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import join_null_safe, create_local_df
from scoremill.schemas import CODES, DOUBLE
from scoremill.session import materialize
from scoremill.sources.files import FileStore, broadcast_if_small, temporary_folder
from scoremill.warehouse.store import Warehouse

FEATURES = ["score", *CODES]

_CELLS_PER_TASK = 100_000
_MISSING_SCORE_TOKEN = "score is missing"
# The maximum vector length. The default vocabulary size would silently drop rare codes.
_MAX_VOCAB_SIZE = 2**31 - 1


def with_splits(applications: DataFrame, test_days: int = 30) -> DataFrame:
    """Add a ``split`` column to the output of ``build_application_outcomes``.

    Booked applications are ``test`` in the last ``test_days`` days and ``train`` otherwise.
    Applications with no observed outcome are ``unbooked``.
    """
    df = materialize(applications)
    (latest_date,) = df.agg(F.max("applied_date")).first()
    is_recent = F.datediff(F.lit(latest_date), "applied_date") < test_days
    split = (
        F.when(~F.col("activated"), "unbooked")
        .when(is_recent, "test")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def aggregate_training_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame | None:
    """Count the rows for each combination of features and ``label`` into a ``weight`` column.

    Return None unless both classes are present. The result is partitioned and sorted by value, so
    a fit does not depend on how the input was partitioned.
    """
    label = F.col("defaulted").cast(DOUBLE).alias("label")
    weighted_df = materialize(
        df.groupBy(*features, label).agg(F.count("*").alias("weight"))
    )
    row_count, positive_count = weighted_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return None
    num_partitions = math.ceil(row_count / _CELLS_PER_TASK)
    return weighted_df.repartition(num_partitions, *features).sortWithinPartitions(
        *features, "label"
    )


def fit_default_model(df: DataFrame, classifier: Estimator) -> PipelineModel | None:
    """Fit ``classifier`` to predict ``defaulted``, or return None if ``df`` lacks either class.

    The features are (score - 650) / 100, a missing-score indicator and an indicator for each code
    in ``df``. The returned pipeline includes this encoding, which ignores unseen codes.
    """
    weighted_df = aggregate_training_rows(df)
    if weighted_df is None:
        return None
    token_exprs = [
        f"if(score is null, '{_MISSING_SCORE_TOKEN}', null)",
        *[f"'{c}=' || {c}" for c in CODES],
    ]
    preprocessor = SQLTransformer(statement=f"""
            SELECT *, coalesce((score - 650) / 100, 0) AS scaled_score,
                   array_compact(array({", ".join(token_exprs)})) AS traits
            FROM __THIS__""")
    observed_tokens = preprocessor.transform(weighted_df).select("traits")
    required_tokens = create_local_df(
        df.sparkSession, [([_MISSING_SCORE_TOKEN],)], observed_tokens.schema
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="indicators", vocabSize=_MAX_VOCAB_SIZE
    )
    stages = [
        preprocessor,
        vectorizer.fit(observed_tokens.union(required_tokens)),
        VectorAssembler(inputCols=["scaled_score", "indicators"], outputCol="features"),
    ]
    model = (
        classifier.copy()
        .setWeightCol("weight")
        .fit(PipelineModel(stages).transform(weighted_df))
    )
    return PipelineModel([*stages, strip_training_summary(model, df.sparkSession)])


def with_default_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted ``default_probability``, which is null if ``model`` is None.

    Each distinct combination of features is scored once.
    """
    if model is None:
        return df.withColumn("default_probability", F.lit(None).cast(DOUBLE))
    probability = vector_to_array(F.col("probability"))[1].alias("default_probability")
    predictions = model.transform(df.select(*FEATURES).distinct()).select(
        *FEATURES, probability
    )
    return join_null_safe(
        df, broadcast_if_small(materialize(predictions)), FEATURES, "left"
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version, which becomes visible only once fully written."""
    files = FileStore(warehouse.spark, warehouse.root)
    with files.scratch(warehouse.root) as temp_dir:
        model.save(f"{temp_dir}/model")
        files.move(f"{temp_dir}/model", warehouse.new_edition(f"models/{name}"))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model version for use with ``with_default_probability``."""
    return PipelineModel.load(warehouse.latest_edition(f"models/{name}"))


def strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Remove the training summary by saving and reloading the model.

    The summary references the session, which cannot be serialised to executors once any of its
    queries has used an ``Observation``.
    """
    if not getattr(model, "hasSummary", False):
        return model
    with temporary_folder(spark, "model") as temp_dir:
        model.save(f"{temp_dir}/model")
        return type(model).load(f"{temp_dir}/model")
