"""Behavioural segmentation of accounts using k-means."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.accounts.balances import load_purchases_and_payments
from scoremill.functions.ratios import fraction, money_total
from scoremill.operators.frames import union_all
from scoremill.schemas import INTEGER
from scoremill.session import materialize, run_concurrently
from scoremill.warehouse.store import Warehouse

BEHAVIOUR_COLUMNS = ["purchases", "avg_purchase", "paid"]
STANDARDISED_COLUMNS = [f"{name}_z" for name in BEHAVIOUR_COLUMNS]

_POINTS_PER_TASK = 50_000


def account_behaviour(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the purchase count, average purchase and total paid for each account with purchases."""
    positive_amount = F.when(F.col("amount") > 0, F.col("amount"))
    transactions = union_all(
        [
            purchases.select("account_id", positive_amount.alias("bought")),
            payments.select("account_id", positive_amount.alias("paid")),
        ]
    )
    return (
        transactions.groupBy("account_id")
        .agg(
            F.count("bought").alias("purchases"),
            fraction(F.sum("bought"), F.count("bought")).alias("avg_purchase"),
            money_total(F.sum("paid")).alias("paid"),
        )
        .where(F.col("account_id").isNotNull() & (F.col("purchases") > 0))
    )


def segment_accounts(
    behaviour: DataFrame, num_clusters: int = 4, restarts: int = 6, seed: int = 42
) -> DataFrame:
    """Add standardised logarithms of ``BEHAVIOUR_COLUMNS`` and a k-means ``cluster`` fitted on them.

    The lowest-cost model out of ``restarts`` fits is used, with clusters numbered in ascending order
    of purchase count. Accounts with identical features are fitted as one weighted point.
    """
    df = materialize(behaviour)
    log_features = [F.log1p(name) for name in BEHAVIOUR_COLUMNS]
    # Round so that floating-point summation order cannot affect the clustering.
    moments = [
        F.struct(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
        for x in log_features
    ]
    account_count, *stats = df.agg(F.count("*"), *moments).first()
    points = df.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for name, value, (mean, stddev) in zip(
                STANDARDISED_COLUMNS, log_features, stats
            )
        }
    )
    if not account_count:
        return points.withColumn("cluster", F.lit(None).cast(INTEGER))
    point_counts = materialize(points.groupBy(*STANDARDISED_COLUMNS).count())
    return points.withColumn(
        "cluster",
        _nearest_centre_index(_fit_centres(point_counts, num_clusters, restarts, seed)),
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and the means of its standardised and raw features."""
    means = [
        F.avg(name).alias(name) for name in (*STANDARDISED_COLUMNS, *BEHAVIOUR_COLUMNS)
    ]
    return clustered.groupBy("cluster").agg(F.count("*").alias("accounts"), *means)


def _fit_centres(
    point_counts: DataFrame, num_clusters: int, restarts: int, seed: int
) -> list[list[float]]:
    num_points = point_counts.count()
    if num_points <= num_clusters:
        return sorted(
            list(point)
            for point in point_counts.select(*STANDARDISED_COLUMNS).collect()
        )
    # Partition and sort by value so that the fit is deterministic for a given seed.
    features = (
        point_counts.repartition(
            math.ceil(num_points / _POINTS_PER_TASK), *STANDARDISED_COLUMNS
        )
        .sortWithinPartitions(*STANDARDISED_COLUMNS)
        .select(
            array_to_vector(F.array(*STANDARDISED_COLUMNS)).alias("features"), "count"
        )
    )
    # With a lower initSteps, a very small input can yield too few centres, which KMeans rejects.
    params = dict(
        k=num_clusters, initSteps=num_clusters, weightCol="count", maxIter=50, tol=0.005
    )
    fits = [
        partial(KMeans(seed=seed + i, **params).fit, features) for i in range(restarts)
    ]
    best_model = min(
        run_concurrently(point_counts.sparkSession, fits),
        key=lambda m: m.summary.trainingCost,
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col(name) - x) ** 2 for name, x in zip(STANDARDISED_COLUMNS, centre)
        )

    distances = F.array(*map(squared_distance, centres))
    return F.array_position(distances, F.array_min(distances)) - 1


def account_behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Cluster accounts into four segments by purchases and payments, and save the cluster profiles."""
    behaviour = account_behaviour(*load_purchases_and_payments(spark, data_dir))
    clustered = segment_accounts(behaviour, seed=seed)
    Warehouse(spark, out_dir).save("behaviour_clusters", cluster_profiles(clustered))
    return clustered.drop(*STANDARDISED_COLUMNS)
