"""Test the ML jobs against exact optima, holdout outcomes and synthetic ground truth."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from scoremill.accounts.balances import load_purchases_and_payments
from scoremill.models.default_risk import (
    boosted_classifier,
    default_model_boosted,
    default_model_logistic,
    logistic_classifier,
    train_and_score,
)
from scoremill.models.early_warning import early_warning_scores
from scoremill.models.points import (
    POINTS_PER_LOG_ODDS,
    Scorecard,
    fit_scorecard,
    with_cutoff,
)
from scoremill.models.rejects import infer_rejects
from scoremill.models.segments import (
    account_behaviour,
    cluster_profiles,
    segment_accounts,
)
from scoremill.models.training import (
    fit_default_model,
    load_model,
    with_default_probability,
    with_splits,
)
from scoremill.risk.discrimination import compare_predictors
from scoremill.schemas import CODES
from scoremill.session import materialize
from scoremill.warehouse.outcomes import application_outcomes
from tests.building import setting, table
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    auc,
    get_expected_rows,
)


def load_outcomes(book_path: str) -> pd.DataFrame:
    outcomes_pdf = pd.DataFrame(
        get_expected_rows("application_outcomes", book_path)
    ).set_index("application_id")
    is_recent = outcomes_pdf["applied_date"] >= outcomes_pdf[
        "applied_date"
    ].max() - timedelta(29)
    split = np.where(
        outcomes_pdf["activated"], np.where(is_recent, "test", "train"), "unbooked"
    )
    return outcomes_pdf.assign(split=split, score=outcomes_pdf["score"].astype(float))


def fit_logistic_probabilities(pdf: pd.DataFrame) -> np.ndarray:
    train_mask = (pdf["split"] == "train").to_numpy()
    columns = [
        np.ones(len(pdf)),
        (pdf["score"].fillna(650) - 650) / 100,
        pdf["score"].isna(),
    ]
    for name in CODES:
        columns += [
            pdf[name] == code for code in pdf[name][train_mask].dropna().unique()
        ]
    features = np.column_stack(columns).astype(float)
    x = features[train_mask]
    y = pdf["defaulted"][train_mask].to_numpy(float)
    penalty = np.diag([0] + [0.001] * (len(columns) - 1))
    weights = np.zeros(len(columns))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    return 1 / (1 + np.exp(-features @ weights))


@pytest.fixture(scope="module")
def population() -> pd.DataFrame:
    """Generate synthetic applicants with known outcomes, even if declined. Channel is noise."""
    rng, size = np.random.default_rng(7), 30_000
    score = rng.integers(500, 851, size)
    is_student = rng.random(size) < 0.3
    is_pilot = rng.random(size) < 0.5
    would_default = rng.random(size) < 1 / (
        1 + np.exp(2 + (score - 650) / 90 - is_student)
    )
    approved = score >= np.where(is_pilot, 560, 620)
    return pd.DataFrame(
        {
            "scorecard_version": np.where(is_pilot, "pilot", "existing"),
            "score": score,
            "product": "gold",
            "channel": rng.choice(["web", "branch", None], size),
            "segment": np.where(is_student, "student", "retail"),
            "approved": approved,
            "activated": approved,
            "defaulted": approved & would_default,
            "would_default": would_default,
            "held_out": rng.random(size) < 0.3,
        }
    )


@pytest.mark.parametrize("book_name", ["odd_book", "large_book"])
def test_logistic_model_converges_to_regularised_optimum(
    spark, request, warehouse, book_name
):
    book_path = request.getfixturevalue(book_name)
    outcomes_pdf = load_outcomes(book_path)
    scored_df = default_model_logistic(spark, book_path, warehouse.root)
    scored_pdf = (
        scored_df.toPandas().set_index("application_id").loc[outcomes_pdf.index]
    )

    assert scored_pdf[["split", "defaulted"]].equals(
        outcomes_pdf[["split", "defaulted"]]
    )
    probabilities = scored_pdf["default_probability"]
    np.testing.assert_allclose(
        probabilities, fit_logistic_probabilities(outcomes_pdf), rtol=0.005
    )
    saved_model = load_model(warehouse, "default_logistic")
    rescored_df = with_default_probability(
        application_outcomes(spark, book_path), saved_model
    )
    assert_rows_equal(
        rescored_df.select("application_id", "default_probability"),
        probabilities.items(),
    )


@pytest.mark.parametrize("book_name", ["sample_book", "large_book"])
def test_boosted_model_auc_is_comparable_to_bureau_score(
    spark, request, warehouse, book_name
):
    book_path = request.getfixturevalue(book_name)
    scored_pdf = default_model_boosted(spark, book_path, warehouse.root).toPandas()
    joined_pdf = scored_pdf.join(
        load_outcomes(book_path)["score"].fillna(650), on="application_id"
    )
    evaluation_df = warehouse.read("default_boosted_evaluation")
    reported_aucs = dict(evaluation_df.select("predictor", "auc").collect())

    def compute_aucs(split: str) -> dict[str, float]:
        split_pdf = joined_pdf[joined_pdf["split"] == split]
        risks = {
            "model": split_pdf["default_probability"],
            "bureau_score": -split_pdf["score"],
        }
        return {name: auc(risk, split_pdf["defaulted"]) for name, risk in risks.items()}

    assert set(joined_pdf["split"]) == {"train", "test"}
    assert joined_pdf["default_probability"].between(0, 1).all()
    assert reported_aucs == pytest.approx(compute_aucs("test"), abs=1e-12)
    for split in ("train", "test") if book_name == "large_book" else ("train",):
        assert (
            compute_aucs(split)["model"] >= compute_aucs(split)["bureau_score"] - 0.02
        )


def test_boosted_model_is_invariant_to_partitioning_and_non_training_labels(
    spark, warehouse, odd_book
):
    applications_df = with_splits(application_outcomes(spark, odd_book))
    flipped_label = F.when(F.col("split") == "train", F.col("defaulted")).otherwise(
        ~F.col("defaulted")
    )
    baseline_scores, perturbed_scores = (
        train_and_score(warehouse, "trees", df, boosted_classifier())
        .select("application_id", "default_probability")
        .collect()
        for df in (
            applications_df,
            applications_df.withColumn("defaulted", flipped_label).repartition(5),
        )
    )
    assert sorted(baseline_scores) == sorted(perturbed_scores)


def test_scoring_works_in_session_with_observed_metrics(spark, odd_book):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    applications_df = materialize(application_outcomes(session, odd_book))
    model = fit_default_model(applications_df, logistic_classifier().setMaxIter(2))
    scored_df = with_default_probability(applications_df, model)
    assert (
        scored_df.dropna(subset="default_probability").count()
        == applications_df.count()
    )


def test_scorecard_fit_ranking_decline_reasons_and_persistence(
    spark, warehouse, population
):
    applications_df = spark.createDataFrame(pa.Table.from_pandas(population))
    train_df = applications_df.where("activated and not held_out")
    scorecard = with_cutoff(fit_scorecard(train_df), applications_df)
    scorecard.save(warehouse)
    assert Scorecard.load(warehouse) == scorecard

    score, segment = scorecard.characteristics
    assert (score.name, segment.name) == ("score", "segment")
    assert len(score.points) >= 4 and list(score.points.values()) == sorted(
        score.points.values()
    )
    points_gap = segment.points["retail"] - segment.points["student"]
    assert points_gap == pytest.approx(POINTS_PER_LOG_ODDS, rel=0.15)

    scored_pdf = scorecard.apply(applications_df).toPandas()
    holdout_pdf = scored_pdf[scored_pdf["held_out"] & scored_pdf["activated"]]
    declined_pdf = scored_pdf[~scored_pdf["accepted"]]
    assert auc(-holdout_pdf["points"], holdout_pdf["defaulted"]) > auc(
        -holdout_pdf["score"], holdout_pdf["defaulted"]
    )
    assert (
        abs(holdout_pdf["default_probability"].mean() - holdout_pdf["defaulted"].mean())
        <= 0.01
    )
    assert 0 <= scored_pdf["accepted"].mean() - scored_pdf["approved"].mean() < 0.1
    assert (
        declined_pdf["decline_reasons"].str.match("score is |segment is student").all()
    )
    assert scored_pdf[scored_pdf["accepted"]]["decline_reasons"].isna().all()
    assert (
        scored_pdf[scored_pdf["accepted"]]["score"].min()
        >= scorecard.score_floor
        >= 560
    )


def test_reject_inference_recovers_unobserved_default_rates(spark, population):
    applications_df = spark.createDataFrame(pa.Table.from_pandas(population)).drop(
        "would_default"
    )
    estimates = {row[:2]: row for row in infer_rejects(applications_df).collect()}
    for version, version_pdf in population.groupby("scorecard_version"):
        baseline = estimates[version, 1.0]
        conservative = estimates[version, 2.0]
        declined_outcomes = version_pdf[~version_pdf["approved"]]["would_default"]
        assert (baseline.applicants, baseline.declined) == (
            len(version_pdf),
            len(declined_outcomes),
        )
        assert baseline.declined_default_rate == pytest.approx(
            declined_outcomes.mean(), abs=0.03
        )
        assert baseline.applicant_default_rate == pytest.approx(
            version_pdf["would_default"].mean(), abs=0.01
        )
        assert conservative.declined_default_rate > baseline.declined_default_rate
        assert conservative.accepted_default_rate == pytest.approx(
            baseline.accepted_default_rate
        )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)


def find_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(8), []
    for _ in range(20):
        initial_centroids = points[rng.choice(len(points), 4, replace=False)]
        distances = ((points[:, np.newaxis] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(25):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("book_name", ["odd_book", "large_book"])
def test_kmeans_segmentation_is_near_optimal_and_deterministic(
    spark, request, book_name
):
    book_path = request.getfixturevalue(book_name)
    behaviour_df = materialize(
        account_behaviour(*load_purchases_and_payments(spark, book_path))
    )
    assert_matches_definition(behaviour_df, "account_behaviour", book_path)
    clustered_pdf = segment_accounts(behaviour_df).toPandas()
    log_features = np.log1p(
        clustered_pdf[["purchases", "avg_purchase", "paid"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = clustered_pdf["cluster"].to_numpy()

    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(clustered_pdf)), labels
    ].sum() <= 1.1 * find_best_kmeans_cost(points)
    reclustered_df = segment_accounts(behaviour_df.repartition(5))
    assert_rows_equal(
        reclustered_df.select("account_id", "cluster"),
        zip(clustered_pdf["account_id"], labels),
    )


def test_segmentation_uses_fewer_clusters_for_few_distinct_points(spark):
    rows = [(1, 5.0, 0.0)] * 3 + [(9, 5.0, 0.0)]
    behaviour_df = table(
        spark, "purchases long, avg_purchase double, paid double", rows
    )
    clustered_df = segment_accounts(behaviour_df)
    assert_rows_equal(
        cluster_profiles(clustered_df).select("cluster", "accounts"), [(0, 3), (1, 1)]
    )


def test_segmentation_separates_close_points_in_large_dataset(spark):
    point_index = F.when(F.col("id") < 3, F.col("id")).otherwise(3 * (F.col("id") % 2))
    paid = F.get(F.lit([100.0, 100.01, 100.02, 9000.0]), point_index.cast("int"))
    behaviour_df = spark.range(50_004).withColumns(
        {"purchases": F.lit(1), "avg_purchase": F.lit(5.0), "paid": paid}
    )
    assert cluster_profiles(segment_accounts(behaviour_df)).count() == 4


def test_every_category_is_one_hot_encoded(spark):
    categorical_cols = {name: F.col("id").cast("string") for name in CODES}
    score_and_label_cols = {"score": F.lit(700), "defaulted": F.col("id") % 2 == 0}
    model = fit_default_model(
        spark.range(90_000).withColumns(categorical_cols | score_and_label_cols),
        logistic_classifier().setMaxIter(1),
    )
    assert model.stages[-1].numFeatures == 3 * 90_000 + 2


def test_predictor_auc_is_exact_across_partitions(spark):
    rng = np.random.default_rng(9)
    scored_pdf = pd.DataFrame({"risk": 0.5 + rng.integers(0, 400, 1000) * 1e-12})
    scored_pdf["defaulted"] = rng.random(1000) < scored_pdf["risk"].rank(pct=True)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        scored_df = spark.createDataFrame(pa.Table.from_pandas(scored_pdf))
        (result,) = compare_predictors(scored_df, {"fine": -F.col("risk")}).collect()
    assert result.auc == pytest.approx(
        auc(scored_pdf["risk"], scored_pdf["defaulted"]), abs=1e-12
    )


def test_sparse_catch_all_bin_adds_no_points_or_decline_reasons(spark, population):
    non_defaulted_pdf = population[
        population["activated"] & ~population["defaulted"]
    ].head(150)
    applications_pdf = pd.concat(
        [population, non_defaulted_pdf.assign(segment=None)], ignore_index=True
    )
    applications_df = spark.createDataFrame(pa.Table.from_pandas(applications_pdf))
    scorecard = with_cutoff(
        fit_scorecard(applications_df.where("activated")), applications_df
    )

    segment = scorecard.characteristics[-1]
    assert set(segment.points) == {"retail", "student"} and segment.points["retail"] > 0
    assert (
        scorecard.apply(applications_df)
        .where("decline_reasons like '%is retail%'")
        .isEmpty()
    )


@pytest.mark.parametrize("book_name", ["odd_book", "large_book"])
def test_early_warning_has_no_leakage_and_is_comparable_to_arrears_baseline(
    spark, request, warehouse, book_name
):
    book_path = request.getfixturevalue(book_name)
    scored_df = materialize(early_warning_scores(spark, book_path, warehouse.root))
    assert_matches_definition(
        scored_df.drop("default_probability"), "account_months", book_path
    )
    if book_name == "large_book":
        test_pdf = scored_df.where("split = 'test'").toPandas()
        evaluation_df = warehouse.read("early_warning_evaluation")
        reported_aucs = dict(evaluation_df.select("predictor", "auc").collect())
        measured_auc = auc(test_pdf["default_probability"], test_pdf["defaults_next"])
        assert reported_aucs["model"] == pytest.approx(measured_auc)
        assert measured_auc >= reported_aucs["arrears_state"] - 0.02
        assert (
            load_model(warehouse, "early_warning").transform(scored_df).count()
            == scored_df.count()
        )
