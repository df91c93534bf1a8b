"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each document from its text features, and the scores are aggregated by path and
host. A host's rate of good documents is shrunk toward the corpus rate, and a path's toward its host
rate, with shrinkage estimated from the variance between hosts and between paths. The path rate
replaces the classifier's prior, so site priors mainly affect low-confidence predictions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.arrays import (
    BASE,
    TokenizedWords,
    distinct,
    flatten_to_bytes,
    mix_hashes,
    offsets_to_parent_indices,
    sum_lists,
)
from scoremill.llm.labels import sample_labelled_rows
from scoremill.llm.tasks import Columns, apply_text_udf, valid_utf8_text
from scoremill.operators.skew import salted_join
from scoremill.session import materialize

# Byte classes whose frequencies are used as signals. All other ASCII bytes count as symbols.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, members in enumerate(_BYTE_CLASSES, 1) if value in members), 0)
        for value in range(256)
    ]
)
_NUM_SIGNALS = len(_BYTE_CLASSES) + 7
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25
_EPSILON = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A logistic model that is piecewise linear in each signal, using ramp basis functions."""

    lows: np.ndarray
    widths: np.ndarray
    weights: np.ndarray
    intercept: float
    prior_logit: float

    def logit(self, signals: str) -> Column:
        """Compute the log odds of good quality from the array column named by ``signals``."""

        def build_ramp_sql(index: tuple[int, int]) -> str:
            scaled = f"({signals}[{index[0]}] - {self.lows[index]:.17e}) / {self.widths[index]:.17e}"
            return f"{self.weights[index]:.17e} * least(greatest({scaled}, 0D), 1D)"

        rows, columns = map(range, self.weights.shape)
        terms = [
            F.expr(" + ".join(build_ramp_sql((row, column)) for column in columns))
            for row in rows
        ]
        return sum(terms, F.lit(self.intercept))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path segment. Missing parts are null."""
    path = F.regexp_substr(F.try_parse_url(url, F.lit("PATH")), F.lit("^/[^/]+"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def extract_text_signals(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """Materialize ``doc_id``, ``host``, ``path`` and ``signals`` for each row of ``docs``.

    Null text is treated as empty, so all of its signals are 0. Other columns are ignored.
    """
    signals = apply_text_udf(
        docs.sparkSession, valid_utf8_text(), _compute_signals, "signals array<double>"
    )
    site_columns = host.alias("host"), path.alias("path")
    return materialize(
        docs.select("doc_id", *site_columns, signals["signals"].alias("signals"))
    )


def train_quality_model(
    signals: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> QualityModel:
    """Fit a model on up to ``max_rows`` documents present in ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored. With no labels, the model predicts 0.5 for every document.
    """
    sample = sample_labelled_rows(
        signals.select("doc_id", "signals"), labels, "quality", max_rows
    )
    sample = sample.toArrow().sort_by("doc_id")
    targets = sample["label"].to_numpy().astype(float)
    features = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SIGNALS)
    )
    knots = np.quantile(
        features if len(targets) else np.zeros((1, _NUM_SIGNALS)),
        _KNOT_QUANTILES,
        axis=0,
    ).T
    lows = knots[:, :-1]
    widths = np.diff(knots).clip(1e-9)
    ramps = (
        ((features[:, :, None] - lows) / widths)
        .clip(0, 1)
        .reshape(len(targets), lows.size)
    )
    design = np.column_stack([np.ones(len(targets)), ramps])

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max() / 2)
    prior_logit = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    intercept = float(weights[0])
    coefficients = weights[1:].reshape(lows.shape)
    return QualityModel(lows, widths, coefficients, intercept, prior_logit)


def score_quality(signals: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior`` and ``score`` per row."""
    predictions = signals.select(
        "doc_id", "host", "path", model.logit("signals").alias("logit")
    )
    return apply_site_priors(predictions, model.prior_logit)


def apply_site_priors(predictions: DataFrame, prior_logit: float) -> DataFrame:
    """Rescore each row's ``logit``, replacing the classifier's ``prior_logit`` with a site prior.

    Rates are leave-one-out estimates over all rows, labelled or not, so a host's only document gets
    the corpus rate. A null host or path is treated as a regular grouping key, duplicate rows are
    counted separately, and empty input returns an empty result.
    """
    host_key = F.xxhash64("host")
    doc_scores = materialize(
        predictions.select(
            "doc_id",
            "logit",
            host_key.alias("host"),
            F.xxhash64(host_key, "path").alias("path"),
        )
    ).withColumn("text_score", _sigmoid(F.col("logit")))
    text_score = F.col("text_score")
    path_stats = materialize(
        doc_scores.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum(text_score).alias("good"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(
        path_stats, host_stats
    )

    def smooth_rate(
        sum_col: str, count_col: str, prior: Column | float, strength: float
    ) -> Column:
        rate = (F.col(sum_col) - text_score + strength * prior) / (
            F.col(count_col) - 1 + strength
        )
        return F.least(F.greatest(rate, F.lit(_EPSILON)), F.lit(1 - _EPSILON))

    site_stats = salted_join(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), "host"
    ).drop("host")
    site_logit = F.log(F.col("path_prior") / (1 - F.col("path_prior")))
    return (
        salted_join(doc_scores, site_stats, "path", path_stats, "n")
        .withColumn(
            "host_prior", smooth_rate("host_good", "host_n", corpus_rate, host_strength)
        )
        .withColumn(
            "path_prior", smooth_rate("good", "n", F.col("host_prior"), path_strength)
        )
        .withColumn("score", _sigmoid(F.col("logit") - prior_logit + site_logit))
        .select("doc_id", "text_score", "host_prior", "path_prior", "score")
    )


def _estimate_hyperparameters(
    path_stats: DataFrame, host_stats: DataFrame
) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths, as document pseudo-counts.

    Strengths come from a nested ANOVA: the more the between-group variance exceeds sampling noise,
    the weaker the prior.
    """
    group_ss = F.sum(F.col("good") ** 2 / F.col("n"))
    totals = path_stats.agg(
        F.count("*"), group_ss, *map(F.sum, ("n", "good", "squares"))
    ).first()
    n_paths, path_ss, n_docs, score_sum, total_ss = totals
    if not n_paths:
        return 0.5, 1.0, 1.0
    n_hosts, host_ss = host_stats.agg(F.count("*"), group_ss).first()
    within_variance = max((total_ss - path_ss) / max(n_docs - n_paths, 1), _EPSILON)

    def estimate_strength(sum_of_squares: float, degrees_of_freedom: int) -> float:
        between_variance = (
            sum_of_squares - degrees_of_freedom * within_variance
        ) / n_docs
        return max(
            within_variance / max(between_variance, _EPSILON * within_variance), 1.0
        )

    return (
        score_sum / n_docs,
        estimate_strength(host_ss - score_sum**2 / n_docs, n_hosts - 1),
        estimate_strength(path_ss - host_ss, n_paths - n_hosts),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _compute_signals(texts: pa.Array) -> Columns:
    """Compute byte class frequencies and word count, length, diversity and repetition signals."""
    data, offsets = flatten_to_bytes(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + _BYTE_TO_CLASS.take(data),
        None,
        len(texts) * n_classes,
    )
    class_ratios = (
        class_counts.reshape(-1, n_classes) / np.diff(offsets).clip(1)[:, None]
    )

    words = TokenizedWords(texts)
    hashes = words.hashes()
    doc_indices = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    prev_hashes = np.where(np.diff(doc_indices, prepend=-1) == 0, np.roll(hashes, 1), 0)

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        unique_keys = distinct(doc_indices << 32 | (values >> 32).view(np.int64))
        return word_counts - np.bincount(unique_keys >> 32, None, len(texts))

    word_stats = [
        sum_lists(words.lengths, words.offsets),
        sum_lists(words.lengths <= 3, words.offsets),
        sum_lists(hashes == prev_hashes, words.offsets),
        count_duplicates(hashes),
        count_duplicates(mix_hashes(prev_hashes * BASE + hashes)),
    ]
    features = np.column_stack(
        [
            class_ratios,
            np.log1p(word_counts),
            *(s / word_counts.clip(1) for s in word_stats),
        ]
    )
    return [pa.FixedSizeListArray.from_arrays(features.ravel(), _NUM_SIGNALS)]
