"""Tests for quality scoring on held-out labels and the effect of site priors on uncertain documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoremill.llm.quality import (
    apply_site_priors,
    score_quality,
    extract_text_signals,
    train_quality_model,
    extract_host_and_path,
)
from scoremill.llm.queries import quality_scores
from tests.building import table
from tests.comparing import assert_rows_equal, auc
from tests.llm.corpus import documents, read_sample_table

SCORED_DOCS_SCHEMA = "doc_id string, host string, path string, logit double"


def make_site_documents(
    host: str, path: str, num_good: int, num_bad: int
) -> list[tuple]:
    """Build confidently classified documents, plus one with a zero logit and the site as its ID."""
    confident_rows = [
        (None, host, path, logit) for logit in [20.0] * num_good + [-20.0] * num_bad
    ]
    return [*confident_rows, (host + path, host, path, 0.0)]


def test_classifies_held_out_documents(spark, large_book):
    scores = quality_scores(spark, large_book).toPandas()
    assert len(scores) == len(read_sample_table(large_book, "documents"))
    rows = scores[scores["held_out"]].merge(read_sample_table(large_book, "labels"))
    is_good = rows["quality"] == 1
    assert auc(rows["score"], is_good) > 0.99
    assert rows["keep"][is_good].mean() > 0.99 and rows["keep"][~is_good].mean() < 0.05


def test_sparse_sites_shrink_toward_parent_prior(spark):
    rows = [
        *make_site_documents("press", "/news", 190, 10),
        *make_site_documents("press", "/ads", 10, 40),
        *make_site_documents("press", "/new", 0, 0),
        *make_site_documents("farm", "/a", 10, 190),
        *make_site_documents("blog", "/a", 0, 1),
        *make_site_documents("unseen", "/a", 0, 0),
    ]
    pooled_df = apply_site_priors(
        table(spark, SCORED_DOCS_SCHEMA, rows), prior_logit=0.0
    )
    scores = dict(pooled_df.dropna().select("doc_id", "score").collect())

    assert scores["unseen/a"] == pytest.approx(213 / 457)
    assert scores["press/news"] == pytest.approx(0.95, abs=0.01)
    assert scores["press/new"] == pytest.approx(0.8, abs=0.01)
    assert 0.2 < scores["press/ads"] < 0.25
    assert scores["farm/a"] < 0.06 < scores["blog/a"] < scores["unseen/a"]


def test_site_priors_ignore_sampling_noise(spark):
    rows = [
        row
        for n in range(20)
        for row in make_site_documents(f"host{n}", "/a", 4 + n % 3, 6 - n % 3)
    ]
    scores = (
        apply_site_priors(table(spark, SCORED_DOCS_SCHEMA, rows), 0.0)
        .dropna()
        .toPandas()["score"]
    )
    assert scores.max() - scores.min() < 1e-4


def test_scores_edge_case_rows_without_labels(spark):
    url = "https://News.example.org/a/b?c"
    rows = [(1, None, None), (2, "", "not a url"), (None, "é " * 200_000, url)]
    rows += [(3, "x", url)] * 2
    docs_df = documents(spark, rows, "url string")
    signals_df = extract_text_signals(docs_df, *extract_host_and_path(F.col("url")))
    expected_sites = [(None, None), ("news.example.org", "/a")]
    assert_rows_equal(signals_df.select("host", "path").distinct(), expected_sites)

    model = train_quality_model(
        signals_df, table(spark, "doc_id long, quality int", [(1, None), (None, 1)])
    )
    assert_rows_equal(
        score_quality(signals_df, model), [(row[0], 0.5, 0.5, 0.5, 0.5) for row in rows]
    )
    empty_df = extract_text_signals(
        docs_df.limit(0), *extract_host_and_path(F.col("url"))
    )
    assert score_quality(empty_df, model).collect() == []
