"""Tests comparing each job with its SQL definition on realistic, edge-case and empty datasets."""

from __future__ import annotations

import math

import pytest

from scoremill import reports
from scoremill.definitions import has_sql_definition
from tests.comparing import assert_matches_definition

DATASET_FIXTURES = ["sample_book", "odd_book", "empty_book"]
REPORTS_WITH_SQL = [name for name in reports.__all__ if has_sql_definition(name)]
REPORTS_WITHOUT_SQL = [name for name in reports.__all__ if not has_sql_definition(name)]


@pytest.mark.parametrize("book", DATASET_FIXTURES)
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_job_matches_sql_definition(job_result, request, name, book):
    assert_matches_definition(job_result, name, request.getfixturevalue(book))
    assert book == "empty_book" or not job_result.isEmpty()


@pytest.mark.parametrize("book", ["odd_book", "empty_book"])
@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_job_without_sql_definition_handles_edge_cases(job_result, name, book):
    rows = job_result.collect()
    assert rows or book == "empty_book"
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("book", DATASET_FIXTURES)
@pytest.mark.parametrize("name", ["drop_quality_report"])
def test_quality_report_matches_sql_definition_excluding_details(
    job_result, request, name, book
):
    report_df = job_result.drop("details")
    assert_matches_definition(report_df, "drop_checks", request.getfixturevalue(book))
