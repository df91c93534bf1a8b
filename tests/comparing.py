"""Helpers for comparing Spark results with SQL definitions or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from scoremill.definitions import load_sql_definition


def run_sql_definition(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL definition on ``data_dir`` in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(load_sql_definition(name))
        return [column[0] for column in result.description], result.fetchall()


def get_expected_rows(name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql_definition(name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    columns, rows = run_sql_definition(name, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    normalized = [
        tuple(v.astimezone() if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=lambda row: [sort_key(value) for value in row])


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def auc(risk: pd.Series, defaulted: pd.Series) -> float:
    """Compute the rank-sum AUC: the probability that a defaulter ranks riskier than a good account."""
    n_bad = defaulted.sum()
    n_good = (~defaulted).sum()
    return (risk.rank()[defaulted].sum() - n_bad * (n_bad + 1) / 2) / (n_bad * n_good)
