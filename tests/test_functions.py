"""Tests for string parsing, rounding and time bucketing functions."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoremill.functions.calendar import hour_start
from scoremill.functions.parsing import (
    leading_amount,
    leading_integer,
    strict_date,
    strict_number,
)
from scoremill.functions.ratios import rounded_ratio
from scoremill.functions.scores import score_band
from tests.building import table


def read(spark, parse_fn, expected: dict):
    input_df = table(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parse_fn(F.col("text"))).collect()) == expected


def test_leading_integer_parses_numeric_prefix(spark):
    valid_cases = {
        "700": 700,
        "700.9": 700,
        "12x": 12,
        "  -5 ": -5,
        "+007": 7,
        "1e3": 1,
    }
    zero_cases = dict.fromkeys(["abc", "", "-", ".5", "\t7", "\uff17"], 0)
    read(
        spark,
        leading_integer,
        valid_cases | zero_cases | {None: None, str(2**63): None},
    )


def test_leading_amount_parses_prefix_and_rounds_half_away_from_zero(spark):
    valid_cases = {
        "12,50": "12",
        ".505": "0.51",
        "-60.705": "-60.71",
        "4.594e+01": "45.94",
        "5.": "5",
    }
    valid_cases |= {
        " +7 EUR": "7",
        "1e": "1",
        "5e-3": "0.01",
        "9999999999999999.994": "9" * 16 + ".99",
    }
    zero_cases = [
        "void",
        "\u20ac8.87",
        "NaN",
        "Infinity",
        "0e99",
        "1e-999999999",
        "\uff11.00",
    ]
    null_cases = [None, "1e16", "9999999999999999.995", "1e999999999", "1e99999999999"]
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    read(
        spark,
        leading_amount,
        expected | dict.fromkeys(zero_cases, 0) | dict.fromkeys(null_cases),
    )


def test_strict_number_requires_full_match(spark):
    valid_cases = {"30.0": 30, " -1e2 ": -100, ".5": 0.5, "5.": 5}
    invalid_inputs = [
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "1 2",
        "",
        ".",
        "1\n",
        "\t1",
        None,
    ]
    read(spark, strict_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_strict_date_requires_valid_year_month_day(spark):
    valid_cases = {"2025-1-5": date(2025, 1, 5), "2024-02-29": date(2024, 2, 29)}
    invalid_inputs = [
        "2025-02-30",
        "31/01/2025",
        "2025",
        "2025-01",
        "0000-01-01",
        "25-01-01",
        None,
    ]
    invalid_inputs += [" 2025-01-05", "2025-01-05\n", "2025-01-05T00:00", "2025-001-05"]
    read(spark, strict_date, valid_cases | dict.fromkeys(invalid_inputs))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-9, 10**15)),
        max_size=40,
    ),
    st.integers(0, 5),
)
def test_rounded_ratio_matches_exact_arithmetic(spark, generated_pairs, decimals):
    def expected_ratio(numerator: int, denominator: int) -> float | None:
        if denominator == 0:
            return None
        value = Fraction(numerator, denominator)
        units = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
        return math.copysign(Fraction(units, 10**decimals), value)

    pairs = [
        (5000, 101),
        (1005, 1000),
        (-1005, 1000),
        (1234996, 10**7),
        (1, 2),
        (1, 0),
        *generated_pairs,
    ]
    df = table(spark, "n long, d long", pairs)
    for n, d, value in df.select("*", rounded_ratio(df.n, df.d, decimals)).collect():
        assert value == expected_ratio(n, d)


def test_score_bands(spark):
    bands = {"300": 300, "349": 300, "350": 350, "849": 800, "850": 800, None: None}
    read(spark, lambda text: score_band(text.cast("long")), bands)


def test_hour_start_uses_utc_regardless_of_session_timezone(spark):
    expected = {"1970-01-01 01:59:59.999999Z": 3600, "1969-12-31 23:59:59.5Z": -3600}
    read(
        spark, lambda text: F.unix_seconds(hour_start(text.cast("timestamp"))), expected
    )
