"""Load data quality rules from a JSON file and convert them to column predicates.

The file maps each table name to any of:

``required``       columns that must be present in the header
``enums``          column -> allowed strings, or allowed numbers
``ranges``         column -> [min, max], inclusive
``non_negative``   columns that must be null or a non-negative number
``date_cols``      columns that must be valid year-month-day dates
``dup_id_cols``    columns whose values must be unique within a delivery

Top-level entries that start with an underscore are comments.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column

from scoremill.config import QUALITY_RULES, ConfigFile, read_config
from scoremill.functions.parsing import compare_number, is_number, strict_date
from scoremill.schemas import Feed

DUPLICATE_ID = "duplicate_id"
OUT_OF_RANGE = "out_of_range"

_RULE_SECTIONS = {
    "required",
    "enums",
    "ranges",
    "non_negative",
    "date_cols",
    "dup_id_cols",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column."""

    kind: str
    column: str
    details: str

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"


@dataclass(frozen=True)
class ValueCheck(Check):
    """A row-level check. A value fails if ``accepts`` evaluates to false or null."""

    accepts: Callable[[Column], Column]

    def fails(self, text: Column) -> Column:
        return ~self.accepts(text).eqNullSafe(True)


@dataclass(frozen=True)
class TableRules:
    required: tuple[str, ...] = ()
    value_checks: tuple[ValueCheck, ...] = ()
    duplicate_checks: tuple[Check, ...] = ()

    @property
    def checks(self) -> tuple[Check, ...]:
        return self.value_checks + self.duplicate_checks


Rules = Mapping[str, TableRules]


def load_rules(path: ConfigFile = QUALITY_RULES) -> Rules:
    """Load rules keyed by table name. Raise an error for a missing file or unknown rule type."""
    tables = json.loads(read_config(path))
    return {
        name: _parse_table_rules(spec)
        for name, spec in tables.items()
        if not name.startswith("_")
    }


def get_feed_rules(feed: Feed, rules: Rules) -> TableRules:
    """Return the feed's rules, or an empty rule set if none are configured."""
    return rules.get(feed.name, TableRules())


def _parse_table_rules(spec: Mapping) -> TableRules:
    if unknown := sorted(set(spec) - _RULE_SECTIONS):
        raise ValueError(f"unknown kinds of quality rule: {unknown}")
    return TableRules(
        required=tuple(spec.get("required", ())),
        value_checks=(
            *[
                _build_enum_check(column, allowed)
                for column, allowed in spec.get("enums", {}).items()
            ],
            *[
                _build_range_check(column, *bounds)
                for column, bounds in spec.get("ranges", {}).items()
            ],
            *map(_build_non_negative_check, spec.get("non_negative", ())),
            *map(_build_date_check, spec.get("date_cols", ())),
        ),
        duplicate_checks=tuple(
            Check(DUPLICATE_ID, column, "expected no repeated value")
            for column in spec.get("dup_id_cols", ())
        ),
    )


def _build_enum_check(
    column: str, allowed: Sequence[str] | Sequence[float]
) -> ValueCheck:
    def is_valid(text: Column) -> Column:
        string_match = text.isin(*map(str, allowed))
        if all(isinstance(value, str) for value in allowed):
            return string_match
        numeric_match = reduce(
            or_, (compare_number(text, value) == 0 for value in allowed)
        )
        return string_match | (is_number(text) & numeric_match)

    return ValueCheck("invalid_enum", column, f"allowed={sorted(allowed)}", is_valid)


def _build_range_check(column: str, min_value: float, max_value: float) -> ValueCheck:
    def is_valid(text: Column) -> Column:
        in_range = (compare_number(text, min_value) >= 0) & (
            compare_number(text, max_value) <= 0
        )
        return is_number(text) & in_range

    return ValueCheck(
        OUT_OF_RANGE, column, f"expected {min_value}-{max_value}", is_valid
    )


def _build_non_negative_check(column: str) -> ValueCheck:
    return ValueCheck(
        "negative_values",
        column,
        "expected a number of at least 0",
        lambda text: text.isNull() | (is_number(text) & (compare_number(text, 0) >= 0)),
    )


def _build_date_check(column: str) -> ValueCheck:
    return ValueCheck(
        "invalid_date",
        column,
        "expected YYYY-MM-DD",
        lambda text: strict_date(text).isNotNull(),
    )
