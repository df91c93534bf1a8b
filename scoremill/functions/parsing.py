"""Parse numbers and dates from raw strings.

Cleaning is lenient: it parses the numeric prefix and rejects nothing. Quality checks are strict:
the entire string must be numeric. Both recognize only ASCII digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scoremill.schemas import DATE, INTEGER, MONEY, DOUBLE

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PLAIN_AMOUNT_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Strings that represent missing values in source CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def null_if_marker(text: Column) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def leading_integer(text: Column) -> Column:
    """Parse the integer prefix of ``text``: 0 if absent, null on null input or overflow."""
    digits = F.regexp_extract(text, r"^ *([+-]?[0-9]+)", 1)
    return F.when(digits == "", 0).otherwise(digits.try_cast(INTEGER))


def leading_amount(text: Column) -> Column:
    """Parse the numeric prefix, rounded to cents: 0 if absent, null on null input or overflow."""
    number = F.regexp_extract(text, rf"^ *({_NUMBER_PATTERN})", 1)
    # Casting to decimal treats '0e99' as an overflow and takes minutes on '1e-99999999'.
    is_near_zero = F.abs(number.try_cast(DOUBLE)) < 0.001
    return (
        F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), text)
        .when((number == "") | is_near_zero, "0")
        .otherwise(number)
        .try_cast(MONEY)
    )


def strict_number(text: Column, kind: DataType = DOUBLE) -> Column:
    """Cast ``text`` to ``kind`` if fully numeric, ignoring surrounding spaces; otherwise null."""
    return F.when(is_number(text), text.try_cast(kind))


def is_number(text: Column) -> Column:
    """Check whether the entire string is numeric, ignoring surrounding spaces."""
    return text.rlike(rf"^ *{_NUMBER_PATTERN} *\z")


def compare_number(text: Column, bound: float) -> Column:
    """Compare ``text`` to ``bound`` exactly: negative if less, 0 if equal, positive if greater.

    Values are first compared as doubles. If those are equal, the values are close enough to break
    the tie by comparing their significant digits at arbitrary precision.
    """
    mantissa = F.regexp_replace(text, r"[eE].*|[^0-9eE]", "")
    digits = F.btrim(mantissa, F.lit("0"))
    bound_digits = "".join(map(str, Decimal(str(bound)).as_tuple().digits)).strip("0")
    # The only exception to lexicographic order: 0.999... is less than 1 but its digits sort higher.
    has_smaller_magnitude = (digits < bound_digits) | (
        digits.startswith("9") & F.lit(bound_digits == "1")
    )
    is_greater = has_smaller_magnitude == F.ltrim(text).startswith("-")
    tiebreaker = (
        F.when((text == str(bound)) | (digits == bound_digits), 0)
        .when(is_greater, 1)
        .otherwise(-1)
    )
    return F.coalesce(F.nullif(text.try_cast(DOUBLE) - bound, F.lit(0.0)), tiebreaker)


def strict_date(text: Column) -> Column:
    """Parse the entire string as year-month-day, with optional zero padding; null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))


_PARSERS = {INTEGER: leading_integer, MONEY: leading_amount, DATE: strict_date}


def parse_as_type(text: Column, kind: DataType, null_malformed: bool = False) -> Column:
    """Parse ``text`` as data type ``kind`` using the clean layer's rules.

    With ``null_malformed``, numeric columns are null unless the entire string is numeric.
    """
    if null_malformed and kind in (INTEGER, MONEY):
        text = F.when(strict_number(text).isNotNull(), text)
    return _PARSERS[kind](text) if kind in _PARSERS else text
