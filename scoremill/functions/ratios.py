"""Deterministic totals and ratios that do not depend on aggregation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from scoremill.schemas import MONEY_TOTAL, DOUBLE

_EXACT_DECIMAL_TYPE = DecimalType(38, 6)
MAX_DECIMALS = _EXACT_DECIMAL_TYPE.scale - 1


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the exact quotient rounded half away from zero, or null for a zero denominator.

    Floating-point division can round ties incorrectly, and decimal division rounds twice. Instead,
    the quotient is truncated to ``decimals + 1`` places, which is exact and preserves the only
    extra digit needed for rounding.
    """
    if not 0 <= decimals <= MAX_DECIMALS:
        raise ValueError(f"decimals must be from 0 to {MAX_DECIMALS}, not {decimals}")
    scale_factor = 10 ** (decimals + 1)
    dividend = numerator.cast(_EXACT_DECIMAL_TYPE) * scale_factor
    divisor = denominator.cast(_EXACT_DECIMAL_TYPE)
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(truncated / scale_factor, decimals).cast(DOUBLE)


def fraction(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as an unrounded double, or null if ``whole`` is zero."""
    return F.try_divide(part.cast(DOUBLE), whole.cast(DOUBLE))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_total(value: Column | str) -> Column:
    """Cast a monetary total to the type used in reports, replacing null with 0."""
    return zero_if_null(value).cast(MONEY_TOTAL)


def smoothed_share(count: Column, total: Column, num_bins: Column | int) -> Column:
    """Return a bin's share with additive smoothing (0.5 per bin) to avoid log(0)."""
    return (count + 0.5) / (total + num_bins * 0.5)
