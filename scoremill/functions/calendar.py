"""Date and time bucketing functions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SECONDS = 3600


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, _HOUR_SECONDS))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)),
        lambda day: F.date_from_unix_date(day),
    )
