"""Helpers for map and array columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from scoremill.schemas import TEXT


def to_named_map(columns: Mapping[str, Column], value_type: DataType) -> Column:
    """Build a map of names to values cast to ``value_type``. Explode it to unpivot the columns."""
    entries = [
        expr
        for name, value in columns.items()
        for expr in (F.lit(name), value.cast(value_type))
    ]
    return F.create_map(*entries).cast(MapType(TEXT, value_type))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
