"""Deduplication of staged rows, keeping the latest record per key.

The latest record is selected with ``max`` over a struct rather than a ranking window, so duplicates
are reduced before the shuffle and results from separate increments can be merged later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.parsing import parse_as_type
from scoremill.schemas import RUN_DATE, Feed

RECENCY_COLUMNS = (RUN_DATE, "_ingested_at", "_batch_id")


def build_delivery_struct(
    feed: Feed, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> Column:
    """Build a struct of the recency, raw feed and extra columns, in that order, excluding ``keys``.

    Deduplication keeps the greatest struct, so ties within one file are broken deterministically.
    """
    return F.struct(
        *[
            name
            for name in (*RECENCY_COLUMNS, *feed.columns, *extra_columns)
            if name not in keys
        ]
    )


def get_latest_deliveries(
    staged: DataFrame,
    feed: Feed,
    keys: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``delivery`` and the ``first_run_date`` for each key, including null keys."""
    return staged.groupBy(*keys).agg(
        F.max(build_delivery_struct(feed, keys, extra_columns)).alias("delivery"),
        F.min(RUN_DATE).alias("first_run_date"),
    )


def cast_attributes(feed: Feed, null_malformed: bool = False) -> list[Column]:
    """Cast the feed's non-key fields in ``delivery`` to their clean-layer types."""
    return [
        parse_as_type(
            F.col(f"delivery.{name}"), feed.types[name], null_malformed
        ).alias(name)
        for name in feed.attributes
    ]
