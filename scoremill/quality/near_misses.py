"""Detection of unmatched ids and codes that would match after normalizing case and padding.

The warehouse never corrects string values. These reports show data producers what a fix would
recover.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.quality.integrity import CHILD_FEEDS
from scoremill.schemas import (
    APPLICATIONS,
    CHANNEL_LOOKUP,
    LOOKUPS,
    PRODUCT_LOOKUP,
    RUN_DATE,
    SCORECARD_LOOKUP,
    SEGMENT_LOOKUP,
    FeedTables,
    Layout,
)
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.warehouse.clean import clean

LOOKUP_BY_COLUMN = {
    "product": PRODUCT_LOOKUP,
    "channel": CHANNEL_LOOKUP,
    "segment": SEGMENT_LOOKUP,
    "scorecard_version": SCORECARD_LOOKUP,
}


def find_unmatched_values(observed_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the observed rows with no reference match on ``column_name`` and ``value``.

    Adds ``probably_meant``: the reference value that differs only in case and padding, if
    there is exactly one.
    """
    unique_match = F.when(F.min("value") == F.max("value"), F.min("value"))
    candidates_df = reference_df.groupBy(
        "column_name", _normalized_value().alias("folded")
    ).agg(unique_match.alias("probably_meant"))
    return (
        observed_df.where(F.col("value").isNotNull())
        .join(reference_df.distinct(), ["column_name", "value"], "anti")
        .withColumn("folded", _normalized_value())
        .join(candidates_df, ["column_name", "folded"], "left")
        .select(*observed_df.columns, "probably_meant")
    )


def find_repairable_keys(staged: FeedTables) -> DataFrame:
    """Find orphan keys in the clean tables that match exactly one parent id after normalization."""

    def select_key_values(df: DataFrame, column: str) -> DataFrame:
        return prepend_literal_columns(
            df.select(F.col(column).alias("value"), RUN_DATE), column_name=column
        )

    foreign_keys_df = union_all(
        prepend_literal_columns(
            select_key_values(clean(staged[feed], feed), parent.key),
            table_name=feed.name,
        )
        for parent, children in CHILD_FEEDS.items()
        for feed in children
    )
    parent_keys_df = union_all(
        select_key_values(staged[parent], parent.key) for parent in CHILD_FEEDS
    )
    reference_df = parent_keys_df.drop(RUN_DATE)
    return find_unmatched_values(
        _summarize_value_usage(foreign_keys_df), reference_df
    ).dropna(subset="probably_meant")


def find_unknown_codes(
    applications_df: DataFrame, lookups: Mapping[Layout, DataFrame]
) -> DataFrame:
    """Find codes in clean applications that are missing from the lookups and cannot be enriched."""
    codes_df = applications_df.unpivot(
        RUN_DATE, list(LOOKUP_BY_COLUMN), "column_name", "value"
    )
    reference_df = union_all(
        prepend_literal_columns(
            lookups[spec].select(F.col(spec.key).alias("value")), column_name=column
        )
        for column, spec in LOOKUP_BY_COLUMN.items()
    )
    return find_unmatched_values(_summarize_value_usage(codes_df), reference_df)


def _summarize_value_usage(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy(*values_df.drop(RUN_DATE).columns).agg(
        F.count("*").alias("row_count"),
        F.min(RUN_DATE).alias("first_run_date"),
        F.max(RUN_DATE).alias("last_run_date"),
    )


def _normalized_value() -> Column:
    return F.lower(F.btrim("value", F.lit(" \t\N{NO-BREAK SPACE}")))


def dq_near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that differ from a parent id only in case or padding, with that id."""
    return find_repairable_keys(StagingTables(spark, data_dir))


def dq_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown product, channel, segment and scorecard codes, with suggested corrections."""
    applications_df = clean(StagingTables(spark, data_dir)[APPLICATIONS], APPLICATIONS)
    lookups = {spec: read_table(spark, data_dir, spec) for spec in LOOKUPS}
    return find_unknown_codes(applications_df, lookups)
