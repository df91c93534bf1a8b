"""Detect redelivered records and field-level changes between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import money_total, zero_if_null
from scoremill.operators.deliveries import RECENCY_COLUMNS, get_latest_deliveries
from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.operators.running import with_previous_value
from scoremill.schemas import APPLICATIONS, PAYMENTS, RUN_DATE, TRANSACTIONS, Feed
from scoremill.session import materialize
from scoremill.sources.files import broadcast_if_small
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.clean import clean
from scoremill.warehouse.current import drop_null_keys


def build_correction_log(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field whose raw value differs from the same id's previous delivery.

    Each load is deduplicated first, so an id has at most one row per load.
    """
    keys = [feed.key, *RECENCY_COLUMNS]
    deliveries_df = get_latest_deliveries(drop_null_keys(staged_df, feed), feed, keys)
    lagged_df = with_previous_value(
        deliveries_df, feed.key, RECENCY_COLUMNS, "delivery"
    )
    field_changes = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(f"delivery.{name}").alias("new_value"),
        )
        for name in feed.attributes
    ]
    return (
        lagged_df.where(F.col("previous") != F.col("delivery"))
        .select(*keys, F.inline(F.array(*field_changes)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_redeliveries(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Find purchases or payments that appear in the clean table on more than one run date.

    Redeliveries are rare, so candidates are found by shuffling only a key hash and a date per row.
    Only candidate rows are then cleaned and grouped by id, which also resolves hash collisions.
    """
    hashed_df = drop_null_keys(staged_df, feed).withColumn(
        "_hash", F.xxhash64(feed.key)
    )
    flags_df = hashed_df.groupBy("_hash").agg(
        (F.min(RUN_DATE) < F.max(RUN_DATE)).alias("several_days")
    )
    candidates_df = broadcast_if_small(
        materialize(flags_df.where("several_days").select("_hash"))
    )
    attributes = F.struct(*feed.attributes)
    excess_amount = F.sum("amount") - zero_if_null(F.max_by("amount", RUN_DATE))
    return (
        clean(hashed_df.join(candidates_df, "_hash", "semi"), feed)
        .groupBy(F.col(feed.key).alias("record_id"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min(RUN_DATE).alias("first_run_date"),
            F.max(RUN_DATE).alias("last_run_date"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
            money_total(excess_amount).alias("excess_amount"),
        )
        .where(F.col("deliveries") > 1)
    )


def application_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every application field changed by a later delivery, with old and new raw values."""
    return build_correction_log(
        StagingTables(spark, data_dir)[APPLICATIONS], APPLICATIONS
    )


def cross_day_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases and payments delivered on multiple run dates, and the overcounted amount."""
    staged = StagingTables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            find_redeliveries(staged[feed], feed), table_name=feed.name
        )
        for feed in (TRANSACTIONS, PAYMENTS)
    )
