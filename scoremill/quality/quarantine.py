"""Split staged rows into accepted rows and quarantined rows with rejection reasons."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.operators.deliveries import build_delivery_struct, cast_attributes
from scoremill.operators.frames import column_named, add_pushdown_barrier, union_all
from scoremill.quality.checks import BATCH_KEYS
from scoremill.quality.rules import Rules, load_rules, get_feed_rules
from scoremill.schemas import RUN_DATE, Feed, FeedTables
from scoremill.session import run_concurrently
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.store import Warehouse

_REJECTION_REPORT_COLUMNS = ["table_name", *BATCH_KEYS, "record_id", "reasons"]


class QuarantineSplit(NamedTuple):
    """A table's stored accepted and rejected rows. Rejected rows also have ``_reasons``."""

    accepted: DataFrame
    rejected: DataFrame


def rejection_reasons(feed: Feed, rules: Rules) -> Column:
    """Return the sorted, comma-separated names of a row's failed checks; empty for a valid row."""
    checks = get_feed_rules(feed, rules).value_checks
    failures = {check.name: check.fails(column_named(check.column)) for check in checks}
    failures["missing_id"] = F.col(feed.key).isNull()
    return F.concat_ws(
        ",", *[F.when(failures[name], name) for name in sorted(failures)]
    )


def clean_all_and_accepted(staged: FeedTables, rules: Rules) -> dict[str, FeedTables]:
    """Build two layers of clean tables: from ``all`` staged rows and from ``accepted`` rows only.

    Deduplication keeps the top-ranked accepted and rejected delivery per key and run date, so both
    layers share one scan and one shuffle of each table.
    """
    layers = {"all": {}, "accepted": {}}
    for feed, df in staged.items():
        keys = [feed.key, RUN_DATE]
        is_valid = F.col("_sound")
        delivery = build_delivery_struct(feed, keys)
        deduplicated_df = add_pushdown_barrier(
            df.withColumn("_sound", rejection_reasons(feed, rules) == "")
            .groupBy(*keys)
            .agg(
                F.max(F.when(is_valid, delivery)).alias("accepted"),
                F.max(F.when(~is_valid, delivery)).alias("rejected"),
            )
        ).withColumn("all", F.greatest("accepted", "rejected"))
        for layer, tables in layers.items():
            layer_df = deduplicated_df.dropna(subset=layer).withColumnRenamed(
                layer, "delivery"
            )
            tables[feed] = layer_df.select(*keys, *cast_attributes(feed))
    return layers


def split_table(
    rows: DataFrame, feed: Feed, rules: Rules, folder: str
) -> QuarantineSplit:
    """Write accepted and rejected rows to a new ``folder`` in one pass and verify the row count."""
    spark = rows.sparkSession
    classified_df = rows.withColumn(
        "_reasons", rejection_reasons(feed, rules)
    ).withColumn(
        "_verdict", F.when(F.col("_reasons") == "", "accepted").otherwise("rejected")
    )
    classified_df.write.partitionBy("_verdict").parquet(folder)

    stored_df = spark.read.schema(classified_df.schema).parquet(folder)
    counts = dict(stored_df.groupBy("_verdict").count().collect())
    if sum(counts.values()) != (expected := rows.count()):
        raise RuntimeError(f"{feed.name}: {expected} rows were split into {counts}")
    return QuarantineSplit(
        accepted=stored_df.where(F.col("_verdict") == "accepted").drop(
            "_verdict", "_reasons"
        ),
        rejected=stored_df.where(F.col("_verdict") == "rejected").drop("_verdict"),
    )


def quarantine(
    warehouse: Warehouse, staged: FeedTables, rules: Rules
) -> dict[Feed, QuarantineSplit]:
    """Run ``split_table`` on every staging table, writing a new version of the quarantine."""
    folder = warehouse.new_edition("quarantine")
    jobs = [
        partial(split_table, df, feed, rules, f"{folder}/{feed.name}")
        for feed, df in staged.items()
    ]
    return dict(zip(staged, run_concurrently(warehouse.spark, jobs)))


def dq_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
) -> DataFrame:
    """Split the staging tables into accepted and rejected rows, and list the rejected ones."""
    staged = StagingTables(spark, data_dir, with_added_columns=True)
    splits = quarantine(Warehouse(spark, out_dir), staged, load_rules(rule_file))
    return union_all(
        split.rejected.select(F.lit(feed.name), *BATCH_KEYS, feed.key, "_reasons").toDF(
            *_REJECTION_REPORT_COLUMNS
        )
        for feed, split in splits.items()
    )
