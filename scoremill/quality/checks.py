"""Data quality checks on staged batches. Each table is scanned once, regardless of rule count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.functions.collections import to_named_map
from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import column_named, prepend_literal_columns, union_all
from scoremill.quality.rules import (
    DUPLICATE_ID,
    OUT_OF_RANGE,
    Check,
    Rules,
    ValueCheck,
    load_rules,
    get_feed_rules,
)
from scoremill.schemas import FEEDS, INTEGER, RUN_DATE, Feed, FeedTables
from scoremill.sources.inputs import StagingTables

BATCH_KEYS = [RUN_DATE, "_batch_id"]
CHECK_KEYS = ["table_name", *BATCH_KEYS, "check_name"]

_CANDIDATES_SCHEMA = "array<struct<number int, bad_value string>>"


def run_value_checks(staged: FeedTables, rules: Rules) -> DataFrame:
    """Count the failing rows per table, batch and value check."""

    def count_failures(feed: Feed, checks: Sequence[ValueCheck]) -> DataFrame:
        count_exprs = {
            c.name: F.count_if(c.fails(column_named(c.column))) for c in checks
        }
        per_batch_df = (
            staged[feed]
            .groupBy(*BATCH_KEYS)
            .agg(to_named_map(count_exprs, INTEGER).alias("all"))
        )
        per_check_df = per_batch_df.select(
            *BATCH_KEYS, F.explode("all").alias("check_name", "n_affected")
        )
        return prepend_literal_columns(per_check_df, table_name=feed.name)

    results_df = union_all(
        count_failures(feed, get_feed_rules(feed, rules).value_checks)
        for feed in staged
    )
    return results_df.select(*CHECK_KEYS, _passed_column(), "n_affected")


def run_duplicate_checks(staged: FeedTables, rules: Rules) -> DataFrame:
    """Count the duplicate ids and the rows they affect per table, batch and id column."""
    checks = {feed: get_feed_rules(feed, rules).duplicate_checks for feed in staged}
    duplicate_count = F.when(F.col("occurrences") > 1, F.col("occurrences"))
    return (
        _count_violation_candidates(staged, checks)
        .groupBy(*CHECK_KEYS)
        .agg(
            zero_if_null(F.sum(duplicate_count)).alias("n_affected"),
            F.count(duplicate_count).alias("repeated_ids"),
        )
        .select(*CHECK_KEYS, _passed_column(), "n_affected", "repeated_ids")
    )


def count_invalid_values(
    staged: FeedTables, checks: Mapping[Feed, Sequence[Check]]
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``bad_value`` per table, batch and check."""
    return _count_violation_candidates(staged, checks).where(
        ~_is_check_kind(DUPLICATE_ID) | (F.col("occurrences") > 1)
    )


def sample_violations(
    staged: FeedTables, rules: Rules, max_samples: int = 10
) -> DataFrame:
    """Return ``count_invalid_values``, capped at ``max_samples`` per range or duplicate check."""
    checks = {feed: get_feed_rules(feed, rules).checks for feed in staged}
    # For the other checks, each value gets its own window partition, so all values are kept.
    value_partition_key = F.when(
        ~_is_check_kind(DUPLICATE_ID) & ~_is_check_kind(OUT_OF_RANGE),
        F.col("bad_value"),
    )
    rank_window = Window.partitionBy(*CHECK_KEYS, value_partition_key).orderBy(
        "bad_value"
    )
    return (
        count_invalid_values(staged, checks)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_samples)
        .drop("rank")
    )


def load_staging_and_rules(
    spark: SparkSession, data_dir: str, rule_file: ConfigFile
) -> tuple[FeedTables, Rules]:
    """Load the staging tables and rules, including any extra columns the rules reference."""
    rules = load_rules(rule_file)
    checked_columns = {
        feed: [check.column for check in get_feed_rules(feed, rules).checks]
        for feed in FEEDS
    }
    return StagingTables(spark, data_dir, extras=checked_columns), rules


def _count_violation_candidates(
    staged: FeedTables, checks: Mapping[Feed, Sequence[Check]]
) -> DataFrame:
    """Count occurrences of each value that fails a value check and each id checked for duplicates.

    Every id is shuffled, so the table and check are encoded as a single index to reduce shuffle
    size, then mapped back to names after aggregation.
    """
    feed_checks = [(feed, check) for feed in checks for check in checks[feed]]

    def build_candidate(index: int, check: Check) -> Column:
        value = column_named(check.column)
        entry = F.struct(F.lit(index).alias("number"), value.alias("bad_value"))
        return (
            F.when(check.fails(value), entry)
            if isinstance(check, ValueCheck)
            else entry
        )

    def select_candidates(feed: Feed) -> DataFrame:
        candidates = [
            build_candidate(i, check)
            for i, (check_feed, check) in enumerate(feed_checks)
            if check_feed == feed
        ]
        return staged[feed].select(
            *BATCH_KEYS, F.inline(F.array(*candidates).cast(_CANDIDATES_SCHEMA))
        )

    def get_name_by_index(names: list[str]) -> Column:
        return F.get(F.lit(names).cast("array<string>"), "number")

    return (
        union_all(map(select_candidates, checks))
        .where(F.col("number").isNotNull())
        .groupBy("number", *BATCH_KEYS, "bad_value")
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "table_name", get_name_by_index([feed.name for feed, _ in feed_checks])
        )
        .withColumn(
            "check_name", get_name_by_index([check.name for _, check in feed_checks])
        )
        .select(*CHECK_KEYS, "bad_value", "occurrences")
    )


def _is_check_kind(kind: str) -> Column:
    return F.col("check_name").startswith(f"{kind}(")


def _passed_column() -> Column:
    return (F.col("n_affected") == 0).alias("passed")


def dq_value_checks(
    spark: SparkSession, data_dir: str, rule_file: ConfigFile = QUALITY_RULES
) -> DataFrame:
    """Count violations of the allowed-value, range, sign and date rules in each staged batch."""
    return run_value_checks(*load_staging_and_rules(spark, data_dir, rule_file))


def dq_duplicate_ids(
    spark: SparkSession, data_dir: str, rule_file: ConfigFile = QUALITY_RULES
) -> DataFrame:
    """Count the rows with duplicate ids within each staged batch."""
    return run_duplicate_checks(*load_staging_and_rules(spark, data_dir, rule_file))


def dq_violation_samples(
    spark: SparkSession, data_dir: str, rule_file: ConfigFile = QUALITY_RULES
) -> DataFrame:
    """Return sample invalid values for every failed check in each staged batch."""
    return sample_violations(*load_staging_and_rules(spark, data_dir, rule_file))
