"""Cross-table integrity checks: orphan foreign keys, lifecycle conflicts and shared accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null
from scoremill.operators.components import connected_components
from scoremill.operators.frames import prepend_literal_columns, union_all
from scoremill.operators.skew import salted_join
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    INTEGER,
    PAYMENTS,
    RUN_DATE,
    SCORECARDS,
    TRANSACTIONS,
    FeedTables,
)
from scoremill.session import materialize
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.clean import clean
from scoremill.warehouse.current import current, drop_null_keys
from scoremill.warehouse.outcomes import applicants

CHILD_FEEDS = {
    APPLICATIONS: (ACCOUNTS,),
    ACCOUNTS: (TRANSACTIONS, PAYMENTS, DELINQUENCY),
}


def get_arrival_dates(df: DataFrame, key: str) -> DataFrame:
    """Collect each key's run dates into ``arrived_on``, a set bounded by the number of days."""
    return df.groupBy(key).agg(F.collect_set(RUN_DATE).alias("arrived_on"))


def classify_arrival_timing(earlier: str, later: str, never: str) -> Column:
    """Compare ``arrived_on`` to the run date and return ``same_day`` or one of the given labels."""
    return (
        F.when(F.col("arrived_on").isNull(), never)
        .when(F.array_contains("arrived_on", F.col(RUN_DATE)), "same_day")
        .when(F.array_min("arrived_on") < F.col(RUN_DATE), earlier)
        .otherwise(later)
    )


def count_orphan_keys(staged: FeedTables) -> DataFrame:
    """Count clean rows per child table and run date, broken down by when their parent arrived.

    Child rows are pre-aggregated by parent key and date to reduce join skew from hot keys.
    """
    categories = ["null_keys", "same_day", "parent_earlier", "parent_later", "orphans"]
    classified_dfs = []
    for parent, children in CHILD_FEEDS.items():
        foreign_keys_df = union_all(
            prepend_literal_columns(
                clean(staged[feed], feed).select(parent.key, RUN_DATE),
                table_name=feed.name,
            )
            for feed in children
        )
        category = F.when(F.col(parent.key).isNull(), "null_keys").otherwise(
            classify_arrival_timing(
                earlier="parent_earlier", later="parent_later", never="orphans"
            )
        )
        classified_dfs.append(
            foreign_keys_df.groupBy(parent.key, "table_name", RUN_DATE)
            .count()
            .join(get_arrival_dates(staged[parent], parent.key), parent.key, "left")
            .select("table_name", RUN_DATE, "count", category.alias("kind"))
        )
    category_counts = [
        zero_if_null(F.sum(F.when(F.col("kind") == name, F.col("count")))).alias(name)
        for name in categories
    ]
    return (
        union_all(classified_dfs)
        .groupBy("table_name", RUN_DATE)
        .agg(F.sum("count").alias("child_rows"), *category_counts)
    )


def find_lifecycle_conflicts(staged: FeedTables) -> DataFrame:
    """Return one row per account and fact table assumption that it violates."""
    accounts_df = materialize(
        clean(drop_null_keys(staged[ACCOUNTS], ACCOUNTS), ACCOUNTS)
        .groupBy("account_id")
        .agg(
            *[F.max_by(name, RUN_DATE).alias(name) for name in ACCOUNTS.attributes],
            # The set is bounded because an account has one row per run date.
            F.size(F.collect_set("application_id")).alias("applications_named"),
        )
    )
    invalid_applications_df = (
        accounts_df.groupBy("application_id")
        .agg((F.count("*") - 1).alias("other_accounts"))
        .join(
            applicants(staged).select("application_id", "approved"),
            "application_id",
            "left",
        )
        .where(~F.col("approved") | (F.col("other_accounts") > 0))
    )
    early_purchases_df = (
        current(staged[TRANSACTIONS], TRANSACTIONS)
        .groupBy("account_id", "transaction_date")
        .count()
        .join(accounts_df, "account_id")
        .where(F.col("transaction_date") < F.col("activation_date"))
        .groupBy("account_id", "application_id")
        .agg(F.sum("count").alias("purchases"))
    )

    def unpivot_conflicts(df: DataFrame, **evidence: Column) -> DataFrame:
        count_exprs = [
            value.cast(INTEGER).alias(name) for name, value in evidence.items()
        ]
        return df.unpivot(
            ["account_id", "application_id"], count_exprs, "conflict", "evidence"
        )

    application_count = F.col("applications_named")
    conflict_dfs = [
        unpivot_conflicts(
            salted_join(accounts_df, invalid_applications_df, "application_id"),
            not_approved=~F.col("approved"),
            shared_application=F.col("other_accounts"),
        ),
        unpivot_conflicts(
            accounts_df.where(application_count > 1), relinked=application_count
        ),
        unpivot_conflicts(early_purchases_df, early_spend=F.col("purchases")),
    ]
    return (
        union_all(conflict_dfs)
        .where(F.col("evidence") > 0)
        .select("account_id", "conflict", "application_id", "evidence")
    )


def find_linked_groups(staged: FeedTables) -> DataFrame:
    """Find applications transitively linked by shared accounts, with statistics for each group.

    Each account links its applications to its minimum application id. This star graph has the
    same connected components as linking all pairs, and most accounts contribute no links.
    """
    links_df = clean(staged[ACCOUNTS], ACCOUNTS).dropna(
        subset=["account_id", "application_id"]
    )
    # The set is bounded because an account has one row per run date.
    adjacency_df = materialize(
        links_df.groupBy("account_id")
        .agg(F.collect_set("application_id").alias("spokes"))
        .select(F.array_min("spokes").alias("hub"), "spokes")
    )
    edges_df = adjacency_df.select(
        F.col("hub").alias("a"), F.explode("spokes").alias("b")
    )
    account_counts_df = adjacency_df.groupBy(
        F.col("hub").alias("application_id")
    ).count()
    versions_df = applicants(staged).select("application_id", "scorecard_version")
    members_df = materialize(
        connected_components(edges_df)
        .withColumnRenamed("node", "application_id")
        .join(account_counts_df, "application_id", "left")
        .join(versions_df, "application_id", "left")
    )
    has_existing, has_pilot = (
        F.bool_or(F.col("scorecard_version").eqNullSafe(version))
        for version in SCORECARDS
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("application_id").alias("group_id"),
        F.count("*").alias("group_applications"),
        F.sum("count").alias("group_accounts"),
        (has_existing & has_pilot).alias("mixed_scorecards"),
    )
    membership_df = members_df.select("application_id", "component")
    return salted_join(membership_df, groups_df, "component").drop("component")


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose parent record is missing or arrives on a different run date."""
    return count_orphan_keys(StagingTables(spark, data_dir))


def dq_lifecycle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with an unapproved, shared or changed application, or pre-activation spend."""
    return find_lifecycle_conflicts(StagingTables(spark, data_dir))


def linked_application_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications linked by shared accounts, whose activity the fact table double-counts."""
    return find_linked_groups(StagingTables(spark, data_dir))
