"""Incremental updates to the clean layer and fact table for new, redelivered or late drops."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import (
    join_null_safe,
    prepend_literal_columns,
    union_all,
)
from scoremill.operators.sieve import split_by_bloom_filter
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    FEEDS,
    PAYMENTS,
    RUN_DATE,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.session import materialize, run_concurrently
from scoremill.sources.archive import read_archive
from scoremill.sources.drops import Drops
from scoremill.sources.inputs import StagingTables
from scoremill.warehouse.activity import APPLICATION_DAY_KEYS, prefilter_by_accounts
from scoremill.warehouse.clean import (
    filter_by_run_dates,
    rebuild_clean_layer,
    rebuild_clean_table,
)
from scoremill.warehouse.fact import build_fact_from_warehouse, rebuild_fact
from scoremill.warehouse.staging import stage_drops
from scoremill.warehouse.store import Warehouse


class StagingChange:
    """Propagates ``rows`` added to or removed from staging to the downstream tables.

    ``earlier`` optionally holds previously staged rows stored outside the warehouse. The rebuild
    scope is always derived from staging, which retains the full history, so a job that fails
    between steps can be recovered by rerunning it with the same drops.
    """

    def __init__(
        self, warehouse: Warehouse, rows: FeedTables, earlier: FeedTables | None = None
    ):
        self._warehouse = warehouse
        self._rows = rows
        self._has_earlier = bool(earlier)
        self.dates = collect_run_dates(rows)
        self._staged = {}
        for feed, dates in self.dates.items():
            external_dfs = (
                [filter_by_run_dates(earlier[feed], dates)] if earlier else []
            )
            self._staged[feed] = union_all(
                [warehouse.staging(feed).read_dates(dates), *external_dfs]
            )

    @classmethod
    def stage(
        cls, warehouse: Warehouse, drops: Drops, earlier: FeedTables | None = None
    ) -> StagingChange:
        """Append ``drops`` to staging and return the resulting change."""
        return cls(warehouse, stage_drops(warehouse, drops), earlier)

    def merge_clean_layer(self) -> DataFrame:
        """Rebuild the clean tables for the affected run dates and return the change counts."""

        def merge_feed(feed: Feed) -> DataFrame:
            table = self._warehouse.clean(feed)
            dates = self.dates[feed]
            before_df = table.read_dates(dates)
            if dates:
                staged_df = self._staged[feed] if self._has_earlier else None
                rebuild_clean_table(self._warehouse, feed, dates, staged_df)
            change_counts_df = _count_changes(before_df, table.read_dates(dates), feed)
            return prepend_literal_columns(change_counts_df, table_name=feed.clean_name)

        return union_all(
            run_concurrently(
                self._warehouse.spark, [partial(merge_feed, f) for f in FEEDS]
            )
        )

    def refresh_fact(self) -> set[date]:
        """Recompute the fact rows of the affected applications and return their run dates.

        Call this after ``merge_clean_layer``. Only the affected rows are written, in one commit.
        """
        warehouse = self._warehouse
        affected_df = materialize(self.affected_applications())
        dates = {
            run_date
            for (run_date,) in affected_df.select(RUN_DATE).distinct().collect()
        }

        def read_affected_rows(feed: Feed) -> DataFrame:
            candidates_df, _ = split_by_bloom_filter(
                warehouse.clean(feed).read_dates(dates), affected_df
            )
            return join_null_safe(
                candidates_df, affected_df, APPLICATION_DAY_KEYS, "semi"
            )

        accounts_df = materialize(read_affected_rows(ACCOUNTS))
        warehouse.fact().patch(
            build_fact_from_warehouse(
                warehouse, read_affected_rows(APPLICATIONS), accounts_df, dates
            )
        )
        return dates

    def affected_applications(self) -> DataFrame:
        """Return the application ids and run dates whose fact rows may have changed."""
        activity_dfs = [
            self._rows[DELINQUENCY].select("account_id"),
            self._every_delivery(TRANSACTIONS, ["account_id"]),
            self._every_delivery(PAYMENTS, ["account_id"]),
        ]
        affected_ids_df = materialize(union_all(activity_dfs).distinct())
        accounts_df = prefilter_by_accounts(
            self._warehouse.clean(ACCOUNTS).read(), affected_ids_df
        )
        candidate_dfs = [
            self._rows[APPLICATIONS],
            self._every_delivery(ACCOUNTS, APPLICATION_DAY_KEYS),
            accounts_df.join(affected_ids_df, "account_id", "semi"),
        ]
        return union_all(
            df.select(*APPLICATION_DAY_KEYS) for df in candidate_dfs
        ).distinct()

    def _every_delivery(self, feed: Feed, columns: list[str]) -> DataFrame:
        """Return ``columns`` for every version of the changed records, since a correction that
        reassigns a record also affects its previous parent."""
        # A struct key makes the join null-safe and lets it reuse the shuffle from distinct().
        changed_df = self._rows[feed]
        record_key = F.struct(feed.key, RUN_DATE).alias("_record")
        versions_df = self._staged[feed].select(record_key, *columns).distinct()
        matched_df = versions_df.join(
            changed_df.select(record_key).distinct(), "_record", "semi"
        )
        return union_all(df.select(*columns) for df in (changed_df, matched_df))


def collect_run_dates(tables: FeedTables) -> dict[Feed, list[date]]:
    """Return the sorted, distinct run dates of each table."""
    dates_df = union_all(
        prepend_literal_columns(df.select(RUN_DATE), feed=f.name)
        for f, df in tables.items()
    )
    feed_dates = dates_df.distinct().collect()
    return {
        feed: sorted(run_date for name, run_date in feed_dates if name == feed.name)
        for feed in tables
    }


def _count_changes(before_df: DataFrame, after_df: DataFrame, feed: Feed) -> DataFrame:
    join_keys = [feed.key, RUN_DATE]
    new_values = F.struct(*feed.attributes)
    old_values = F.col("old")
    return (
        join_null_safe(
            after_df,
            before_df.select(*join_keys, new_values.alias("old")),
            join_keys,
            "left",
        )
        .groupBy(RUN_DATE)
        .agg(
            F.count_if(old_values.isNull()).alias("inserted"),
            F.count_if(old_values != new_values).alias("updated"),
            F.count_if(old_values == new_values).alias("unchanged"),
            F.count("*").alias("rows_after"),
        )
    )


def late_drop_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the clean layer, merge the archived drops into it, and count inserts and updates."""
    staged = StagingTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    rebuild_clean_layer(warehouse, staged=staged)
    return StagingChange.stage(
        warehouse, read_archive(spark, data_dir), staged
    ).merge_clean_layer()


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table, then refresh only the applications affected by the archived drops."""
    staged = StagingTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    rebuild_clean_layer(warehouse, staged=staged)
    rebuild_fact(warehouse)
    change = StagingChange.stage(warehouse, read_archive(spark, data_dir), staged)
    change.merge_clean_layer()
    change.refresh_fact()
    return warehouse.fact().read()
