"""Deduplicate records across run dates, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.deliveries import get_latest_deliveries, cast_attributes
from scoremill.operators.frames import create_local_df
from scoremill.schemas import RUN_DATE, TRANSACTIONS, Feed
from scoremill.sources.inputs import StagingTables
from scoremill.sources.keyed import KeyedTable
from scoremill.warehouse.clean import is_clean
from scoremill.warehouse.store import Warehouse


def drop_null_keys(staged: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null key, since they cannot be tracked across run dates."""
    return staged.where(F.col(feed.key).isNotNull())


def current(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest clean row for each non-null key, with its first and last run date.

    Deliveries are ranked by run date first, so cleaning and selecting the latest date share a
    single shuffle. Input that is already clean is also accepted.
    """
    if is_clean(staged, feed):
        return (
            drop_null_keys(staged, feed)
            .groupBy(feed.key)
            .agg(
                *[F.max_by(name, RUN_DATE).alias(name) for name in feed.attributes],
                F.min(RUN_DATE).alias("first_run_date"),
                F.max(RUN_DATE).alias("last_run_date"),
            )
        )
    return get_latest_deliveries(drop_null_keys(staged, feed), feed, [feed.key]).select(
        feed.key, *cast_attributes(feed), "first_run_date", _last_run_date()
    )


def last_run_date(staged: DataFrame) -> Column:
    """Return a table's maximum run date as a scalar subquery."""
    return staged.agg(F.max(RUN_DATE)).scalar()


class LatestRecordTable(KeyedTable):
    """A stored table of the latest record per key, upserted incrementally from staged rows.

    Raw strings are stored alongside the typed values, so ties are broken consistently within and
    across batches. Upserts are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed, keys: Sequence[str]):
        self._feed = feed
        schema = _get_latest_typed_records(
            create_local_df(spark, [], feed.staging_schema), feed, keys
        ).schema
        types = {field.name: field.dataType for field in schema.toNullable()}
        super().__init__(spark, path, {name: types.pop(name) for name in keys}, types)

    def combine(self, stored: Column, incoming: Column) -> Column:
        latest = F.when(incoming["delivery"] > stored["delivery"], incoming).otherwise(
            stored
        )
        first_run_date = F.least(stored["first_run_date"], incoming["first_run_date"])
        return latest.withField("first_run_date", first_run_date)

    def absorb(self, staged: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert staged rows and return the table's changes, as ``merge`` does."""
        return self.merge(
            _get_latest_typed_records(staged, self._feed, self.keys), batch_id
        )


def get_transaction_table(warehouse: Warehouse) -> LatestRecordTable:
    """Return the warehouse's table of current transactions."""
    path = warehouse.path("current_transactions")
    return LatestRecordTable(warehouse.spark, path, TRANSACTIONS, [TRANSACTIONS.key])


def _get_latest_typed_records(
    staged: DataFrame, feed: Feed, keys: Sequence[str]
) -> DataFrame:
    return get_latest_deliveries(staged, feed, keys).select("*", *cast_attributes(feed))


def _last_run_date() -> Column:
    return F.col(f"delivery.{RUN_DATE}").alias("last_run_date")


def current_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, recent_days: int = 7
) -> DataFrame:
    """Build the deduplicated transactions table: load older run dates, then upsert recent ones."""
    staged = drop_null_keys(StagingTables(spark, data_dir)[TRANSACTIONS], TRANSACTIONS)
    table = get_transaction_table(Warehouse(spark, out_dir))
    (cutoff,) = staged.agg(F.date_sub(F.max(RUN_DATE), recent_days)).first()
    is_recent = F.col(RUN_DATE) > F.lit(cutoff)
    table.absorb(staged.where(~is_recent))
    table.absorb(staged.where(is_recent))
    return table.read().select(
        *TRANSACTIONS.columns, "first_run_date", _last_run_date()
    )
