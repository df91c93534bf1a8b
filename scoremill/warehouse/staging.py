"""Load all delivered records into the staging layer as strings, with lineage columns."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import create_local_df, union_all
from scoremill.schemas import (
    APPLICATIONS,
    DROP_LINES,
    FEEDS,
    LINEAGE,
    LOAD_LOG,
    RUN_DATE,
    TEXT,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from scoremill.session import run_concurrently, new_work_path
from scoremill.sources.archive import read_archive, restore_drops, restored_archive
from scoremill.sources.drops import DropId, Drops, read_drops
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.sources.tables import VERSION_COLUMN
from scoremill.warehouse.store import Warehouse

LOAD_KEYS = ["run_date", "batch_id", "table_name"]
OPTIONAL_APPLICATION_COLUMNS = ("promo_code", "review_note")


def resolve_staging_columns(
    existing_columns: Sequence[str], header_names: Sequence[str]
) -> dict[str, str]:
    """Map each CSV header name to a staging column, given the table's existing columns.

    Header names are case-sensitive, but Spark column names are not. A name that would collide
    with another column, including a lineage column, gets a deterministic hash suffix. If several
    new names differ only by case, the lowercase one is left unchanged.
    """
    used_names = {name.lower() for name in (*existing_columns, VERSION_COLUMN)}
    column_mapping = {}
    for name in sorted(header_names, key=lambda name: name != name.lower()):
        collides = name.lower() in used_names and (
            name not in existing_columns or name in LINEAGE
        )
        column_mapping[name] = (
            f"{name}_{zlib.crc32(name.encode()):08x}" if collides else name
        )
        used_names.add(column_mapping[name].lower())
    return column_mapping


def stage_feed(
    warehouse: Warehouse, drops: Drops, feed: Feed, batch: int | None = None
) -> DataFrame:
    """Append a feed's records, evolving the schema for new columns, and return the written rows."""
    table = warehouse.staging(feed)
    column_mapping = resolve_staging_columns(
        table.schema.names, [*feed.columns, *drops.columns(feed.file_name)]
    )
    return table.append(drops.records(feed.file_name, column_mapping), batch)


def stage_drops(
    warehouse: Warehouse,
    drops: Drops,
    skip: Collection[tuple[DropId, str]] = (),
    before_feed: Callable[[Feed], None] | None = None,
) -> FeedTables:
    """Append all delivered files to staging, log their row counts and return the new rows.

    ``skip`` lists (drop, staging table) pairs that are already loaded. ``before_feed`` is called
    before each table is loaded. Tables are loaded independently: if one fails, the others are
    still written and logged.
    """
    spark = warehouse.spark
    staged: dict[Feed, DataFrame] = {}
    loaded_files: list[tuple[DropId, Feed]] = []

    def load_feed(feed: Feed) -> None:
        if before_feed:
            before_feed(feed)
        drop_ids = list(drops.columns_by_drop(feed.file_name))
        if pending_ids := [
            drop for drop in drop_ids if (drop, feed.staging_name) not in skip
        ]:
            pending_drops = (
                drops if pending_ids == drop_ids else drops.only(pending_ids)
            )
            staged[feed] = stage_feed(warehouse, pending_drops, feed)
            loaded_files.extend([(drop, feed) for drop in pending_ids])

    try:
        run_concurrently(spark, [partial(load_feed, feed) for feed in FEEDS])
    finally:
        _log_loads(warehouse, loaded_files, staged)
    return _fill_missing_feeds(spark, staged)


def stage_batch(warehouse: Warehouse, drops: Drops, batch: int) -> FeedTables:
    """Stage and log a streaming micro-batch like ``stage_drops``. Replays are idempotent."""
    feeds = [feed for feed in FEEDS if feed.file_name in drops.file_names]
    load_tasks = [partial(stage_feed, warehouse, drops, feed, batch) for feed in feeds]
    staged = dict(zip(feeds, run_concurrently(warehouse.spark, load_tasks)))
    loaded_files = [
        (drop, feed) for feed in feeds for drop in drops.columns_by_drop(feed.file_name)
    ]
    _log_loads(warehouse, loaded_files, staged, batch)
    return _fill_missing_feeds(warehouse.spark, staged)


def _log_loads(
    warehouse: Warehouse,
    loaded_files: Collection[tuple[DropId, Feed]],
    staged: FeedTables,
    batch: int | None = None,
) -> None:
    """Append each file's row count to the load log, counting all tables in a single job."""
    if not loaded_files:
        return
    counts = {row[:3]: row.rows for row in count_by_load(staged, "rows").collect()}
    keys = [(*drop, feed.staging_name) for drop, feed in loaded_files]
    now = datetime.now(UTC)
    entries = [(*key, counts.get(key, 0), now) for key in keys]
    log_df = create_local_df(warehouse.spark, entries, LOAD_LOG.schema).coalesce(1)
    warehouse.table(LOAD_LOG).append(log_df, batch)


def _fill_missing_feeds(spark: SparkSession, staged: FeedTables) -> FeedTables:
    return {
        f: staged[f] if f in staged else create_local_df(spark, [], f.staging_schema)
        for f in FEEDS
    }


def count_by_load(staged: FeedTables, count_column: str) -> DataFrame:
    """Count rows per drop and staging table, naming the result ``count_column``."""
    lineage = union_all(
        df.select(RUN_DATE, "_batch_id", F.lit(feed.staging_name)).toDF(*LOAD_KEYS)
        for feed, df in staged.items()
    )
    return lineage.groupBy(*LOAD_KEYS).agg(F.count("*").alias(count_column))


def csv_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drops' transaction records with lineage, matching columns by header name."""
    is_transaction_file = F.col("file_name") == TRANSACTIONS.file_name
    lines = read_table(spark, data_dir, DROP_LINES).where(is_transaction_file)
    folders = restore_drops(lines, new_work_path(spark, "drops"))
    return read_drops(spark, folders).records(
        TRANSACTIONS.file_name, TRANSACTIONS.columns
    )


def drop_staging_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage all CSV drops and reconcile the load log against the stored row counts."""
    warehouse = Warehouse(spark, out_dir)
    with restored_archive(spark, data_dir) as folders:
        stage_drops(warehouse, read_drops(spark, folders))
    stored_counts = count_by_load(warehouse.read_staging(), "stored_rows")
    return (
        warehouse.table(LOAD_LOG)
        .read()
        .join(stored_counts, LOAD_KEYS, "left")
        .select(
            *LOAD_KEYS,
            "inserted_rows",
            zero_if_null("stored_rows").alias("stored_rows"),
        )
    )


def schema_drift_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union staged and newly delivered applications into one schema, allowing for schema drift."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.staging(APPLICATIONS)
    table.replace_dates(
        StagingTables(spark, data_dir, with_added_columns=True)[APPLICATIONS]
    )
    stage_feed(warehouse, read_archive(spark, data_dir), APPLICATIONS)
    df = table.read()
    optional_columns = [
        name if name in df.columns else F.lit(None).cast(TEXT).alias(name)
        for name in OPTIONAL_APPLICATION_COLUMNS
    ]
    return df.select(*APPLICATIONS.staging_schema.names, *optional_columns)
