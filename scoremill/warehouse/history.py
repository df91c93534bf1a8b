"""Build a Type 2 slowly changing dimension (SCD) from arrears snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.schemas import DELINQUENCY, INTEGER, RUN_DATE, FeedTables
from scoremill.warehouse.clean import clean, read_source_tables
from scoremill.warehouse.current import drop_null_keys
from scoremill.warehouse.store import Warehouse


def get_account_snapshots(staged: FeedTables) -> DataFrame:
    """Return clean snapshots with a non-null account ID, at most one per account and run date."""
    return clean(drop_null_keys(staged[DELINQUENCY], DELINQUENCY), DELINQUENCY).drop(
        "_ingested_at"
    )


def build_arrears_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive identical snapshots into periods, each valid until the next begins."""
    account_window = Window.partitionBy("account_id").orderBy(RUN_DATE)
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*DELINQUENCY.attributes)
    period_starts = snapshots.withColumns(
        {
            "changed": ~state.eqNullSafe(F.lag(state).over(account_window)),
            "position": F.row_number().over(account_window),
            "end_position": F.count("*").over(unbounded_window) + 1,
        }
    ).where("changed")
    valid_to = F.lead(RUN_DATE).over(account_window)
    next_position = F.coalesce(F.lead("position").over(account_window), "end_position")
    return period_starts.select(
        "account_id",
        F.col(RUN_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
        *DELINQUENCY.attributes,
        (next_position - F.col("position")).cast(INTEGER).alias("snapshots"),
        valid_to.isNull().alias("is_current"),
    )


def delinquency_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each account's arrears as contiguous validity periods, marking the latest current."""
    periods = build_arrears_periods(
        get_account_snapshots(read_source_tables(spark, data_dir))
    )
    return Warehouse(spark, out_dir).save("delinquency_history", periods)
