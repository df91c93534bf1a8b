"""Arrears episodes, from an account's first delinquent snapshot to the snapshot where it cures.

Roll rates only use month-end snapshots. Episodes capture every delinquency, its severity and
whether the account was delinquent before, which is the basis for cure and relapse rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.risk.arrears import STATES, arrears_state
from scoremill.schemas import DELINQUENCY, INTEGER, RUN_DATE
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import last_run_date
from scoremill.warehouse.history import get_account_snapshots
from scoremill.warehouse.outcomes import booked_accounts


def find_arrears_episodes(snapshots: DataFrame) -> DataFrame:
    """Group each account's consecutive delinquent snapshots into episodes, numbered from 1.

    ``cured_on`` is null for open episodes. The window is partitioned by account, so each partition
    holds at most one snapshot per run date.
    """
    account_window = Window.partitionBy("account_id").orderBy(RUN_DATE)
    severity = F.array_position(F.lit(STATES), arrears_state()).cast("int") - 1
    is_delinquent = F.col("severity") > 0
    return (
        snapshots.withColumn("severity", severity)
        .withColumn("was_behind", F.lag(is_delinquent, 1, False).over(account_window))
        .where(is_delinquent | F.col("was_behind"))
        .withColumn("episode", F.count_if(~F.col("was_behind")).over(account_window))
        .groupBy("account_id", "episode")
        .agg(
            F.min(RUN_DATE).alias("started_on"),
            F.max(F.when(~is_delinquent, F.col(RUN_DATE))).alias("cured_on"),
            F.get(F.lit(STATES), F.max("severity")).alias("worst_state"),
        )
    )


def arrears_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every arrears episode with its worst state, duration and cure date, if any.

    The scorecard version is null for accounts with no matching application.
    """
    source_tables = read_source_tables(spark, data_dir)
    end_date = F.coalesce("cured_on", last_run_date(source_tables[DELINQUENCY]))
    episodes = find_arrears_episodes(get_account_snapshots(source_tables)).withColumn(
        "days_in_arrears", F.datediff(end_date, "started_on").cast(INTEGER)
    )
    versions = booked_accounts(source_tables, ["scorecard_version"])
    return episodes.join(versions, "account_id", "left").select(
        "scorecard_version", *episodes.columns
    )
