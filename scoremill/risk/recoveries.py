"""Recoveries and write-offs on defaulted balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import fraction, money_total
from scoremill.schemas import COLLECTION_ENTRIES, INTEGER_TOTAL
from scoremill.sources.inputs import read_table
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import booked_accounts

_GROUP_KEYS = ["scorecard_version", "product"]


def aggregate_losses(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum collection entries by the scorecard version and product of their account.

    No entries are dropped: those with no match in ``accounts`` get a null scorecard and product,
    and unknown types are summed as ``unclassified``. A negative recovery reverses a bounced one.
    """
    entry_type = F.col("entry_type")
    type_conditions = {
        "recovered": entry_type == "recovery",
        "written_off": entry_type == "write_off",
        "unclassified": ~entry_type.isin("recovery", "write_off").eqNullSafe(True),
    }
    cents = F.col("amount_cents").cast(INTEGER_TOTAL)
    written_off = F.col("written_off")
    return (
        entries.groupBy("account_id")
        .agg(
            *[
                F.sum(F.when(condition, cents)).alias(name)
                for name, condition in type_conditions.items()
            ]
        )
        .join(accounts, "account_id", "left")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("account_id").alias("accounts"),
            *[money_total(F.sum(name) / 100).alias(name) for name in type_conditions],
        )
        .withColumn(
            "loss_given_default",
            fraction(written_off, written_off + F.col("recovered")),
        )
    )


def realised_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recoveries, write-offs and loss given default per scorecard version and product."""
    accounts = booked_accounts(read_source_tables(spark, data_dir), _GROUP_KEYS)
    return aggregate_losses(read_table(spark, data_dir, COLLECTION_ENTRIES), accounts)
