"""Data quality gate: stage valid drops and hold back the entire drop if any check fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import QUALITY_RULES, ConfigFile
from scoremill.functions.ratios import zero_if_null
from scoremill.operators.frames import union_all
from scoremill.quality.drop_report import check_drops, summarize_drop_results
from scoremill.quality.rules import Rules, load_rules
from scoremill.schemas import DATE, FEEDS, INTEGER, TEXT, Layout
from scoremill.session import materialize
from scoremill.sources.archive import read_archive
from scoremill.sources.drops import DropId, Drops
from scoremill.warehouse.staging import count_by_load, stage_drops
from scoremill.warehouse.store import Warehouse

HELD_DROPS = Layout(
    "held_drops",
    {
        "run_date": DATE,
        "batch_id": TEXT,
        "table_name": TEXT,
        "check_name": TEXT,
        "n_affected": INTEGER,
        "details": TEXT,
    },
)


def stage_valid_drops(warehouse: Warehouse, drops: Drops, rules: Rules) -> DataFrame:
    """Validate each drop, stage those that pass, and record the failed checks of the others.

    Returns one row per drop with its validation result and its staged and held row counts.
    """
    drop_keys = list(DropId._fields)
    report_df = materialize(check_drops(drops, rules))
    summary_df = summarize_drop_results(report_df)
    valid_ids = {
        DropId(*row) for row in summary_df.where("passed").select(*drop_keys).collect()
    }

    warehouse.table(HELD_DROPS).append(
        report_df.where(~F.col("passed")).select(*HELD_DROPS.columns)
    )
    stage_drops(warehouse, drops.only(valid_ids))

    held_drops = drops.only(set(drops.ids) - valid_ids)
    counts_df = union_all(
        [
            count_by_load(warehouse.read_staging(), "staged_rows"),
            count_by_load(
                {feed: held_drops.records(feed.file_name, []) for feed in FEEDS},
                "held_rows",
            ),
        ]
    )
    total_exprs = [
        zero_if_null(F.sum(name)).alias(name) for name in ("staged_rows", "held_rows")
    ]
    return (
        summary_df.join(counts_df, drop_keys, "left")
        .groupBy(*summary_df.columns)
        .agg(*total_exprs)
    )


def dq_verdict_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_file: ConfigFile = QUALITY_RULES,
) -> DataFrame:
    """Run the quality gate on the archived drops and return each drop's result and row counts."""
    rules = load_rules(rule_file)
    return stage_valid_drops(
        Warehouse(spark, out_dir), read_archive(spark, data_dir), rules
    )
