"""Helpers for building small test inputs. All records here and in the tests are synthetic."""

from __future__ import annotations

import contextlib
import csv
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime
from itertools import takewhile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.operators.frames import create_local_df
from scoremill.schemas import FEEDS, LOAD_LOG, Feed, FeedTables
from scoremill.sources.drops import DropFolder
from scoremill.warehouse.store import Warehouse

DAY = date(2025, 1, 31)
DAY_BEFORE = date(2025, 1, 30)
DAY_AFTER = date(2025, 2, 1)

# Valid input for one day. T2 is older than 30 days, and T4 has no matching account.
VALID_DAY_FILES = {
    "applications": [
        "A1,existing,approved,700,standard,online,retail",
        "A2,existing,approved,650,standard,online,retail",
        "A3,existing,declined,400,standard,online,retail",
        "A4,pilot,approved,800,gold,branch,retail",
        "A5,pilot,approved,620,gold,branch,retail",
        "A6,pilot,declined,300,platinum,online,student",
    ],
    "accounts": ["C1,A1,2025-01-29", "C4,A4,2025-01-30", "C5,A5,2025-01-31"],
    "transactions": [
        "T1,C1,2025-01-10,100.00",
        "T2,C1,2024-11-01,50.00",
        "T3,C4,2025-01-20,200.00",
        "T4,C9,2025-01-20,999.00",
    ],
    "payments": ["P1,C1,2025-01-25,100.00", "P2,C5,2025-01-26,40.00"],
    "delinquency": ["C1,0,0", "C4,90,1"],
}
EXPECTED_REPORT = [
    (DAY, "existing", "standard", "online", "retail", 3, 66.67, 50, 583.3, 0, 150, 100),
    (DAY, "pilot", "gold", "branch", "retail", 2, 100, 100, 710, 50, 100, 20),
    (DAY, "pilot", "platinum", "online", "student", 1, 0, None, 300, 0, None, None),
]


def delivery(
    day: date = DAY, hour: int = 20, **lines: list[str]
) -> dict[Feed, list[tuple]]:
    """Build staging rows from CSV lines keyed by feed name. Empty fields become null."""
    loaded_at = datetime(day.year, day.month, day.day, hour, tzinfo=UTC)
    return {
        feed: [
            (
                *[field or None for field in fields],
                day,
                feed.file_name,
                loaded_at,
                f"{day}/{hour}",
            )
            for fields in csv.reader(lines.get(feed.name, []))
        ]
        for feed in FEEDS
    }


def staging(spark: SparkSession, *deliveries: dict[Feed, list[tuple]]) -> FeedTables:
    return {
        feed: create_local_df(
            spark, [row for d in deliveries for row in d[feed]], feed.staging_schema
        )
        for feed in FEEDS
    }


def stage_deliveries(warehouse: Warehouse, *deliveries: dict[Feed, list[tuple]]) -> str:
    """Append the deliveries to the staging tables and return the warehouse root path."""
    for feed, df in staging(warehouse.spark, *deliveries).items():
        warehouse.staging(feed).append(df.coalesce(1))
    Path(warehouse.path(LOAD_LOG.name)).mkdir(exist_ok=True)
    return warehouse.root


def write_drop(folder: Path, day: date = DAY, **files: list[str] | str) -> DropFolder:
    """Write CSV files to a drop folder, using the name of ``folder`` as the batch ID.

    Lists of lines are prefixed with the feed's header; strings are written verbatim.
    """
    day_dir = folder / str(day)
    day_dir.mkdir(parents=True)
    headers = {feed.name: ",".join(feed.columns) for feed in FEEDS}
    for name, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "\n".join([headers[name], *content, ""])
        )
        (day_dir / f"{name}.csv").write_bytes(text.encode())
    return DropFolder(str(day_dir), day, folder.name)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_shuffle_subplans(plan: str) -> Iterator[str]:
    """Yield the subplan below each shuffle exchange in a physical plan string."""
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for i, (depth, line) in enumerate(nodes):
        if line[depth:].startswith("Exchange"):
            yield "\n".join(
                text for _, text in takewhile(lambda n: n[0] > depth, nodes[i + 1 :])
            )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_records_written(node) -> int:
        children = node.children()
        total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
    return count_records_written(replanned_df._jdf.queryExecution().executedPlan())


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
