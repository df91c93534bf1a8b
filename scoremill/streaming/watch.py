"""Run streaming jobs on directories that continuously receive Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scoremill.quality.rules import load_rules
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DELINQUENCY,
    DROP_LINES,
    FEEDS,
    SCORECARD_LOOKUP,
    TRANSACTIONS,
    Feed,
)
from scoremill.streaming.activity import CleanFeed, WeeklySpend
from scoremill.streaming.alerts import DelinquencyAlerts
from scoremill.streaming.approvals import ActivationJoin, ApprovalKpis
from scoremill.streaming.jobs import StreamJob
from scoremill.streaming.scorecard import ScorecardRun
from scoremill.streaming.staging import DropStaging, QualityMonitor
from scoremill.warehouse.store import Warehouse


class StreamSpec(NamedTuple):
    """A job factory (``build``) and the schema of each of the job's input tables."""

    build: Callable[[Warehouse], StreamJob]
    inputs: dict[str, StructType]

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        every: str | None = None,
        batch_bytes: int = 2**33,
    ) -> StreamingQuery:
        """Process the new files in ``<inbox>/<table name>``, about ``batch_bytes`` per batch.

        If ``every`` is a trigger interval such as ``1 minute``, the job keeps running. Otherwise
        it stops after processing all available files.
        """
        reader = warehouse.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        streams = [
            reader.schema(s).parquet(f"{inbox}/{name}")
            for name, s in self.inputs.items()
        ]
        trigger = {"processingTime": every} if every else {}
        return self.build(warehouse).start(*streams, **trigger)


def _staged(*feeds: Feed) -> dict[str, StructType]:
    return {feed.staging_name: feed.staging_schema for feed in feeds}


def _build_clean_feed_spec(feed: Feed) -> StreamSpec:
    return StreamSpec(lambda warehouse: CleanFeed(warehouse, feed), _staged(feed))


STREAM_SPECS = {
    DropStaging.name: StreamSpec(DropStaging, {DROP_LINES.name: DROP_LINES.schema}),
    ScorecardRun.name: StreamSpec(ScorecardRun, {DROP_LINES.name: DROP_LINES.schema}),
    **{feed.clean_name: _build_clean_feed_spec(feed) for feed in FEEDS},
    QualityMonitor.name: StreamSpec(
        lambda warehouse: QualityMonitor(warehouse, load_rules()), _staged(TRANSACTIONS)
    ),
    WeeklySpend.name: StreamSpec(WeeklySpend, _staged(TRANSACTIONS)),
    DelinquencyAlerts.name: StreamSpec(DelinquencyAlerts, _staged(DELINQUENCY)),
    ActivationJoin.name: StreamSpec(ActivationJoin, _staged(APPLICATIONS, ACCOUNTS)),
    ApprovalKpis.name: StreamSpec(
        lambda warehouse: ApprovalKpis(
            warehouse, warehouse.table(SCORECARD_LOOKUP).read()
        ),
        _staged(APPLICATIONS),
    ),
}
