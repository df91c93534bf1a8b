"""Track the state of each run from its start and end events.

Only the latest start and end event of each batch matter. Both are selected with a max, so updates
are idempotent and order-independent. An end event that arrives before its start event is retained
until the start arrives.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import create_local_df
from scoremill.schemas import RUN_EVENTS, TEXT, build_schema
from scoremill.session import run_concurrently
from scoremill.sources.drops import DropId
from scoremill.sources.inputs import read_table
from scoremill.sources.keyed import KeyedTable
from scoremill.warehouse.store import Warehouse

_EVENT_ORDER = ("event_at", "event_id")
_EVENT_FIELDS = {
    "start": (*_EVENT_ORDER, "run_date"),
    "end": (*_EVENT_ORDER, "status", "message"),
}
_KEY_TYPES = {"batch_id": TEXT}
_LATEST_EVENT_SCHEMAS = {
    event_type: build_schema({name: RUN_EVENTS.types[name] for name in fields})
    for event_type, fields in _EVENT_FIELDS.items()
}


def compute_run_states(events: DataFrame) -> DataFrame:
    """Return the state of each started batch. A restart supersedes any earlier end event."""
    return _derive_states(_get_latest_events(events))


class RunLedger(KeyedTable):
    """Warehouse table holding the latest start and end event of each batch."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        path = warehouse.path("run_ledger")
        super().__init__(
            warehouse.spark, path, _KEY_TYPES, _LATEST_EVENT_SCHEMAS, buckets=1
        )

    def combine(self, stored: Column, incoming: Column) -> Column:
        return F.struct(
            *[
                F.greatest(stored[event_type], incoming[event_type])
                for event_type in _EVENT_FIELDS
            ]
        )

    def apply(self, events: DataFrame) -> DataFrame:
        """Upsert events and return the changes reported by ``merge``."""
        return self.merge(_get_latest_events(events))

    def states(self) -> DataFrame:
        return _derive_states(self.read())

    @contextmanager
    def recording(self, runs: Sequence[DropId], success_message: str) -> Iterator[None]:
        """Record the runs as started, then as successful, or as failed if the block raises."""
        starts = _build_events("start", runs)
        self._log(starts)
        try:
            yield
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self._log(starts, _build_events("end", runs, "failed", message))
            raise
        self._log(starts, _build_events("end", runs, "success", success_message))

    def _log(self, starts: list[dict], ends: Sequence[dict] = ()) -> None:
        """Append the new events to the event log and upsert the run states.

        The job has the full state of its own runs, so it does not need to read the ledger first.
        """
        spark = self._warehouse.spark
        events = [
            [event[name] for name in RUN_EVENTS.columns] for event in ends or starts
        ]
        states = {
            start["batch_id"]: (start["batch_id"], start, end)
            for start, end in zip_longest(starts, ends)
        }
        events_df = create_local_df(spark, events, RUN_EVENTS.schema).coalesce(1)
        states_df = create_local_df(
            spark, states.values(), build_schema(_KEY_TYPES | _LATEST_EVENT_SCHEMAS)
        ).coalesce(1)
        event_log = self._warehouse.table(RUN_EVENTS)
        run_concurrently(
            spark, [lambda: event_log.append(events_df), lambda: self.put(states_df)]
        )


def _build_events(
    event_type: str,
    runs: Sequence[DropId],
    status: str | None = None,
    message: str | None = None,
) -> list[dict]:
    common_fields = dict(
        event_type=event_type,
        event_at=datetime.now(UTC),
        status=status,
        message=message,
    )
    return [
        {"event_id": event_id, **run._asdict(), **common_fields}
        for event_id, run in enumerate(runs, start=time.time_ns())
    ]


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest_event_aggs = [
        F.max(F.when(F.col("event_type") == event_type, F.struct(*fields))).alias(
            event_type
        )
        for event_type, fields in _EVENT_FIELDS.items()
    ]
    return events.groupBy("batch_id").agg(*latest_event_aggs)


def _derive_states(latest_events: DataFrame) -> DataFrame:
    start, end = (
        F.struct(*[f"{event_type}.{name}" for name in _EVENT_ORDER])
        for event_type in _EVENT_FIELDS
    )
    has_ended = F.col("end").isNotNull() & (end > start)
    return latest_events.where(F.col("start").isNotNull()).select(
        "batch_id",
        "start.run_date",
        F.col("start.event_at").alias("started_at"),
        F.when(has_ended, F.col("end.event_at")).alias("ended_at"),
        F.when(has_ended, F.col("end.status")).otherwise("started").alias("status"),
        F.when(has_ended, F.col("end.message")).alias("message"),
    )


def run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the start events, then the full event log, and return the state of every run."""
    events = read_table(spark, data_dir, RUN_EVENTS)
    ledger = RunLedger(Warehouse(spark, out_dir))
    ledger.apply(events.where(F.col("event_type") == "start"))
    ledger.apply(events)
    return ledger.states()
