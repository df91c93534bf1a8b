"""As-of joins and trailing sums, implemented with a union and a window instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.operators.frames import union_all
from scoremill.operators.skew import salt_join_inputs


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Unmatched events are dropped. ``states`` must have one row per key and time, and share no column
    name with ``events`` except ``key``. Hot keys are salted; see ``salt_join_inputs`` for ``gauge``.
    """
    state = F.struct(*[name for name in states.columns if name != key])
    salted_events, replicated_states = salt_join_inputs(events, states, key, gauge)
    timeline = union_all(
        [
            salted_events.withColumn("_time", F.col(event_time)),
            replicated_states.select(
                key, "_salt", F.col(state_time).alias("_time"), state.alias("_state")
            ),
        ]
    ).where(F.col("_time").isNotNull())
    is_event = F.col(event_time).isNotNull()
    running_window = (
        Window.partitionBy(key, "_salt")
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_state", F.last("_state", ignorenulls=True).over(running_window)
        )
        .where(is_event & F.col("_state").isNotNull())
        .select(*events.columns, "_state.*")
    )


def compute_trailing_totals(
    df: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    measures: Sequence[str],
    days_back: int | None,
) -> DataFrame:
    """Add per-key sums of event ``measures`` over each row's date and the prior ``days_back`` days.

    ``days_back=None`` makes the lookback unbounded, and a sum over no events is null. Events are
    pre-aggregated by key and date, so the window holds at most one event row per key and date.
    """
    daily_totals = (
        events.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(key, date_col)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    frame_start = Window.unboundedPreceding if days_back is None else -days_back
    window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(frame_start, Window.currentRow)
    )
    return (
        union_all([df.withColumn("_probe", F.lit(True)), daily_totals])
        .withColumns({name: F.sum(name).over(window) for name in measures})
        .where("_probe")
        .drop("_probe")
    )
