"""Streaming jobs that compute daily approval KPIs and join approvals to opened accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.ratios import rounded_ratio
from scoremill.operators.frames import (
    join_null_safe,
    prepend_literal_columns,
    union_all,
)
from scoremill.operators.skew import salted_join
from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    DATE,
    INTEGER,
    INTEGER_TOTAL,
    RUN_DATE,
    SCORECARD_LOOKUP,
    TEXT,
    build_schema,
)
from scoremill.sources.inputs import StagingTables, read_lookup
from scoremill.sources.keyed import TotalsTable
from scoremill.sources.tables import StoredTable
from scoremill.streaming.jobs import StreamJob
from scoremill.warehouse.current import LatestRecordTable, drop_null_keys
from scoremill.warehouse.fact import is_approved
from scoremill.warehouse.lookups import join_lookup
from scoremill.warehouse.store import Warehouse


class ApprovalKpis(StreamJob):
    """Tracks approval rate, target rate and mean score per run date and scorecard version."""

    name = "approval_kpis"

    def __init__(self, warehouse: Warehouse, scorecards: DataFrame):
        super().__init__(warehouse)
        self._scorecards = scorecards
        self._applications = LatestRecordTable(
            self.spark,
            self.path("applications"),
            APPLICATIONS,
            [APPLICATIONS.key, RUN_DATE],
        )
        count_types = dict.fromkeys(["applications", "approved", "scored"], INTEGER)
        self._totals = TotalsTable(
            self.spark,
            self.path("totals"),
            {RUN_DATE: DATE, "scorecard_version": TEXT},
            {**count_types, "score_sum": INTEGER_TOTAL},
            buckets=1,
        )
        self._kpis = StoredTable(
            self.spark, self.path("kpis"), self._current_kpis().schema
        )

    def prepare(self, applications: DataFrame) -> DataFrame:
        return applications.drop("_source_file")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = {
            "applications": F.lit(1),
            "approved": is_approved().cast(INTEGER),
            "scored": F.col("bureau_score").isNotNull().cast(INTEGER),
            "score_sum": F.col("bureau_score"),
        }
        self._totals.add(
            self._applications.absorb(batch_df, batch_id).withColumns(measures),
            batch_id,
        )
        # One row per run date and version, so the table is small enough to overwrite in full.
        self._kpis.replace(self._current_kpis())

    def result(self) -> DataFrame:
        return self._kpis.read()

    def _current_kpis(self) -> DataFrame:
        approval_rate = rounded_ratio(100 * F.col("approved"), F.col("applications"), 2)
        kpis = self._totals.read().select(
            *self._totals.keys,
            "applications",
            approval_rate.alias("approval_rate_pct"),
            rounded_ratio(F.col("score_sum"), F.col("scored"), 1).alias(
                "avg_credit_score"
            ),
        )
        return join_lookup(
            kpis, "scorecard_version", self._scorecards, "target_approval_rate"
        )


class ActivationJoin(StreamJob):
    """Joins a stream of approvals with a stream of accounts opened up to ``within_days`` later.

    Either side may arrive first. Each batch joins new approvals to all account openings so far,
    and new openings to earlier approvals, so every match is written exactly once.
    """

    name = "activation_match"

    _APPROVAL = ["application_id", "approval_date"]
    _OPENING = ["application_id", "account_id", "account_date"]
    _LAYOUT = build_schema(
        {
            "application_id": TEXT,
            "approval_date": DATE,
            "account_id": TEXT,
            "account_date": DATE,
        }
    )

    def __init__(self, warehouse: Warehouse, within_days: int = 30):
        super().__init__(warehouse)
        self._within_days = within_days
        self._sightings = StoredTable(self.spark, self.path("sightings"), self._LAYOUT)
        self._matches = StoredTable(self.spark, self.path("matches"), self._LAYOUT)

    def prepare(self, applications: DataFrame, accounts: DataFrame) -> DataFrame:
        approvals = drop_null_keys(applications, APPLICATIONS).where(is_approved())
        return union_all(
            [
                approvals.select("application_id", RUN_DATE).toDF(*self._APPROVAL),
                accounts.select("application_id", "account_id", RUN_DATE).toDF(
                    *self._OPENING
                ),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        (min_date,) = batch_df.agg(
            F.min(F.coalesce("approval_date", "account_date"))
        ).first()
        cutoff = F.date_sub(F.lit(min_date), self._within_days)
        in_lookback = (F.col("approval_date") >= cutoff) | (
            F.col("account_date") >= cutoff
        )
        stored_events = self._sightings.read().where(in_lookback)
        unseen_events = join_null_safe(
            batch_df.distinct(), stored_events, batch_df.columns, "anti"
        )
        new_events = self._sightings.append(unseen_events, batch_id)

        state_df = self._sightings.read().where(in_lookback)
        prior_approvals = self._approvals(state_df).join(
            self._approvals(new_events), self._APPROVAL, "anti"
        )
        candidates = union_all(
            salted_join(
                self._openings(events), approvals, "application_id", gauge=state_df
            )
            for approvals, events in (
                (self._approvals(new_events), state_df),
                (prior_approvals, new_events),
            )
        )
        in_join_window = self._age(F.col("account_date")).between(0, self._within_days)
        self._matches.append(candidates.where(in_join_window), batch_id)

    def result(self) -> DataFrame:
        """Return all matches, plus unmatched approvals marked ``waiting`` or ``expired``."""
        state_df = self._sightings.read()
        matches = self._matches.read()
        max_account_date = state_df.agg(F.max("account_date")).scalar()
        status = F.when(self._age(max_account_date) > self._within_days, "expired")
        unmatched = (
            self._approvals(state_df)
            .join(matches.select(*self._APPROVAL).distinct(), self._APPROVAL, "anti")
            .withColumn("status", status.otherwise("waiting"))
        )
        result_df = union_all(
            [prepend_literal_columns(matches, status="activated"), unmatched]
        )
        return result_df.select(*self._LAYOUT.names, "status")

    def _approvals(self, events: DataFrame) -> DataFrame:
        return events.where(F.col("approval_date").isNotNull()).select(*self._APPROVAL)

    def _openings(self, events: DataFrame) -> DataFrame:
        return events.where(F.col("account_id").isNotNull()).select(*self._OPENING)

    @staticmethod
    def _age(as_of_date: Column) -> Column:
        return F.datediff(as_of_date, "approval_date")


def stream_approval_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily approval rate and mean score per scorecard, applying streamed corrections."""
    job = ApprovalKpis(
        Warehouse(spark, out_dir), read_lookup(spark, data_dir, SCORECARD_LOOKUP)
    )
    return job.replay(StagingTables(spark, data_dir)[APPLICATIONS])


def stream_activation_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the approval and account streams, flagging approvals not activated within 30 days."""
    staged = StagingTables(spark, data_dir)
    return ActivationJoin(Warehouse(spark, out_dir)).replay(
        staged[APPLICATIONS], staged[ACCOUNTS]
    )
