"""Schemas for the five source feeds, the fact table, the lookup tables and the audit inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
# Source integers can span the full 64-bit range, so sums need a wider type to avoid overflow.
INTEGER_TOTAL = DecimalType(38, 0)

RUN_DATE = "_run_date"
LINEAGE = {
    RUN_DATE: DATE,
    "_source_file": TEXT,
    "_ingested_at": TIMESTAMP,
    "_batch_id": TEXT,
}

SCORECARDS = ("existing", "pilot")
CODES = ("product", "channel", "segment")
DIMENSIONS = ("scorecard_version", *CODES)


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True)
class Layout:
    """A table's name and column types. The key, if there is one, is the first column."""

    name: str
    types: Mapping[str, DataType] = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> StructType:
        return build_schema(self.types)


@dataclass(frozen=True)
class Feed(Layout):
    """A source file in the daily drop. ``types`` holds the column types of its clean table."""

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def staging_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def clean_name(self) -> str:
        return f"clean_{self.name}"

    @property
    def event_date(self) -> str:
        """The name of the feed's first date column, falling back to the run date column."""
        return next(
            (name for name, dtype in self.types.items() if dtype == DATE), RUN_DATE
        )

    @property
    def staging_schema(self) -> StructType:
        return build_schema({**dict.fromkeys(self.types, TEXT), **LINEAGE})

    @property
    def clean_schema(self) -> StructType:
        return build_schema({**self.types, RUN_DATE: DATE, "_ingested_at": TIMESTAMP})


FeedTables = Mapping[Feed, DataFrame]

APPLICATIONS = Feed(
    "applications",
    {
        "application_id": TEXT,
        "scorecard_version": TEXT,
        "decision": TEXT,
        "bureau_score": INTEGER,
        "product": TEXT,
        "channel": TEXT,
        "segment": TEXT,
    },
)
ACCOUNTS = Feed(
    "accounts", {"account_id": TEXT, "application_id": TEXT, "activation_date": DATE}
)
TRANSACTIONS = Feed(
    "transactions",
    {
        "transaction_id": TEXT,
        "account_id": TEXT,
        "transaction_date": DATE,
        "amount": MONEY,
    },
)
PAYMENTS = Feed(
    "payments",
    {"payment_id": TEXT, "account_id": TEXT, "payment_date": DATE, "amount": MONEY},
)
DELINQUENCY = Feed(
    "delinquency",
    {"account_id": TEXT, "days_past_due": INTEGER, "default_flag": INTEGER},
)
FEEDS = (APPLICATIONS, ACCOUNTS, TRANSACTIONS, PAYMENTS, DELINQUENCY)

FACT = Layout(
    "application_performance",
    {
        **APPLICATIONS.types,
        "account_id": TEXT,
        "activation_date": DATE,
        "activated_flag": INTEGER,
        "txn_count_30d": INTEGER,
        "txn_amount_30d": MONEY_TOTAL,
        "avg_txn_amount": DOUBLE,
        "pmt_count_30d": INTEGER,
        "pmt_amount_30d": MONEY_TOTAL,
        "avg_pmt_amount": DOUBLE,
        "days_past_due": INTEGER,
        "default_flag": INTEGER,
        "payment_ratio": DOUBLE,
        "activation_success": INTEGER,
        RUN_DATE: DATE,
    },
)

PRODUCT_LOOKUP = Layout(
    "ref_products",
    {
        "product_code": TEXT,
        "product_name": TEXT,
        "annual_fee": DOUBLE,
        "interest_rate": DOUBLE,
        "credit_limit_min": INTEGER,
        "credit_limit_max": INTEGER,
        "rewards_rate": DOUBLE,
        "foreign_transaction_fee": DOUBLE,
        "target_segment": TEXT,
        "launch_date": DATE,
    },
)
CHANNEL_LOOKUP = Layout(
    "ref_channels",
    {
        "channel_code": TEXT,
        "channel_name": TEXT,
        "cost_per_acquisition": DOUBLE,
        "conversion_rate": DOUBLE,
        "processing_time_days": INTEGER,
        "customer_service_rating": DOUBLE,
        "marketing_budget_pct": DOUBLE,
    },
)
SEGMENT_LOOKUP = Layout(
    "ref_segments",
    {
        "segment_code": TEXT,
        "segment_name": TEXT,
        "income_min": INTEGER,
        "income_max": INTEGER,
        "age_min": INTEGER,
        "age_max": INTEGER,
        "risk_profile": TEXT,
        "marketing_budget_pct": DOUBLE,
        "target_approval_rate": DOUBLE,
    },
)
SCORECARD_LOOKUP = Layout(
    "ref_scorecards",
    {
        "scorecard_version": TEXT,
        "scorecard_name": TEXT,
        "model_type": TEXT,
        "approval_threshold": INTEGER,
        "launch_date": DATE,
        "target_approval_rate": DOUBLE,
        "expected_default_rate": DOUBLE,
        "model_features": TEXT,
    },
)
LOOKUPS = (PRODUCT_LOOKUP, CHANNEL_LOOKUP, SEGMENT_LOOKUP, SCORECARD_LOOKUP)

DROP_LINES = Layout(
    "drop_lines",
    {
        "line_id": INTEGER,
        "run_date": DATE,
        "batch_id": TEXT,
        "file_name": TEXT,
        "delivered_at": TIMESTAMP,
        "header_text": TEXT,
        "line_text": TEXT,
    },
)
RUN_EVENTS = Layout(
    "run_events",
    {
        "event_id": INTEGER,
        "batch_id": TEXT,
        "event_type": TEXT,
        "event_at": TIMESTAMP,
        "run_date": DATE,
        "status": TEXT,
        "message": TEXT,
    },
)
COLLECTION_ENTRIES = Layout(
    "collection_entries",
    {
        "entry_id": INTEGER,
        "account_id": TEXT,
        "entry_date": DATE,
        "entry_type": TEXT,
        "amount_cents": INTEGER,
    },
)
LOAD_LOG = Layout(
    "load_log",
    {
        "run_date": DATE,
        "batch_id": TEXT,
        "table_name": TEXT,
        "inserted_rows": INTEGER,
        "logged_at": TIMESTAMP,
    },
)
