"""Generate test datasets. All IDs and values, including malformed ones, are synthetic.

The edge-case dataset samples from small value pools to produce duplicate keys, tied deliveries,
shared or missing parent records, and skew: one account has about a third of the activity.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    CHANNEL_LOOKUP,
    COLLECTION_ENTRIES,
    DELINQUENCY,
    DROP_LINES,
    FEEDS,
    LINEAGE,
    LOOKUPS,
    PAYMENTS,
    PRODUCT_LOOKUP,
    RUN_DATE,
    RUN_EVENTS,
    SCORECARD_LOOKUP,
    SEGMENT_LOOKUP,
    TEXT,
    TRANSACTIONS,
    Feed,
    build_schema,
)

ADDED_COLUMNS = {APPLICATIONS: ["promo_code"], PAYMENTS: ["payment_status"]}
RUN_DATES = [
    date(2023, 11, 27) + timedelta(days)
    for days in (0, 1, 4, 5, 20, 30, 31, 35, 61, 95)
]

_INVALID_DATES = [
    "2024-1-5",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "2024-01-05\n",
]
_INVALID_DATES += [
    "2024-01-05 ",
    "05/01/2024",
    "2024-01-05T00:00:00",
    "2024-13-01",
    "2024",
]
_INVALID_AMOUNTS = [
    "12,50",
    ".505",
    "-.505",
    "void",
    "1e2",
    "1E-3",
    "5.",
    " 7.10 ",
    "+3",
    "1e",
    "-",
]
_INVALID_AMOUNTS += [
    "\t4.00",
    "0",
    "-0.00",
    "9999999999999999.99",
    "99999999999999999",
    "NaN",
    "12d",
]
_INVALID_INTEGERS = [
    "30.0",
    "90+",
    " 1",
    "-30",
    "1e0",
    "Y",
    "9223372036854775807",
    "9" * 20,
    "\uff11",
]


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all eleven input tables as Parquet; any missing from ``tables`` are written empty."""
    specs = (*LOOKUPS, DROP_LINES, RUN_EVENTS, COLLECTION_ENTRIES)
    schemas = {spec.name: spec.schema for spec in specs}
    for feed in FEEDS:
        added_fields = build_schema(dict.fromkeys(ADDED_COLUMNS.get(feed, []), TEXT))
        schemas[feed.staging_name] = StructType([*feed.staging_schema, *added_fields])
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    row_counts = {
        APPLICATIONS: 260,
        ACCOUNTS: 200,
        TRANSACTIONS: 400,
        PAYMENTS: 250,
        DELINQUENCY: 250,
    }
    staged = {
        feed: [_random_staged_row(rng, feed) for _ in range(n)]
        for feed, n in row_counts.items()
    }
    for feed in (TRANSACTIONS, PAYMENTS):
        staged[feed] += [
            row | {feed.key: f"again{i}"} for i, row in enumerate(staged[feed][:12])
        ]
    return {
        **{feed.staging_name: rows for feed, rows in staged.items()},
        DROP_LINES.name: [
            {"line_id": 7 * i - 99, **line} for i, line in enumerate(_lines(rng))
        ],
        RUN_EVENTS.name: [_random_run_event(rng, event_id) for event_id in range(40)],
        COLLECTION_ENTRIES.name: [
            _random_collection_entry(rng, entry_id) for entry_id in range(80)
        ],
        PRODUCT_LOOKUP.name: [
            {
                "product_code": "gold",
                "product_name": "G",
                "annual_fee": 9.5,
                "rewards_rate": 1.5,
            },
            {"product_code": "standard"},
        ],
        CHANNEL_LOOKUP.name: [{"channel_code": "online", "cost_per_acquisition": 40.0}],
        SEGMENT_LOOKUP.name: [{"segment_code": "retail", "target_approval_rate": 0.5}],
        SCORECARD_LOOKUP.name: [
            {"scorecard_version": "existing", "approval_threshold": 600},
            {
                "scorecard_version": "pilot",
                "approval_threshold": 700,
                "target_approval_rate": 0.5,
            },
            {"scorecard_version": "", "expected_default_rate": 0.25},
        ],
    }


def _random_value(rng: random.Random, column: str) -> str | None:
    def build_id_pools(prefix: str, count: int) -> tuple[list[str], list[str]]:
        # The last two values sort in opposite orders by code point and by UTF-16 code unit.
        edge_cases = [
            f"{prefix.upper()}1",
            f" {prefix}1 ",
            "007",
            "\uff5e",
            "\U0001f600",
        ]
        typical_values = [f"{prefix}{n}" for n in range(count)]
        return typical_values, [*edge_cases, rng.choice(typical_values).upper()]

    account_ids, edge_case_account_ids = build_id_pools("c", 70)
    dates = [str(RUN_DATES[0] + timedelta(days)) for days in range(-3, 100)]
    typical_values, edge_cases = {
        "application_id": build_id_pools("a", 90),
        "account_id": (account_ids + ["c1"] * 30, edge_case_account_ids),
        "transaction_id": build_id_pools("t", 250),
        "payment_id": build_id_pools("p", 150),
        "scorecard_version": (["existing", "pilot"], ["PILOT", "pilot "]),
        "decision": (
            ["approved", "approved", "declined"],
            ["Approved", "approved\xa0"],
        ),
        "bureau_score": (
            [str(s) for s in range(300, 851, 25)],
            ["299", "850.5", *_INVALID_INTEGERS],
        ),
        "product": (["gold", "standard"], ["Gold", 'a,"b"']),
        "channel": (["online", "branch"], ["online "]),
        "segment": (["retail", "student"], ["retail\xa0"]),
        "amount": (
            [f"{cents / 100:.2f}" for cents in range(-500, 9000, 125)],
            _INVALID_AMOUNTS,
        ),
        "days_past_due": (["0", "0", "30", "60", "90"], ["45", *_INVALID_INTEGERS]),
        "default_flag": (["0", "0", "1"], ["2", *_INVALID_INTEGERS]),
        "payment_status": (["on_time", "late"], ["ON_TIME"]),
    }.get(
        column,
        (
            (dates, _INVALID_DATES)
            if column.endswith("_date")
            else (["x\\", "#y"], ["n/a"])
        ),
    )
    return rng.choice(
        typical_values if rng.random() < 0.85 else [*edge_cases, None, None, "", "NA"]
    )


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 0, 5]), microseconds=rng.choice([-1, 0, 1_500_000])
    )
    return datetime(day.year, day.month, day.day, 20, tzinfo=UTC) + offset


def _random_staged_row(rng: random.Random, feed: Feed) -> dict:
    run_date = rng.choice(RUN_DATES + RUN_DATES[5:6] * 4)
    lineage = (
        run_date,
        feed.file_name,
        _random_timestamp(rng, run_date),
        rng.choice(["b1", "b2", "B2", "b3"]),
    )
    values = {
        name: _random_value(rng, name)
        for name in feed.columns + ADDED_COLUMNS.get(feed, [])
    }
    return values | dict(zip(LINEAGE, lineage))


def _random_run_event(rng: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "batch_id": rng.choice(["b1", "b2", *"uvwxyz"]),
        "event_type": rng.choice(["start", "end", "end", "START"]),
        "event_at": _random_timestamp(rng, RUN_DATES[0]),
        "run_date": rng.choice([None, *RUN_DATES]),
        "status": rng.choice(["success", "failed", None]),
        "message": rng.choice(["", "two\nlines", None]),
    }


def _random_collection_entry(rng: random.Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "account_id": _random_value(rng, "account_id"),
        "entry_type": rng.choice(
            ["recovery", "recovery", "write_off", "Recovery ", None]
        ),
        "amount_cents": rng.choice([1250, 99_999, -1250, 0, 2**63 - 1, None]),
    }


def format_csv_line(values: list[str | None], quote_all: bool) -> str:
    def format_field(text: str) -> str:
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field((value or "").replace("\n", "")) for value in values)


def _lines(rng: random.Random) -> Iterator[dict]:
    next_run_date = RUN_DATES[-1] + timedelta(1)
    drops = [(next_run_date, "b/../1"), (RUN_DATES[5], "b3"), (next_run_date, "b3")]
    for drop_index, (run_date, batch_id) in enumerate(drops):
        for feed in FEEDS:
            file_metadata = {
                "run_date": run_date,
                "batch_id": batch_id,
                "file_name": feed.file_name,
            }
            columns = [
                feed.columns,
                [
                    *reversed(feed.columns),
                    "review_note",
                    "a.b`c",
                    feed.key.upper(),
                    RUN_DATE,
                    "",
                ],
                feed.columns[:-1],
            ][drop_index]
            header = "\ufeff" * (drop_index > 0) + format_csv_line(
                columns, quote_all=drop_index == 1
            )
            records = [
                [_random_value(rng, name) for name in columns] for _ in range(40)
            ]
            lines = [format_csv_line(record, rng.random() < 0.2) for record in records]
            lines += [
                None,
                "",
                "  ",
                "\t",
                ",",
                lines[0],
                lines[1] + ",beyond",
                "x",
                header[1:],
            ]
            if (drop_index, feed) == (0, PAYMENTS):
                file_metadata["file_name"] = "Payments.csv"
            if (drop_index, feed) == (2, DELINQUENCY):
                header, lines = None, [None]
            if (drop_index, feed) == (2, PAYMENTS):
                lines = [None]
            timestamps = [
                _random_timestamp(rng, run_date),
                _random_timestamp(rng, run_date),
            ]
            for line_index, line in enumerate(lines):
                yield file_metadata | {
                    "delivered_at": timestamps[line_index == 5],
                    "header_text": None if line_index == 3 else header,
                    "line_text": line,
                }
