"""Tests for reading CSV drops, restoring them from the line archive, and staging them."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from scoremill.operators.frames import create_local_df
from scoremill.schemas import ACCOUNTS, DROP_LINES, LINEAGE, LOAD_LOG, TRANSACTIONS
from scoremill.sources.archive import ArchivedDrops, list_sections, restore_drops
from scoremill.sources.drops import DropFolder, read_drops
from scoremill.sources.inputs import StagingTables, read_table
from scoremill.warehouse.staging import stage_drops, stage_feed, resolve_staging_columns
from tests.books import format_csv_line
from tests.building import DAY, DAY_AFTER, setting, write_drop
from tests.comparing import assert_rows_equal


def test_maps_columns_by_header_name_and_preserves_values(spark, tmp_path):
    # Synthetic files with a byte-order mark, quoting, CRLF line endings, and missing and extra fields.
    csv_text = '\ufeff"amount",payment_id\r\n" 1,5 ""x"" \\",007\r\n\r\n  \r\n"NA"\r\nna,P2,beyond\r\n'
    folders = [
        write_drop(tmp_path / "one", payments=csv_text),
        write_drop(
            tmp_path / "two%20 é", DAY_AFTER, payments="payment_id,Amount\nP3,9\n"
        ),
    ]
    drops = read_drops(spark, folders)

    lineage = [(f.run_date, "payments.csv", f.ingested_at, f.batch_id) for f in folders]
    assert drops.columns("payments.csv") == ["amount", "payment_id", "Amount"]
    assert_rows_equal(
        drops.records("payments.csv", ["payment_id", "amount"]),
        [
            ("007", ' 1,5 "x" \\', *lineage[0]),
            (None, None, *lineage[0]),
            ("P2", "na", *lineage[0]),
            ("P3", None, *lineage[1]),
        ],
    )


def test_multiline_option_preserves_newlines_in_quoted_fields(spark, tmp_path):
    folder = write_drop(tmp_path / "b", payments='payment_id,note\nP1,"two\nlines"\n')
    notes_df = read_drops(spark, [folder], multiline=True).records(
        "payments.csv", ["note"]
    )
    assert_rows_equal(notes_df.select("note"), [("two\nlines",)])


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_drops(spark, [DropFolder(str(tmp_path / "absent"), DAY, "b")])


def test_restored_multipart_file_matches_archive(spark, odd_book, tmp_path):
    lines_df = read_table(spark, odd_book, DROP_LINES).where(
        "file_name = 'transactions.csv'"
    )
    archived = ArchivedDrops(lines_df)
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "5"):
        restored = read_drops(
            spark, restore_drops(lines_df, str(tmp_path), lines_per_part=15)
        )

    column_aliases = {
        name: f"c{i}" for i, name in enumerate(archived.columns("transactions.csv"))
    }
    records_df = restored.records("transactions.csv", column_aliases)
    assert len(records_df.inputFiles()) >= 4 * len(archived.ids)
    assert_rows_equal(
        records_df, archived.records("transactions.csv", column_aliases).collect()
    )


@pytest.mark.parametrize("control", ["\x01", "\x00"], ids=ascii)
def test_well_formed_fields_round_trip_through_both_readers(spark, tmp_path, control):
    # Generate random fields from characters that CSV parsers tend to treat specially.
    rng = random.Random(9)
    header = ["_corrupt_record", "_metadata", 'x, "y"']
    alphabet = "a ,\"\\#'\t\ufeff\u2028\x85\U0001f600" + control
    fields = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4000)]
    records = [rng.choices(fields, k=rng.randint(1, 4)) for _ in range(4000)]
    csv_lines = [
        format_csv_line(record, quote_all=rng.random() < 0.3) for record in records
    ]
    file_metadata = (
        DAY,
        "b",
        "accounts.csv",
        datetime.now(UTC),
        format_csv_line(header, quote_all=False),
    )
    lines_df = create_local_df(
        spark,
        [(i, *file_metadata, line) for i, line in enumerate(csv_lines)],
        DROP_LINES.schema,
    )

    expected = [
        [field or None for field in [*record, "", ""][:3]]
        for record, line in zip(records, csv_lines)
        if line.strip(" ")
    ]
    for drops in (
        ArchivedDrops(lines_df),
        read_drops(spark, restore_drops(lines_df, str(tmp_path))),
    ):
        assert_rows_equal(
            drops.records("accounts.csv", header).drop(*LINEAGE), expected
        )


def test_preserves_per_line_timestamps_in_single_section_and_part(spark, tmp_path):
    timestamps = [
        datetime(2025, 1, 31, tzinfo=UTC) + timedelta(microseconds=n)
        for n in range(200)
    ]
    rows = [
        (n, DAY, "b", "accounts.csv", ts, "account_id", f"C{n}")
        for n, ts in enumerate(timestamps)
    ]
    lines_df = create_local_df(spark, rows, DROP_LINES.schema)
    drops = read_drops(spark, restore_drops(lines_df, str(tmp_path)))
    records_df = drops.records("accounts.csv", drops.columns("accounts.csv"))

    assert len(list_sections(lines_df)) == len(records_df.inputFiles()) == 1
    assert_rows_equal(
        records_df,
        [(f"C{n}", DAY, "accounts.csv", ts, "b") for n, ts in enumerate(timestamps)],
    )


def test_staging_logs_empty_files_skips_missing_files_and_appends_duplicates(
    spark, warehouse, tmp_path
):
    folder = write_drop(
        tmp_path / "b", accounts=["C1,A1,x"] * 2, payments=[], delinquency=""
    )
    drops = read_drops(spark, [folder])
    stage_drops(warehouse, drops)
    stage_drops(warehouse, drops)

    load_log_df = warehouse.table(LOAD_LOG).read().select("table_name", "inserted_rows")
    assert_rows_equal(
        load_log_df,
        [("stg_accounts", 2), ("stg_payments", 0), ("stg_delinquency", 0)] * 2,
    )
    assert warehouse.staging(ACCOUNTS).read().count() == 4
    assert StagingTables(spark, warehouse.root)[TRANSACTIONS].count() == 0


def test_lowercase_column_keeps_its_name_on_case_collision():
    column_mapping = resolve_staging_columns(["account_id"], ["Note", "note"])
    assert column_mapping["note"] == "note" and column_mapping["Note"].startswith(
        "Note_"
    )


def test_staging_schema_evolves_without_rewriting_files(spark, warehouse, tmp_path):
    csv_texts = [
        "account_id\nC1\n",
        "note,account_id,_batch_id\nn,C2,x\n",
        "NOTE,note\nN,m\n",
    ]
    written_files = []
    for i, csv_text in enumerate(csv_texts):
        drops = read_drops(spark, [write_drop(tmp_path / f"b{i}", accounts=csv_text)])
        written_files += stage_feed(warehouse, drops, ACCOUNTS).inputFiles()

    staged_df = StagingTables(spark, warehouse.root, with_added_columns=True)[ACCOUNTS]
    added_columns = staged_df.columns[len(ACCOUNTS.staging_schema) :]
    assert sorted(staged_df.inputFiles()) == sorted(written_files)
    assert re.fullmatch(
        "note _batch_id_[0-9a-f]{8} NOTE_[0-9a-f]{8}", " ".join(added_columns)
    )
    assert_rows_equal(
        staged_df.select("_batch_id", "account_id", *added_columns),
        [
            ("b0", "C1", None, None, None),
            ("b1", "C2", "n", "x", None),
            ("b2", None, "m", None, "N"),
        ],
    )
