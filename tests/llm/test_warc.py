"""Round-trip tests for WARC archives, including splits whose boundaries fall inside records."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime

import pytest

from scoremill.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from scoremill.llm.warc import read_warc, write_warc
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_matches_sql, generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(target_uri: str, payload: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {target_uri}\r\n"
    record = (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )
    return gzip.compress(record, level)


def test_sample_pages_match_sql_definition(spark, sample_book):
    assert_matches_sql(
        archived_pages(spark, sample_book), ARCHIVED_PAGES_SQL, sample_book
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages. One has a body that looks like a record and a URL that looks like a header.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08\x00"
    long_text = generate_text(random.Random(9), 50_000, "east")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nWARC-Type: b", fake_record),
        (4, "é", long_text),
    ]
    rows += [
        (page_id, "http://example.org/", "<p>hot</p>")
        for page_id in [*range(10, 60), 10, 59]
    ]
    add_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    archive_dir = str(tmp_path / "my archives")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path), archive_dir), ARCHIVED_PAGES_SQL, tmp_path
    )

    responses_df = read_warc(spark, archive_dir, 1000).where("record_type = 'response'")
    payloads = ["", fake_record, long_text, "<p>hot</p>", "<p>hot</p>"]
    assert_rows_equal(
        responses_df.select("payload"), [(payload.encode(),) for payload in payloads]
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, rows), archive_dir)


def test_writes_standard_gzip_without_revisits_for_small_payloads(spark, tmp_path):
    rows = [
        (1, "u", "abc"),
        (2, "v", "abc"),
        (3, "w", "ab"),
        (4, "x", "ab"),
        (None, "y", "ab"),
    ]
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    assert (
        write_warc(table(spark, PAGES_SCHEMA, rows), str(tmp_path), 3, captured_at) == 4
    )
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    ).decode()
    assert text.count("WARC-Type: response\r\n") == 3
    assert text.count("WARC-Refers-To-Target-URI: v\r\n") == 1
    assert text.count("WARC-Date: 2025-01-02T00:00:00Z\r\n") == 4


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("split_bytes", [97, 5000, 2**23])
def test_reads_each_record_once_and_treats_nested_archives_as_payload(
    spark, tmp_path, split_bytes
):
    rng = random.Random(10)
    payloads = [
        rng.randbytes(rng.choice([0, 50, 3000])) + b"\x1f\x8b\x08" for _ in range(40)
    ]
    nested_archive = b"".join(
        make_gzip_member("inner", rng.randbytes(3000)) for _ in range(30)
    )
    payloads[7], payloads[-1] = nested_archive, nested_archive[:9000]
    content = b"".join(
        make_gzip_member(str(n), payload, level=0) for n, payload in enumerate(payloads)
    )
    (tmp_path / "a.warc.gz").write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), split_bytes).select("url", "payload")
    assert_rows_equal(
        records_df, [(str(n), payload) for n, payload in enumerate(payloads)]
    )


def test_corrupt_archive_raises_when_read_in_splits(spark, tmp_path):
    rng = random.Random(11)
    content = bytearray(
        b"".join(make_gzip_member(str(n), rng.randbytes(5000)) for n in range(40))
    )
    # Flip one bit to corrupt the archive.
    content[150_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path), 7000).collect()
