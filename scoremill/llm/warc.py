"""Read and write WARC archives with one gzip member per record.

Executors open the files directly, so archives must be on a file system mounted on every executor
or in a store that Arrow supports (HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    resolve_local_path,
    text_bytes,
    slice_text_batches,
)
from scoremill.operators.frames import union_all
from scoremill.operators.skew import salted_join
from scoremill.session import materialize, get_shuffle_partitions
from scoremill.sources.files import FileStore

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, "
    "headers map<string,string>, http_head binary, payload binary"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
# Maximum size of a deflate stored block, the only block type that holds bytes verbatim.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**13
_BATCH_BYTES = 2**22
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits of it. Null HTML is treated as empty, a null URL
    becomes a URN, rows with a null id are dropped and duplicate rows are all written. Other columns
    are ignored. Files are written to a temporary path and renamed on completion, so a retried task
    overwrites its own output.
    """
    spark = pages.sparkSession
    files = FileStore(spark, folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    location = files.qualified(folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = (
            record
            for batch in slice_text_batches(batches)
            for record in batch.to_pylist()
        )
        if (first := next(records, None)) is None:
            return
        filesystem, path = _resolve_filesystem(location)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as out:
            for record in chain([first], records):
                out.write(
                    zlib.compress(_format_record(record, warc_date), wbits=_GZIP_WBITS)
                )
                record_count += 1
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield [[record_count]]

    counts = map_batches(
        _plan_records(pages, min_revisit_bytes), write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 2**23) -> DataFrame:
    """Read all records from a folder's ``*.warc.gz`` files, in splits of ``split_bytes``.

    Each split reads the records that start in it, continuing past its end to finish the last one.
    Header names are lowercased, and the HTTP head, if present, is separated from the payload.
    A folder without archives returns no rows. Corrupt data raises an error and is never skipped.
    """
    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        listing.where(F.col("length") > 0)
        .select("path", "length", F.explode(starts).alias("start"))
        .repartition(get_shuffle_partitions(spark), "path", "start")
    )

    def read_splits(batches: Batches) -> Iterator[Columns]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = _resolve_filesystem(split["path"])
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
                reader = _GzipMemberReader(file, split["length"], split["path"])
                yield from _batch_records(
                    reader.records(split["start"], split["start"] + split_bytes)
                )

    return map_batches(splits, read_splits, RECORD_SCHEMA)


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, as used in ``WARC-Payload-Digest``."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(
        F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response rows with payloads and revisit rows without, grouping only the digests."""
    page_id = F.col("page_id").cast("long")
    pages = pages.where(page_id.isNotNull()).select(
        page_id.alias("page_id"),
        F.coalesce("url", F.concat(F.lit("urn:page:"), page_id)).alias("url"),
        F.octet_length(text_bytes("html")).alias("size"),
        F.unhex(F.sha1(text_bytes("html"))).alias("sha1"),
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        F.unhex(F.sha2(text_bytes("html"), 256)).alias("sha256"),
        text_bytes("html"),
    )
    digests = materialize(pages.where(F.col("size") >= min_revisit_bytes).drop("text"))
    originals = (
        digests.groupBy("sha256")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    revisits = materialize(
        salted_join(digests, originals.drop("copies"), "sha256").where(
            F.col("page_id") != F.col("original.page_id")
        )
    )
    responses = pages.join(revisits, ["page_id", "sha256"], "anti")
    return union_all([responses, revisits.withColumn("text", F.lit(b""))]).drop(
        "sha256"
    )


def _format_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['sha1'].hex() + str(page_id)).urn}>"
        )

    def escape_uri(url: str) -> str:
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)

    original = page["original"]
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = f"{http_head}{page['size']}".encode() + _BLANK_LINE + page["text"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original["page_id"])
        headers["WARC-Refers-To-Target-URI"] = escape_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return head.encode() + _BLANK_LINE + block + _BLANK_LINE


class _GzipMemberReader:
    """Locates and decompresses the gzip members of an open file."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name

    def records(self, start: int, end: int) -> Iterator[tuple]:
        """Yield the records of all members that start in the byte range ``[start, end)``."""
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._magic(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := self._member(offset)):
            content, next_offset = member
            yield from (
                (self._name, offset, *record) for record in _parse_records(content)
            )
            offset = next_offset
        # The next split must recognise this offset as a boundary, or records would be skipped.
        if not self._is_boundary(offset):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for base in range(start, end, _READ_BYTES):
            self._file.seek(base)
            window = self._file.read(
                min(_READ_BYTES, end - base) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                base + match.start() for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Return whether ``offset`` starts a top-level record rather than one in a nested archive.

        A nested archive appears verbatim only in stored blocks, so a contiguous run of its members
        cannot exceed the stored block size or reach the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            if not (member := self._member(offset)):
                return False
            offset = member[1]
        return True

    def _member(self, offset: int) -> tuple[bytes, int] | None:
        """Return a member's content and end offset, or None without a WARC header and valid CRC."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not (compressed := self._file.read(_READ_BYTES)):
                return None
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not _VERSION_PATTERN.match(content):
                return None
        return bytes(content), self._file.tell() - len(decompressor.unused_data)


def _parse_records(content: bytes) -> Iterator[tuple]:
    start = 0
    while version_match := _VERSION_PATTERN.search(content, start):
        head_end = content.index(_BLANK_LINE, version_match.start())
        head = content[version_match.end() : head_end].decode(errors="replace")
        fields = (
            line.partition(":")
            for line in re.sub(r"\r\n[ \t]+", " ", head).split("\r\n")
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block_start = head_end + len(_BLANK_LINE)
        start = block_start + int(headers["content-length"])
        http_head = None
        payload = content[block_start:start]
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE)
        warc_fields = (
            headers.get(f"warc-{name}") for name in ("type", "record-id", "target-uri")
        )
        yield *warc_fields, headers, http_head, payload


def _batch_records(records: Iterator[tuple]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record[-1]) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if path := resolve_local_path(location):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )
