"""The line archive: a table of raw source files, with one row per line and its file's header.

Drops can be parsed directly from the archive or restored to dated folders for the daily job.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.operators.frames import join_null_safe, create_lookup_df, create_local_df
from scoremill.schemas import DROP_LINES, FEEDS, INTEGER, LINEAGE, build_schema
from scoremill.sources.drops import (
    CSV_DIALECT,
    DELIVERY_COLUMN,
    DropFolder,
    DropId,
    Drops,
    parse_header,
)
from scoremill.sources.files import FileStore, temporary_folder
from scoremill.sources.inputs import read_table

LINES_PER_PART = 1_000_000

_SECTION_KEYS = ["run_date", "batch_id", "file_name", "header_text"]
_EPOCH = datetime.fromtimestamp(0, UTC)


class Section(NamedTuple):
    """Metadata for the lines of a file that share a header, normally the whole file.

    ``delivered_at`` is the earliest delivery time of those lines.
    """

    drop: DropId
    file_name: str
    header_text: str | None
    delivered_at: datetime
    lines: int


def list_sections(lines: DataFrame) -> list[Section]:
    """List the archive's sections in delivery order. There is normally one per file."""
    section_stats = lines.groupBy(*_SECTION_KEYS).agg(
        F.min(F.unix_micros("delivered_at")), F.count("*")
    )
    sections = [
        Section(
            DropId(run_date, batch_id),
            file_name,
            header,
            _EPOCH + timedelta(microseconds=micros),
            line_count,
        )
        for run_date, batch_id, file_name, header, micros, line_count in section_stats.collect()
    ]
    return sorted(
        sections, key=lambda s: (s.delivered_at, s.drop.batch_id, s.drop.run_date)
    )


def parse_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse non-blank CSV lines, adding a ``fields`` array of the first ``num_fields`` values."""
    field_names = [f"_c{i}" for i in range(max(num_fields, 1))]
    schema = ", ".join(f"{name} string" for name in field_names)
    return (
        lines.where(F.trim("line_text") != "")
        .withColumn("fields", F.from_csv("line_text", schema, CSV_DIALECT))
        .withColumn("fields", F.array(*[f"fields.{name}" for name in field_names]))
    )


class ArchivedDrops(Drops):
    """Drops parsed from the line archive, using one scan per file name."""

    def __init__(self, lines: DataFrame, sections: list[Section] | None = None):
        self._lines = lines
        self._sections = list_sections(lines) if sections is None else sections
        super().__init__(
            lines.sparkSession,
            [section.drop for section in self._sections],
            [
                (s.drop, s.file_name, parse_header(s.header_text))
                for s in self._sections
            ],
        )

    def only(self, ids: Iterable[DropId]) -> ArchivedDrops:
        ids = set(ids)
        join_keys = list(DropId._fields)
        ids_df = create_lookup_df(
            self.spark, ids, self._lines.select(*join_keys).schema
        )
        sections = [section for section in self._sections if section.drop in ids]
        return ArchivedDrops(self._lines.join(ids_df, join_keys, "semi"), sections)

    def _fields(self, file_name: str, columns: list[str]) -> DataFrame:
        header_texts = sorted(
            {s.header_text or "" for s in self._sections if s.file_name == file_name}
        )
        headers = [parse_header(text) for text in header_texts]
        header_index = (
            F.array_position(F.lit(header_texts), F.col("header_text")).cast("int") - 1
        )
        records = parse_records(
            self._lines.where(F.col("file_name") == file_name), max(map(len, headers))
        ).withColumn("header_number", header_index)

        def get_field(name: str) -> Column:
            positions = [
                header.index(name) if name in header else -1 for header in headers
            ]
            return F.get("fields", F.get(F.lit(positions), "header_number"))

        lineage = zip(("run_date", "file_name", "delivered_at", "batch_id"), LINEAGE)
        return records.select(
            *[get_field(name).alias(f"_v{i}") for i, name in enumerate(columns)],
            *[F.col(source).alias(name) for source, name in lineage],
        )


def read_archive(spark: SparkSession, data_dir: str) -> ArchivedDrops:
    """Read all drops from the line archive in ``data_dir``."""
    return ArchivedDrops(read_table(spark, data_dir, DROP_LINES))


@contextmanager
def restored_archive(spark: SparkSession, data_dir: str) -> Iterator[list[DropFolder]]:
    """Restore the line archive in ``data_dir`` to temporary drop folders, deleted on exit."""
    with temporary_folder(spark, "drops") as root:
        yield restore_drops(read_table(spark, data_dir, DROP_LINES), root)


def restore_drops(
    lines: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> list[DropFolder]:
    """Restore the five feeds' archived lines to CSV and return the drop folders in delivery order.

    Each drop is written to ``<root>/<number>/<run date>``. Each file becomes a folder of part
    files, each with a header and about ``lines_per_part`` lines, so large files are written in
    parallel. Every record is prefixed with its delivery timestamp.
    """
    file_store = FileStore(lines.sparkSession, root)
    sections = list_sections(lines)
    folders: dict[DropId, DropFolder] = {}
    for section in sections:
        if section.drop not in folders:
            path = f"{root}/{len(folders):05d}/{section.drop.run_date}"
            folders[section.drop] = DropFolder(
                path, *section.drop, section.delivered_at
            )
            file_store.make_folder(path)

    feed_files = {feed.file_name for feed in FEEDS}
    sections = [section for section in sections if section.file_name in feed_files]
    targets = list(
        dict.fromkeys((section.drop, section.file_name) for section in sections)
    )
    with file_store.scratch(root) as temp_dir:
        part_lines = _build_part_file_lines(lines, sections, targets, lines_per_part)
        part_lines.write.option("maxRecordsPerFile", 0).partitionBy("target").text(
            f"{temp_dir}/files"
        )
        for target_id, (drop, file_name) in enumerate(targets):
            file_store.move(
                f"{temp_dir}/files/target={target_id}",
                f"{folders[drop].path}/{file_name}",
            )
    return list(folders.values())


def _build_part_file_lines(
    lines: DataFrame, sections: list[Section], targets: list[tuple], lines_per_part: int
) -> DataFrame:
    """Build each ``target`` file's ``text`` lines, one partition per part file, header first."""
    spark = lines.sparkSession
    target_ids = {target: i for i, target in enumerate(targets)}
    part_assignments, header_rows = [], []
    for drop, file_name, header_text, _, line_count in sections:
        target_id = target_ids[drop, file_name]
        num_parts = math.ceil(line_count / lines_per_part)
        part_assignments.append(
            (*drop, file_name, header_text, target_id, len(header_rows), num_parts)
        )
        clean_header = re.sub("[\r\n]", " ", (header_text or "").removeprefix("\ufeff"))
        for _ in range(num_parts):
            header_rows.append(
                (target_id, len(header_rows), True, f"{DELIVERY_COLUMN},{clean_header}")
            )

    key_types = {name: DROP_LINES.types[name] for name in _SECTION_KEYS}
    schema = build_schema(
        key_types | dict.fromkeys(["target", "first_part", "parts"], INTEGER)
    )
    # Replace embedded line breaks so that each archived line stays a single record.
    text = F.concat_ws(
        ",", F.unix_micros("delivered_at"), F.translate("line_text", "\r\n", "  ")
    )
    part_id = F.col("first_part") + F.pmod(F.xxhash64("line_id"), "parts")
    records = join_null_safe(
        lines.where(F.trim("line_text") != ""),
        create_lookup_df(spark, part_assignments, schema),
        _SECTION_KEYS,
        "inner",
    ).select(
        "target",
        part_id.alias("part"),
        F.lit(False).alias("is_header"),
        text.alias("text"),
    )
    return (
        create_local_df(spark, header_rows, records.schema.toNullable())
        .union(records)
        .repartitionById(max(len(header_rows), 1), F.col("part").cast("int"))
        .sortWithinPartitions("target", F.desc("is_header"))
        .select("target", "text")
    )
