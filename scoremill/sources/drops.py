"""Read daily drops: folders of CSV files with headers, with all columns read as strings.

Upstream producers add, drop and reorder columns. Spark matches columns across CSV files by
position, so files are grouped by header, each group is read separately, and columns map by name.
"""

from __future__ import annotations

import csv
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.parsing import null_if_marker
from scoremill.operators.frames import create_lookup_df, create_local_df, union_all
from scoremill.schemas import FEEDS, INTEGER, LINEAGE, RUN_DATE, TEXT, build_schema
from scoremill.sources.files import FileStore

Header = tuple[str, ...]

# Quotes inside a quoted field are escaped by doubling, whereas Spark defaults to a backslash.
# Without the second option, the parser treats NUL as an escape character and drops it.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Optional first column that holds each record's delivery timestamp.
DELIVERY_COLUMN = "_delivered_at_micros"
_HEADER_READERS = 16


class DropId(NamedTuple):
    run_date: date
    batch_id: str


@dataclass(frozen=True)
class DropFolder:
    """A drop on disk. Each ``<table>.csv`` is a file or a folder of part files with headers.

    Records use ``ingested_at`` as their timestamp unless the first column is ``DELIVERY_COLUMN``.
    """

    path: str
    run_date: date
    batch_id: str
    ingested_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def id(self) -> DropId:
        return DropId(self.run_date, self.batch_id)


def parse_header(text: str | None) -> Header:
    """Parse a header line into ordered column names, stripping any leading byte-order mark."""
    line = re.sub("[\r\n]", " ", (text or "").removeprefix("\ufeff"))
    return tuple(next(csv.reader([line])))


class Drops(ABC):
    """Base class for accessing the files, columns and records in a collection of drops.

    Only the headers are held in driver memory, one per delivered file.
    """

    def __init__(
        self,
        spark: SparkSession,
        ids: Iterable[DropId],
        headers: Iterable[tuple[DropId, str, Header]],
    ):
        self.spark = spark
        self.ids = sorted(set(ids))
        self._names: dict[str, dict[DropId, dict[str, None]]] = defaultdict(dict)
        for drop, file_name, header in sorted(headers):
            self._names[file_name].setdefault(drop, {}).update(
                dict.fromkeys(filter(None, header))
            )

    @property
    def file_names(self) -> list[str]:
        return sorted(self._names)

    def columns_by_drop(self, file_name: str) -> dict[DropId, list[str]]:
        """Return the file's column names for each drop that contains it."""
        return {
            drop: list(names) for drop, names in self._names.get(file_name, {}).items()
        }

    def columns(self, file_name: str) -> list[str]:
        """Return the file's distinct column names across all drops, in first-seen order."""
        per_drop = self.columns_by_drop(file_name).values()
        return list(dict.fromkeys(name for names in per_drop for name in names))

    def records(
        self, file_name: str, columns: Sequence[str] | Mapping[str, str]
    ) -> DataFrame:
        """Read the file from all drops, returning ``columns`` as strings plus lineage columns.

        Pass a mapping to rename source columns. Missing fields and null markers become null,
        fields beyond the header are ignored, and blank lines are skipped.
        """
        output_cols = list(
            columns.values() if isinstance(columns, Mapping) else columns
        )
        if file_name not in self._names:
            schema = build_schema({**dict.fromkeys(output_cols, TEXT), **LINEAGE})
            return create_local_df(self.spark, [], schema)
        values = [
            null_if_marker(F.col(f"_v{i}")).alias(name)
            for i, name in enumerate(output_cols)
        ]
        return self._fields(file_name, list(columns)).select(*values, *LINEAGE)

    @abstractmethod
    def only(self, ids: Iterable[DropId]) -> Drops:
        """Return this source filtered to the given drop IDs."""

    @abstractmethod
    def _fields(self, file_name: str, columns: list[str]) -> DataFrame:
        """Return lineage columns and ``columns`` as raw strings named ``_v0``, ``_v1``, etc."""


class _PartFile(NamedTuple):
    drop: DropId
    file_name: str
    path: str
    uri: str
    ingested_at: datetime
    header: Header


class FolderDrops(Drops):
    """Drops backed by folders. Use ``read_drops`` to create an instance."""

    def __init__(
        self,
        spark: SparkSession,
        ids: Iterable[DropId],
        parts: list[_PartFile],
        multiline: bool,
    ):
        headers = [
            (p.drop, p.file_name, p.header[_has_delivery_timestamp(p.header) :])
            for p in parts
        ]
        super().__init__(spark, ids, headers)
        self._parts = parts
        self._multiline = multiline

    def only(self, ids: Iterable[DropId]) -> FolderDrops:
        ids = set(ids)
        parts = [part for part in self._parts if part.drop in ids]
        return FolderDrops(self.spark, ids, parts, self._multiline)

    def _fields(self, file_name: str, columns: list[str]) -> DataFrame:
        paths_by_header = defaultdict(set)
        lineage_rows = []
        for part in self._parts:
            if part.file_name == file_name:
                paths_by_header[part.header].add(part.path)
                run_date, batch_id = part.drop
                lineage_rows.append(
                    (part.uri, run_date, file_name, part.ingested_at, batch_id)
                )
        raw_df = union_all(
            self._scan(header, sorted(paths), columns)
            for header, paths in paths_by_header.items()
        )
        delivered_at = F.timestamp_micros(F.col("_micros").cast(INTEGER))
        df = self._stamped(raw_df, lineage_rows)
        return df.withColumn("_ingested_at", F.coalesce(delivered_at, "_ingested_at"))

    def _stamped(self, raw_df: DataFrame, lineage_rows: list[tuple]) -> DataFrame:
        if len({row[1:] for row in lineage_rows}) == 1:
            return raw_df.withColumns(
                dict(zip(LINEAGE, map(F.lit, lineage_rows[0][1:])))
            )

        lineage_df = create_lookup_df(
            self.spark, lineage_rows, build_schema({"_path": TEXT, **LINEAGE})
        )
        unlisted_error = F.raise_error(
            F.concat(F.lit("read a file that was not listed: "), "_path")
        )
        df = raw_df.join(lineage_df, "_path", "left")
        return df.withColumn(RUN_DATE, F.coalesce(RUN_DATE, unlisted_error))

    def _scan(self, header: Header, paths: list[str], columns: list[str]) -> DataFrame:
        positional_cols = [f"_c{i}" for i in range(max(len(header), 1))]
        # Spark logs a warning for every file whose header differs from the read schema.
        valid_names = {
            name.lower() for name in header if name and not name.startswith("_")
        }
        has_ts = _has_delivery_timestamp(header)
        names = (
            header
            if len(valid_names) + has_ts == len(positional_cols)
            else positional_cols
        )
        schema = build_schema(dict.fromkeys(names, TEXT))
        df = self.spark.read.csv(
            paths, schema, header=True, multiLine=self._multiline, **CSV_DIALECT
        )
        path = df.metadataColumn("_metadata")["file_path"].alias("_path")
        null_col = F.lit(None).cast(TEXT)
        micros = F.col(positional_cols[0]) if has_ts else null_col
        values = [
            (
                F.col(positional_cols[header.index(name, has_ts)])
                if name in header[has_ts:]
                else null_col
            )
            for name in columns
        ]
        aliased_cols = [value.alias(f"_v{i}") for i, value in enumerate(values)]
        return df.toDF(*positional_cols).select(
            path, micros.alias("_micros"), *aliased_cols
        )


def read_drops(
    spark: SparkSession, folders: Sequence[DropFolder], multiline: bool = False
) -> FolderDrops:
    """Open drop folders. A missing folder is an error; a missing file is treated as undelivered.

    ``multiline`` allows line breaks inside quoted fields, but prevents Spark from splitting
    a file across tasks.
    """
    entries = [
        (folder, *entry) for folder in folders for entry in _list_files(spark, folder)
    ]
    # Read headers in parallel: object store opens are slow and large drops have thousands of parts.
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        parts = list(
            pool.map(lambda entry: _read_part_metadata(spark, *entry), entries)
        )
    return FolderDrops(spark, [folder.id for folder in folders], parts, multiline)


def _list_files(spark: SparkSession, folder: DropFolder) -> Iterator[tuple[str, str]]:
    fs = FileStore(spark, folder.path)
    if not fs.is_folder(folder.path):
        raise FileNotFoundError(f"no drop folder at {folder.path}")
    for file_name in {feed.file_name for feed in FEEDS}.intersection(
        fs.names(folder.path)
    ):
        path = f"{folder.path}/{file_name}"
        if fs.is_folder(path):
            yield from ((file_name, f"{path}/{name}") for name in fs.names(path))
        else:
            yield file_name, path


def _read_part_metadata(
    spark: SparkSession, folder: DropFolder, file_name: str, path: str
) -> _PartFile:
    fs = FileStore(spark, path)
    header = parse_header(fs.first_line(path))
    return _PartFile(
        folder.id, file_name, path, fs.uri(path), folder.ingested_at, header
    )


def _has_delivery_timestamp(header: Header) -> bool:
    return header[:1] == (DELIVERY_COLUMN,)
