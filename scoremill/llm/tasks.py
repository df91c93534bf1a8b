"""Helpers for running vectorized code on executors, slicing text batches to bound memory use."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.session import new_work_path
from scoremill.sources.files import FileStore

Batches = Iterable[pa.RecordBatch]
# Output columns in schema order, each an Arrow array, a NumPy array or a list.
Columns = Sequence

# Intermediate arrays use tens of bytes per byte of text and should roughly fit in the CPU cache.
SLICE_BYTES = 2**18
# Per-row memory overhead in Python, excluding the text.
ROW_BYTES = 300

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "scoremill-tasks.zip"
_SHIP_LIBRARY_LOCK = Lock()


def valid_utf8_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def text_bytes(column: str = "text") -> Column:
    """Return the text's raw bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` the documents need (at least 1)."""
    total_bytes = F.sum(F.octet_length(text_bytes()).cast("long") + ROW_BYTES)
    return math.ceil((docs.agg(total_bytes).first()[0] or 1) / partition_bytes)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, with output schema ``schema_ddl``."""
    schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema_ddl)
    return df.mapInArrow(
        lambda b: (_to_record_batch(c, arrow_schema) for c in func(b)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema_ddl)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF and return a struct column."""
    schema, arrow_schema = _prepare_arrow_task(spark, schema_ddl)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[start:end]) for start, end in _text_ranges(texts, slice_bytes)
        ]
        return pa.concat_arrays(
            [_to_record_batch(cols, arrow_schema).to_struct_array() for cols in results]
        )

    return F.arrow_udf(apply, schema)(text)


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _text_ranges(batch["text"], slice_bytes)
        )


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each under ``target_size`` excluding its last item."""
    range_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def resolve_local_path(location: str) -> str | None:
    """Return the local filesystem path for a location, or None if it is in remote storage."""
    path = re.sub(r"^file:(//)?", "", location)
    return None if re.match(r"[\w+.-]+:/", path) else path


def _text_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_arrow_task(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    return schema, to_arrow_schema(schema)


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, unless they already have its archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_work_path(spark, 'library')}/{_ARCHIVE_NAME}"
    FileStore(spark, path).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
