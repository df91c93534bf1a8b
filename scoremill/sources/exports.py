"""Export aggregated reports as single, named CSV and JSON files.

Each file is written by one task, so use these only for reports whose size does not grow with
the number of input records. Different files are written in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.operators.frames import create_local_df
from scoremill.sources.drops import CSV_DIALECT
from scoremill.sources.files import FileStore

# Spark's CSV writer trims whitespace by default, which would make 'gold' and 'gold ' identical.
LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    rows: DataFrame,
    folder: str,
    stem: Column,
    columns: Sequence[str],
    order: Sequence[str],
) -> list[str]:
    """Write ``columns`` to one ``<stem>.csv`` per value of ``stem`` and return the paths.

    Each file has a header and is sorted by ``order``, ascending with nulls first.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    sorted_df = (
        rows.withColumn("_stem", stem)
        .repartition(num_partitions, "_stem")
        .sortWithinPartitions("_stem", *order)
        .select("_stem", *columns)
    )
    return _write_files(sorted_df, folder, "csv", "csv", LOSSLESS_CSV_OPTIONS)


def export_json(
    rows: DataFrame,
    folder: str,
    stem: Column,
    columns: Sequence[str],
    order: Sequence[str],
) -> list[str]:
    """Like ``export_csv``, but write each ``<stem>.json`` as a single array of objects."""
    entry = F.struct(F.struct(*order).alias("order"), F.struct(*columns).alias("row"))
    json_array = F.to_json(
        F.sort_array(F.collect_list(entry))["row"], {"pretty": "true"}
    )
    documents_df = rows.groupBy(stem.alias("_stem")).agg(json_array.alias("document"))
    return _write_files(documents_df, folder, "json", "text", {})


def read_exported_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by ``export_csv`` into a single DataFrame."""
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.options(**LOSSLESS_CSV_OPTIONS).csv(
        list(paths), schema, multiLine=True
    )


def _write_files(
    rows: DataFrame,
    folder: str,
    extension: str,
    file_format: str,
    options: dict[str, str],
) -> list[str]:
    fs = FileStore(rows.sparkSession, folder)
    paths = []
    with fs.scratch(folder) as temp_dir:
        writer = rows.write.partitionBy("_stem").options(maxRecordsPerFile=0, **options)
        writer.save(f"{temp_dir}/files", file_format)
        for partition in fs.names(f"{temp_dir}/files"):
            partition_dir = f"{temp_dir}/files/{partition}"
            (part_file,) = fs.names(partition_dir)
            paths.append(
                f"{folder}/{unquote(partition.removeprefix('_stem='))}.{extension}"
            )
            fs.publish(f"{partition_dir}/{part_file}", paths[-1])
    return paths
