"""Load, refresh and join the product, channel, segment and scorecard lookup tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.config import LOOKUP_VALUES, ConfigFile, read_config
from scoremill.operators.frames import (
    prepend_literal_columns,
    create_local_df,
    union_all,
)
from scoremill.schemas import INTEGER, LOOKUPS, Layout
from scoremill.session import run_concurrently
from scoremill.sources.inputs import read_lookup_sources
from scoremill.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class LookupKeyError(ValueError):
    """A lookup source has a null or duplicate key, which would drop or duplicate fact rows."""


def load_lookups(
    spark: SparkSession, path: ConfigFile = LOOKUP_VALUES
) -> dict[Layout, DataFrame]:
    """Load lookup tables from a YAML file. Columns omitted from a row default to null."""
    specs = {spec.name: spec for spec in LOOKUPS}
    tables = {}
    for name, rows in yaml.safe_load(read_config(path)).items():
        if (spec := specs.get(name)) is None:
            raise ValueError(f"there is no lookup table {name}")
        if unknown := sorted(
            {column for row in rows for column in row} - set(spec.columns)
        ):
            raise ValueError(f"{name} has no columns {unknown}")
        values = [[row.get(column) for column in spec.columns] for row in rows]
        tables[spec] = create_local_df(spark, values, spec.schema).coalesce(1)
    return tables


def seed_lookups(warehouse: Warehouse) -> None:
    """Seed lookup tables that have never been loaded with the bundled example values."""
    if missing := [spec for spec in LOOKUPS if not warehouse.table(spec).versions()]:
        names = ", ".join(spec.name for spec in missing)
        log.warning(
            "%s: never loaded, so filled with the library's example values", names
        )
        defaults = load_lookups(warehouse.spark)
        refresh_lookups(warehouse, {spec: defaults[spec] for spec in missing})


def refresh_lookups(warehouse: Warehouse, sources: Mapping[Layout, DataFrame]) -> None:
    """Overwrite the lookup tables with ``sources``, cast to their declared types.

    All keys are validated before writing, so one invalid source leaves every table unchanged.
    """
    typed_sources = {
        spec: df.select(
            *[F.col(name).cast(data_type) for name, data_type in spec.types.items()]
        )
        for spec, df in sources.items()
    }
    keys_df = union_all(
        prepend_literal_columns(
            df.select(F.col(spec.key).alias("code")), table_name=spec.name
        )
        for spec, df in typed_sources.items()
    )
    violations = (
        keys_df.groupBy("table_name", "code").count().where("code is null or count > 1")
    )
    if violation := violations.first():
        reason = (
            "a null key"
            if violation.code is None
            else f"the key {violation.code!r} repeated"
        )
        raise LookupKeyError(f"{violation.table_name} has {reason}")
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table(spec).replace, df)
            for spec, df in typed_sources.items()
        ],
    )


def join_lookup(
    df: DataFrame, join_key: str, lookup: DataFrame, *attributes: str, **aliases: str
) -> DataFrame:
    """Left join lookup attributes on ``join_key``; unmatched rows get nulls.

    Keyword arguments select and rename attributes, as ``alias="source_column"``.
    """
    attributes_df = lookup.select(
        F.col(lookup.columns[0]).alias("_code"),
        *attributes,
        *[F.col(source).alias(name) for name, source in aliases.items()],
    )
    return df.join(attributes_df, F.col(join_key) == F.col("_code"), "left").drop(
        "_code"
    )


def dimension_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and reload the four lookups, then list each row with its non-null attribute count."""
    warehouse = Warehouse(spark, out_dir)
    sources = read_lookup_sources(spark, data_dir)
    refresh_lookups(warehouse, sources)
    refresh_lookups(warehouse, sources)

    def summarize_lookup(spec: Layout) -> DataFrame:
        non_null_count = sum(
            F.col(name).isNotNull().cast(INTEGER) for name in spec.attributes
        )
        df = warehouse.table(spec).read().select(*spec.columns[:2], non_null_count)
        return prepend_literal_columns(
            df.toDF("code", "label", "filled_attributes"), table_name=spec.name
        )

    return union_all(map(summarize_lookup, LOOKUPS))
