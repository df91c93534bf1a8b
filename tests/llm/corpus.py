"""Helpers for building small test corpora. All text here and in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table
from tests.comparing import assert_rows_equal

SYLLABLES = {
    "north": "sk ar tor vin ul fe rik ha dal ström".split(),
    "south": "la mi ño ca re bue so pe dí qui".split(),
    "east": "жи ва ко ст ра ни мо да ль пе".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor block branch bucket count details digest end first found host kept kind label
    line n n_words node path pattern pool route rule score size start verdict words""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_ddl``.

    Also adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    docs = table(
        spark, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}", rows
    )
    return add_conflicting_columns(docs).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def read_sample_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return (
        read_sample_table(data_dir, "documents").set_index("doc_id")["text"].to_dict()
    )


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(query)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows_equal(actual, result.fetchall())
