"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last filter rows and preserve the input schema. Null text is treated as empty, empty
input produces empty output, and text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoremill.llm.decontamination import drop_contaminated
from scoremill.llm.exact_duplicates import drop_exact_duplicates
from scoremill.llm.language import keep_identified, train_language_model
from scoremill.llm.near_duplicates import drop_near_duplicates
from scoremill.llm.packing import pack_documents
from scoremill.llm.queries import default_tokenizer, read_corpus_table
from scoremill.session import materialize, new_work_path
from scoremill.sources.files import temporary_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents that clearly match no language.

    Text that is null, empty or has no letters is also dropped. A null ``lang`` alone does not
    cause a row to be dropped.
    """
    return keep_identified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping all rows with the highest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster and drop rows with a null ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark table, including all rows with their IDs."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and return each chunk's token IDs and position in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet.

    A stage's temporary tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = materialize(stage(spark, docs, sf_dir), new_work_path(spark, name))
    return docs
