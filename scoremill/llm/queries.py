"""Ready-to-run jobs that apply each operator to a data directory with production parameters.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.llm.decontamination import flag_contaminated
from scoremill.llm.exact_duplicates import exact_duplicates
from scoremill.llm.language import identify_languages, train_language_model
from scoremill.llm.licenses import scan_licenses
from scoremill.llm.near_duplicates import jaccard_join
from scoremill.llm.packing import pack_documents
from scoremill.llm.quality import (
    score_quality,
    extract_text_signals,
    train_quality_model,
)
from scoremill.llm.repeated_spans import remove_repeated_spans
from scoremill.llm.toxicity import score_toxicity, train_toxicity_model
from scoremill.llm.warc import payload_digest, read_warc, write_warc
from scoremill.operators.skew import salted_join
from scoremill.session import materialize, new_work_path

# Equivalent DuckDB queries for the jobs that can be expressed in SQL.
EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer() -> str:
    """Return the URI of the byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    base_matches = F.filter("detections", lambda match: match["kind"] == "base")
    active = F.filter(
        "detections", lambda match: ~match.suppressed & (match["kind"] != "denial")
    )
    reported = F.concat(base_matches, active)

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(reported).alias("labels"),
        F.coalesce(F.array_max(reported["confidence"]), F.lit(0.0)).alias("score"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate classes and links at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and list the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return flag_contaminated(docs, benchmark).withColumn("item_ids", item_ids)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = _fold_id(3) == 1
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = _fold_id(3) == 1
    signals = extract_text_signals(docs, host=F.col("source"), path=F.col("lang"))
    scores = score_quality(
        signals, train_quality_model(signals, labels.where(~held_out))
    )
    keep = F.col("score") >= 0.5
    cols = ["text_score", "host_prior", "path_prior"]
    return scores.select(
        "doc_id", "score", keep.alias("keep"), *cols, held_out.alias("held_out")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    return identify_languages(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and its exact-duplicate group's highest ID and size."""
    groups = exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    warc_dir = out_dir or new_work_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    headers = F.col("headers")
    records = materialize(
        read_warc(spark, warc_dir).select(
            headers["warc-page-id"].cast("long").alias("page_id"),
            F.coalesce(headers["warc-refers-to"], "record_id").alias("response"),
            "record_type",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
        )
    )
    responses = (
        records.where(F.col("record_type") == "response")
        .drop("record_type")
        .withColumnRenamed("page_id", "response_id")
        .distinct()
    )
    pages = records.select("page_id", "response", "record_type")
    return salted_join(pages, responses, "response").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response_id")).alias(
            "refers_to"
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's placement."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_checksums(pack_documents(docs, default_tokenizer()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token IDs with their CRC32 checksum."""
    placement_cols = ["sequence_id", "offset", "context", "step_id", "device"]
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
