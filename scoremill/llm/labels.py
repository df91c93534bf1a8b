"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows of ``df``, one per id, with a boolean ``label``.

    Ids are sampled by hash, so the result does not depend on row order. Null labels and ids are
    dropped, and an id with conflicting labels is treated as positive.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        df.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(F.struct(*df.drop("doc_id").columns)).alias("row"))
        .select("doc_id", "label", "row.*")
    )
