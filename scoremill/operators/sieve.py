"""Bloom filtering to prune rows at scan time that cannot match a key set of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, so that it can always be broadcast. The false positive rate
# is 1% at 5 million keys and 10% at 25 million.
_BLOOM_FILTER_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys``.

    Uses a broadcast blocked Bloom filter, so ``df`` is not shuffled. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = _bit_mask(F.shiftright(key_hash, 32)).bitwiseOR(
        _bit_mask(F.shiftright(key_hash, 40))
    )
    bloom_filter = (
        keys.to(df.select(*keys.columns).schema.toNullable())
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed_df.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into potential duplicates on ``keys`` and rows known to be unique.

    Only 8-byte hashes are shuffled, and a collision only marks a unique row as a potential
    duplicate. Each returned DataFrame rescans ``df``.
    """
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed_df.groupBy("_key_hash").count().where("count > 1").select("_key_hash")
    )
    return tuple(
        part.drop("_key_hash")
        for part in split_by_bloom_filter(hashed_df, duplicate_hashes)
    )


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
