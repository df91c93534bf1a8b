"""Language identification using prediction by partial matching (PPM, method C, with exclusion).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose static tree would compress it into the fewest bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.llm.arrays import (
    find_sorted_indices,
    flatten_to_bytes,
    sizes_to_offsets,
    run_start_mask,
    sum_lists,
)
from scoremill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    text_bytes,
    apply_text_udf,
    slice_text_batches,
)
from scoremill.operators.frames import union_all
from scoremill.session import materialize

UNDETERMINED = "und"

# Sentinel that pads the context before a text's first byte. It never occurs in UTF-8.
_START_BYTE = 0xFF
# Each distinct context is looked up once per slice, so larger slices amortize the lookups.
_SLICE_BYTES = 2**22
# Pruning groups counts into log-scale bins about 4% wide, giving at most 1,009 bins per language.
_STEPS_PER_DOUBLING = 16
# A branch holds all contexts ending in the same byte. Encoding a byte uses one branch and the root.
_ALL_BRANCHES = range(256)
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """PPM counts for one language. A node packs a context and next byte after a leading 1 bit.

    ``table`` has columns ``node``, ``n`` and ``depth`` for the root and the given ``branches``.
    A pruned table also has each context's ``total`` count and number of distinct next bytes
    (``kinds``) from before pruning.
    """

    def __init__(self, table: pa.Table, branches: range = _ALL_BRANCHES):
        table = table.sort_by("node")
        self._branches = branches
        self._nodes = table["node"].to_numpy()
        counts = table["n"].to_numpy()
        depths = table["depth"].to_numpy().astype(int)
        context_starts = np.flatnonzero(run_start_mask(self._nodes >> 8))
        self._contexts = self._nodes[context_starts] >> 8
        # Each count array ends in a sentinel 0, so a failed lookup (index -1) reads as zero.
        self._counts = np.append(counts, 0)
        parent_counts = self._counts[
            find_sorted_indices(self._nodes, _encode_nodes(self._nodes, depths - 1))
        ]
        self._kept_totals, self._kept_kinds, self._excluded = (
            np.append(np.add.reduceat(values, context_starts), 0)
            for values in (counts, np.ones_like(counts), parent_counts)
        )
        self._totals, self._kinds = self._kept_totals, self._kept_kinds
        if "total" in table.column_names:
            self._totals, self._kinds = (
                np.append(table[name].to_numpy()[context_starts], 0)
                for name in ("total", "kinds")
            )

    def __len__(self) -> int:
        return len(self._nodes)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte given the preceding ``order`` bytes.

        A byte unseen in a context costs an escape to the next shorter context, which excludes the
        bytes already ruled out. Escaping the empty context falls back to a uniform distribution.
        Pruned nodes' counts are added to the escape count. N-grams outside this tree's branches
        get a code length of 0.
        """
        bits = np.zeros(len(ngrams))
        branch = (ngrams >> 8) & 0xFF
        pending = np.flatnonzero(
            (branch >= self._branches.start) & (branch < self._branches.stop)
        )
        excluded = excluded_symbols = np.zeros(len(pending), np.int64)
        for depth in range(order, -1, -1):
            nodes = _encode_nodes(ngrams[pending], depth)
            context_idx = find_sorted_indices(self._contexts, nodes >> 8)
            count = self._counts[find_sorted_indices(self._nodes, nodes)]
            escapes = self._kinds[context_idx] - excluded_symbols
            denominator = self._totals[context_idx] - excluded + escapes
            escapes += self._totals[context_idx] - self._kept_totals[context_idx]
            unseen = count == 0
            bits[pending] += np.log2(
                denominator.clip(1) / np.where(unseen, escapes.clip(1), count)
            )
            pending = pending[unseen]
            context_idx = context_idx[unseen]
            excluded = self._excluded[context_idx]
            excluded_symbols = self._kept_kinds[context_idx]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per trained language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _grams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy().astype(np.int64)
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        sort_indices = np.argsort(distinct_ngrams)
        bits = np.empty((len(texts), len(self.trees)))
        ngram_bits = np.empty(len(distinct_ngrams))
        for lang_idx, tree in enumerate(self.trees.values()):
            ngram_bits[sort_indices] = tree.code_lengths(
                distinct_ngrams[sort_indices], self.order
            )
            bits[:, lang_idx] = sum_lists(ngram_bits.take(ngram_indices), offsets)
        return bits


@dataclass(frozen=True)
class ShardedLanguageModel:
    """A model too large for a single broadcast, sharded by language and branch across passes."""

    order: int
    nodes: DataFrame
    passes: list[dict[str, range]]

    def parts(self) -> Iterator[LanguageModel]:
        """Yield one shard per pass. The shards' code lengths sum to those of the full model."""
        for branches in self.passes:
            rows = [
                {"lang": lang, "low": r[0], "high": r[-1]}
                for lang, r in branches.items()
            ]
            bounds = self.nodes.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
            in_shard = (F.col("depth") == 0) | _branch_key().between(
                F.col("low"), F.col("high")
            )
            nodes = (
                self.nodes.join(F.broadcast(bounds), "lang")
                .where(in_shard)
                .drop("low", "high")
            )
            yield LanguageModel(self.order, _build_context_trees(nodes, branches))


Model = LanguageModel | ShardedLanguageModel


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int | None = None,
    nodes_per_pass: int = 2_000_000,
) -> Model:
    """Train a PPM model per ``lang`` on ``text``, using contexts of up to ``order`` bytes.

    Rows with a null language or no text are ignored, and duplicate rows are counted each time.
    A model with more than ``nodes_per_pass`` nodes is broadcast in shards of up to that size, or
    of one branch if that is larger. Results are the same, but documents are read once per shard.

    Set ``max_nodes`` to prune to a smaller, approximate model. The largest languages then keep
    only their most frequent nodes and encode the rest through escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in slice_text_batches([lang_batch], _SLICE_BYTES):
                    ngrams, counts = np.unique(
                        _grams(chunk["text"], order)[0], return_counts=True
                    )
                    yield pa.repeat(lang, len(ngrams)), ngrams, counts

    labelled_docs = docs.where(F.col("lang").isNotNull()).select("lang", text_bytes())
    ngrams = map_batches(labelled_docs, count_ngrams, "lang string, gram long, n long")
    marker_bit = F.expr("shiftleft(256L, 8 * depth)")
    nodes = materialize(
        ngrams.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "lang", "depth", (marker_bit + F.col("gram") % marker_bit).alias("node")
        )
        .agg(F.sum("n").alias("n"))
    )
    if max_nodes is not None and nodes.count() > max_nodes:
        nodes = materialize(_prune_nodes(nodes, max_nodes))
    if nodes.count() > nodes_per_pass:
        return ShardedLanguageModel(order, nodes, _plan_passes(nodes, nodes_per_pass))
    return LanguageModel(order, _build_context_trees(nodes, {}))


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row of ``docs``.

    The score is the language's posterior probability under a uniform prior, with ties broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the
    prediction is ``und`` with score 0 and null ``bits_per_byte``. Other columns are ignored, and
    ids pass through unchanged, including nulls and duplicates.
    """
    return _with_prediction(docs, model).select("doc_id", "_verdict.*")


def keep_identified(
    docs: DataFrame,
    model: Model,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows that meet ``min_score`` and ``max_bits_per_byte``, preserving all columns."""
    prediction = F.col("_verdict")
    is_confident = (prediction.score >= min_score) & (
        prediction.bits_per_byte <= max_bits_per_byte
    )
    return _with_prediction(docs, model).where(is_confident).drop("_verdict")


def _with_prediction(docs: DataFrame, model: Model) -> DataFrame:
    if isinstance(model, LanguageModel):
        return docs.withColumn("_verdict", _verdict(docs.sparkSession, model))
    keyed_docs = docs.withColumn("_digest", F.unhex(F.sha2(text_bytes(), 256)))
    texts = keyed_docs.select(
        "_digest", _text_bytes_if_has_letters().alias("text")
    ).where(F.length("text") > 0)
    undetermined = _prediction_struct(F.lit(UNDETERMINED), F.lit(0), F.lit(None))
    return (
        keyed_docs.join(_predict_in_passes(texts, model), "_digest", "left")
        .withColumn("_verdict", F.coalesce("_verdict", undetermined))
        .drop("_digest")
    )


def _verdict(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        sizes = pc.binary_length(texts).to_numpy()
        langs = np.array([*model_bc.value.trees, UNDETERMINED])
        if len(langs) == 1:
            return langs.repeat(len(texts)), np.zeros(len(texts)), pa.nulls(len(texts))
        bits = model_bc.value.code_lengths(texts)
        min_bits, is_empty = bits.min(axis=1), sizes == 0
        return (
            langs[np.where(is_empty, -1, bits.argmin(axis=1))],
            np.where(is_empty, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
            pa.array(min_bits / sizes.clip(1), mask=is_empty),
        )

    return apply_text_udf(
        spark, _text_bytes_if_has_letters(), predict, _PREDICTION_SCHEMA, _SLICE_BYTES
    )


def _predict_in_passes(texts: DataFrame, model: ShardedLanguageModel) -> DataFrame:
    """Compute the ``_verdict`` column per ``_digest``, with one shard in memory at a time."""
    partial_results = []
    for shard in model.parts():
        shard_bc = texts.sparkSession.sparkContext.broadcast(shard)
        partial_results.append(materialize(_compute_partial_bits(texts, shard_bc)))
        shard_bc.destroy()

    # Sum in sorted order so that rounding cannot break ties between languages with equal counts.
    bits = F.aggregate(
        F.sort_array(F.collect_list("bits")), F.lit(0.0), lambda acc, x: acc + x
    )
    best = F.col("ranked")[0]
    odds = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.pow(2.0, best.bits - x.bits)
    )
    prediction = _prediction_struct(best.lang, 1 / odds, best.bits / F.col("size"))
    return (
        union_all(partial_results)
        .groupBy("_digest", "size", "lang")
        .agg(bits.alias("bits"))
        .groupBy("_digest", "size")
        .agg(F.sort_array(F.collect_list(F.struct("bits", "lang"))).alias("ranked"))
        .select("_digest", prediction.alias("_verdict"))
        .transform(materialize)
    )


def _compute_partial_bits(
    texts: DataFrame, shard_bc: Broadcast[LanguageModel]
) -> DataFrame:
    """Compute one shard's contribution to the code length of each distinct text, per language."""

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sizes = pc.binary_length(batch["text"])
            for lang, bits in zip(
                shard_bc.value.trees, shard_bc.value.code_lengths(batch["text"]).T
            ):
                yield batch["_digest"], sizes, pa.repeat(lang, len(batch)), bits

    rows = map_batches(
        texts, score_partition, "_digest binary, size long, lang string, bits double"
    )
    return rows.groupBy("_digest", "size", "lang").agg(F.min("bits").alias("bits"))


def _prediction_struct(lang: Column, score: Column, bits_per_byte: Column) -> Column:
    return F.struct(lang, score, bits_per_byte).cast(f"struct<{_PREDICTION_SCHEMA}>")


def _text_bytes_if_has_letters() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), text_bytes()).otherwise(F.lit(b""))


def _branch_key() -> Column:
    """Return the last byte of a node's context, or null at the root."""
    return F.when(F.col("depth") > 0, F.shiftright("node", 8) % 256)


def _build_context_trees(
    nodes: DataFrame, branches: Mapping[str, range]
) -> dict[str, ContextTree]:
    table = nodes.toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_nodes = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            lang_nodes.drop_columns("lang"), branches.get(lang, _ALL_BRANCHES)
        )
    return trees


def _plan_passes(nodes: DataFrame, nodes_per_pass: int) -> list[dict[str, range]]:
    """Assign all branches to passes, splitting a language only if it does not fit in one pass."""
    root_sizes = {}
    sizes = defaultdict(lambda: np.zeros(len(_ALL_BRANCHES), int))
    for lang, branch, size in nodes.groupBy("lang", _branch_key()).count().collect():
        if branch is None:
            root_sizes[lang] = size
        else:
            sizes[lang][branch] = size
    splits = [
        (lang, branches)
        for lang in sorted(root_sizes)
        for branches in _split_by_capacity(
            sizes[lang], nodes_per_pass - root_sizes[lang]
        )
    ]
    split_sizes = [
        root_sizes[lang] + sizes[lang][branches].sum() for lang, branches in splits
    ]
    return [
        dict(splits[i] for i in run)
        for run in _split_by_capacity(split_sizes, nodes_per_pass)
    ]


def _split_by_capacity(sizes: Sequence[int], capacity: int) -> Iterator[range]:
    """Greedily pack consecutive items into index ranges whose sizes sum to at most ``capacity``.

    An oversized item gets its own range.
    """
    start = current_size = 0
    for i, size in enumerate(sizes):
        if current_size and size and current_size + size > capacity:
            yield range(start, i)
            start, current_size = i, 0
        current_size += size
    yield range(start, len(sizes))


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language at the lowest count bin that keeps it within its node quota.

    Quota unused by small languages is split equally among the others. A node is never more
    frequent than its shorter contexts, so the pruned result is still a tree.
    """
    sizes = np.sort(nodes.groupBy("lang").count().toArrow()["count"].to_numpy())
    quota = int(
        (
            (max_nodes - sizes_to_offsets(sizes)[:-1]) // np.arange(len(sizes), 0, -1)
        ).max()
    )
    count_bin = F.floor(F.log2("n") * _STEPS_PER_DOUBLING).alias("step")
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("step"))
    )
    min_counts = (
        nodes.groupBy("lang", count_bin)
        .agg(F.count("*").alias("count"), F.min("n").alias("n"))
        .withColumn("kept", cumulative_nodes)
        .where(F.col("kept") <= quota)
        .groupBy("lang")
        .agg(F.min("n").alias("floor"))
    )
    nodes = nodes.withColumn("context", F.shiftright("node", 8))
    context_stats = nodes.groupBy("lang", "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")
    )
    retained_nodes = nodes.join(F.broadcast(min_counts), "lang").where(
        F.col("n") >= F.col("floor")
    )
    return retained_nodes.join(context_stats, ["lang", "context"]).drop(
        "floor", "context"
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams (each byte with its ``order`` preceding bytes) and the text offsets."""
    data, offsets = flatten_to_bytes(texts)
    starts = offsets[offsets < len(data)]
    ngrams = data.astype(np.uint32 if order < 4 else np.int64)
    for lag in range(1, order + 1):
        data = np.roll(data, 1)
        data[starts] = _START_BYTE
        ngrams |= np.left_shift(data, 8 * lag, dtype=ngrams.dtype)
    return ngrams, offsets


def _encode_nodes(ngrams: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
    """Encode each n-gram's last byte and ``depth`` bytes of context as a node key."""
    marker_bit = 1 << (8 * (depth + 1))
    return marker_bit | (ngrams & (marker_bit - 1))
