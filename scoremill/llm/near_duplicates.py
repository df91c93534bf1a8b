"""Jaccard similarity self-join on word shingles, using an LSH forest with exact verification.

Identical shingle sets are deduplicated, and sets that share no trie branch with another are
skipped. The rest are partitioned into bounded-size blocks that colocate similar sets. Each pair of
blocks with a common branch (a tile) is searched in one task. A pair of sets belongs to exactly one
tile, so links are counted within the task and never materialized as rows, however large a cluster
of near duplicates is.

Counting links requires every tile, but clustering does not. For clustering, a large group is first
connected along a spanning tree of its blocks, and tiles made redundant by that pass are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from scoremill.llm.forest import LSHForest
from scoremill.llm.tasks import (
    Batches,
    Columns,
    document_id,
    split_ranges_by_size,
    map_batches,
    map_groups,
    slice_text_batches,
    valid_utf8_text,
)
from scoremill.operators.components import connected_components
from scoremill.operators.sieve import split_by_bloom_filter
from scoremill.operators.skew import salted_join
from scoremill.session import materialize

BLOCK_SHINGLES = 2_000_000
# Fixed overhead, in shingles, added to each set's size. This also bounds the sets per block.
_SET_OVERHEAD = 1000
# A task compares blocks one pair of parts at a time, using matrices with this many columns.
_PARTS_PER_BLOCK = 4
_MATRIX_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their lowercased word shingles is at least
    the forest's threshold. A class is a connected component, identified by its minimum id. A text
    shorter than a shingle counts as one shingle, so null, empty and wordless texts all match. Rows
    with a null id are dropped. Rows with the same id are deduplicated, and the text retained does
    not depend on row order. Other columns are ignored, and empty input returns an empty result.
    """
    corpus = _Corpus.of(docs, forest, block_shingles)
    blocks = corpus.deal(_assign_partitions(corpus.shared, corpus.sets))
    block_branches = corpus.branches_of(blocks).withColumn("settled", F.lit(False))
    return corpus.per_document(
        _merge_components(
            corpus.search(_find_candidate_block_pairs(block_branches), blocks)
        )
    )


def near_duplicate_classes(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the same ``doc_id`` and ``class_id`` as ``jaccard_join``, including for edge cases.

    Links are not counted, so the cost of a large near-duplicate cluster is linear rather than
    quadratic in its size. A set that shares a branch with the cluster, but was not connected to it
    in the first pass, is still compared with the entire cluster.
    """
    corpus = _Corpus.of(docs, forest, block_shingles)
    blocks = corpus.deal(_assign_partitions(corpus.shared, corpus.sets))
    large_group_blocks = blocks.where(F.col("parts") > 1)
    tree_matches = corpus.search(
        _build_tree_block_pairs(large_group_blocks), large_group_blocks
    )
    assignments, connected_partitions = corpus.rehouse(
        blocks, _merge_components(tree_matches)
    )
    blocks = corpus.deal(assignments)
    block_branches = _mark_connected_blocks(
        corpus.branches_of(blocks), connected_partitions
    )
    matches = tree_matches.unionByName(
        corpus.search(_find_candidate_block_pairs(block_branches), blocks)
    )
    return corpus.per_document(_merge_components(matches)).drop("n_links")


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate class, preserving all columns."""
    representatives = near_duplicate_classes(docs, forest).where(
        F.col("doc_id") == F.col("class_id")
    )
    return docs.join(representatives.select("doc_id"), "doc_id", "semi").select(
        docs["*"]
    )


@dataclass(frozen=True)
class _Corpus:
    """Texts, the id-to-set mapping (``members``), distinct ``sets`` and ``shared`` branches."""

    forest: LSHForest
    block_shingles: int
    texts: DataFrame
    members: DataFrame
    sets: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, forest: LSHForest, block_shingles: int) -> _Corpus:
        texts = docs.select(document_id(), valid_utf8_text()).where(
            F.col("doc_id").isNotNull()
        )
        members = materialize(_compute_signatures(texts, forest))
        sets = materialize(
            members.groupBy("digest", "size", "branches").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        shared_branches = materialize(_find_shared_branches(sets))
        return cls(forest, block_shingles, texts, members, sets, shared_branches)

    def parts(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of sets requires."""
        return F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / self.block_shingles).alias(
            "parts"
        )

    def deal(self, assignments: DataFrame) -> DataFrame:
        """Hash each set to a ``block``: one ``part`` of the ``parts`` in its ``home`` partition."""
        assignments = assignments.select("node", "digest", "size", "copies", "home")
        return materialize(
            salted_join(
                assignments, assignments.groupBy("home").agg(self.parts()), "home"
            )
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
            .withColumn("block", F.xxhash64("home", "part"))
        )

    def rehouse(
        self, blocks: DataFrame, classes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Move each multi-block class to a dedicated ``home`` partition.

        Return the updated set assignments and the dedicated partitions.
        """
        with_classes = materialize(
            blocks.drop("parts")
            .join(classes, "node", "left")
            .withColumn("own_home", F.xxhash64(F.coalesce("class_id", "node")))
        )
        sizes = materialize(with_classes.groupBy("own_home").agg(self.parts()))
        is_large = F.col("parts") > 1
        partition_key = F.when(is_large, F.col("own_home")).otherwise(F.col("home"))
        assignments = materialize(
            salted_join(with_classes, sizes, "own_home").withColumn(
                "home", partition_key
            )
        )
        return assignments, sizes.where(is_large).withColumnRenamed("own_home", "home")

    def branches_of(self, blocks: DataFrame) -> DataFrame:
        return (
            self.shared.join(blocks, "node")
            .select("branch", "home", "block")
            .distinct()
        )

    def search(self, pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        """Run ``_search_tile`` on the given block pairs and materialize the result."""
        tiles = _tiles(pairs).join(
            _build_block_contents(self.texts, blocks, self.forest), "block"
        )
        part_shingles = self.block_shingles // _PARTS_PER_BLOCK
        search = partial(_search_tile, forest=self.forest, part_shingles=part_shingles)
        schema = "node long, leader long, links long"
        return materialize(map_groups(tiles, ["tile"], search, schema))

    def per_document(self, classes: DataFrame) -> DataFrame:
        """Join each set's class and link count back to its documents."""
        set_results = self.sets.join(classes, "node", "left").select(
            "digest",
            F.coalesce("class_id", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        documents = self.members.select("doc_id", "digest")
        return salted_join(documents, set_results, "digest", self.sets, "copies").drop(
            "digest"
        )


def _hash_shingle_sets(sets: list[np.ndarray]) -> list[bytes]:
    return [blake2b(shingles, digest_size=16).digest() for shingles in sets]


def _compute_signatures(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each id's shingle set ``digest`` and ``size``, and its branch in every tree."""

    def sign_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            sets = forest.shingle_sets(batch["text"])
            yield batch["doc_id"], _hash_shingle_sets(sets), list(map(len, sets)), list(
                forest.branches(sets)
            )

    return (
        map_batches(
            texts,
            sign_batches,
            "doc_id long, digest binary, size long, branches array<long>",
        )
        .groupBy("doc_id")
        .agg(F.max(F.struct("digest", "size", "branches")).alias("set"))
        .select("doc_id", "set.*")
    )


def _find_shared_branches(sets: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``branch``, with the number of sets in that branch.

    Materializing the counts lets adaptive query execution split the join's skewed partitions.
    """
    node_branches = sets.select("node", F.explode("branches").alias("branch"))
    counts = materialize(
        node_branches.groupBy("branch").count().where(F.col("count") > 1)
    )
    return node_branches.join(counts, "branch")


def _assign_partitions(shared_branches: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign similar sets the same partition key (``home``).

    A set's key is the largest branch of any set that it shares a branch with. Using its own largest
    branch would split a large group into one partition per tree, with a tile for every pair.
    """
    largest_branches = shared_branches.groupBy("node").agg(
        F.max(F.struct("count", "branch")).alias("home")
    )
    partition_keys = (
        shared_branches.join(largest_branches, "node")
        .groupBy("branch")
        .agg(F.max("home").alias("home"))
    )
    return materialize(
        shared_branches.join(materialize(partition_keys), "branch")
        .groupBy("node")
        .agg(F.max("home")["branch"].alias("home"))
        .join(sets.drop("branches"), "node")
    )


def _build_tree_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with its parent in a per-partition binary tree, and the root with itself."""
    return blocks.select("block", F.xxhash64("home", F.shiftright("part", 1)))


def _mark_connected_blocks(
    block_branches: DataFrame, connected_partitions: DataFrame
) -> DataFrame:
    """Flag the blocks of each branch's largest connected partition as ``settled``."""
    block_branches = materialize(block_branches)
    largest = F.max(F.struct("parts", "home"))["home"].alias("largest")
    largest_partitions = materialize(
        block_branches.join(connected_partitions, "home").groupBy("branch").agg(largest)
    )
    in_largest_partition = F.col("home").eqNullSafe(F.col("largest"))
    return block_branches.join(largest_partitions, "branch", "left").withColumn(
        "settled", in_largest_partition
    )


def _find_candidate_block_pairs(block_branches: DataFrame) -> DataFrame:
    """Return the block pairs that share a branch in which at least one is not ``settled``."""
    probe_blocks = block_branches.where(~F.col("settled")).select(
        "branch", F.col("block").alias("seeker")
    )
    return (
        probe_blocks.join(block_branches, "branch")
        .where(F.col("settled") | (F.col("seeker") <= F.col("block")))
        .select("seeker", "block")
    )


def _tiles(pairs: DataFrame) -> DataFrame:
    """Explode each distinct unordered block pair (``tile``) into its one or two ``block`` rows."""
    return (
        pairs.toDF("a", "b")
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .distinct()
        .select(
            F.struct("low", "high").alias("tile"),
            F.explode(F.array_distinct(F.array("low", "high"))).alias("block"),
        )
    )


def _build_block_contents(
    texts: DataFrame, blocks: DataFrame, forest: LSHForest
) -> DataFrame:
    """Recompute shingles and full signatures from the source text for the sets in ``blocks``."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            sets = forest.shingle_sets(batch["text"])
            signatures = forest.signatures(sets, forest.depth)
            yield (
                *batch.select(["block", "node", "copies"]).columns,
                [
                    a == b
                    for a, b in zip(
                        _hash_shingle_sets(sets), batch["digest"].to_pylist()
                    )
                ],
                binary_array(signatures, np.arange(len(sets) + 1) * signatures[0].size),
                [shingles.tobytes() for shingles in sets],
            )

    schema = "block long, node long, copies long, chosen boolean, signature binary, shingles binary"
    candidate_texts, _ = split_by_bloom_filter(
        texts.withColumnRenamed("doc_id", "node"), blocks.select("node")
    )
    block_texts = candidate_texts.join(
        blocks.select("node", "digest", "copies", "block"), "node"
    )
    return (
        map_batches(block_texts, shingle_batches, schema).where("chosen").drop("chosen")
    )


def _search_tile(tile: pa.Table, forest: LSHForest, part_shingles: int) -> Columns:
    """Return each linked node with its component's minimum id and its link count in this tile."""
    nodes, rows = np.unique(tile["node"].to_numpy(), return_index=True)
    (tile,) = tile.take(rows).combine_chunks().to_batches()
    sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in tile["shingles"]
    ]
    signatures = flatten_to_bytes(tile["signature"])[0].view(np.uint16)
    signatures = signatures.reshape(len(sets), forest.trees, forest.depth)
    sizes = np.array(list(map(len, sets)))
    block_ids = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()

    block_parts = [
        [
            indices[a:b]
            for a, b in split_ranges_by_size(
                sizes[indices] + _SET_OVERHEAD, part_shingles
            )
        ]
        for indices in (
            np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
        )
    ]
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in (
        product(*block_parts)
        if block_parts[1:]
        else combinations_with_replacement(*block_parts, 2)
    ):
        a, b = _find_similar_pairs(forest, sets, sizes, signatures, left, right)
        src, dst = np.append(a, b), np.append(b, a)
        np.add.at(links, src, copies[dst])
        while (roots[a] != roots[b]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return nodes[links > 0], nodes[roots[links > 0]], links[links > 0]


def _find_similar_pairs(
    forest: LSHForest,
    sets: list[np.ndarray],
    sizes: np.ndarray,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return verified pairs of similar sets from two parts, which must be the same or disjoint."""
    numerator, denominator = (
        Fraction(str(forest.threshold)).limit_denominator().as_integer_ratio()
    )
    min_sizes, max_sizes = (
        f.outer(sizes[left], sizes[right]) for f in (np.minimum, np.maximum)
    )
    candidate_mask = min_sizes * denominator >= max_sizes * numerator
    if left is right:
        candidate_mask = np.triu(candidate_mask, 1)
    if not candidate_mask.any():
        return left[:0], right[:0]
    left_indices, right_indices = np.nonzero(
        forest.search(signatures[left], signatures[right], candidate_mask)
    )
    a, b = left[left_indices], right[right_indices]
    intersection_sizes = _count_intersections(sets, a, b)
    is_similar = (
        intersection_sizes * denominator
        >= (sizes[a] + sizes[b] - intersection_sizes) * numerator
    )
    return a[is_similar], b[is_similar]


def _count_intersections(
    sets: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count shingles common to ``sets[a]`` and ``sets[b]`` by multiplying incidence matrices."""
    if not len(a):
        return a
    (rows, row_indices), (columns, column_indices) = (
        np.unique(side, return_inverse=True) for side in (a, b)
    )
    set_indices = np.union1d(rows, columns)
    rows = np.searchsorted(set_indices, rows)
    columns = np.searchsorted(set_indices, columns)
    shingles = np.concatenate([sets[index] for index in set_indices])
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    parent_indices = offsets_to_parent_indices(
        sizes_to_offsets([len(sets[index]) for index in set_indices])
    )[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    n_shared = shingle_ids.max(initial=-1) + 1
    counts = np.zeros((len(rows), len(columns)))
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(set_indices), min(_MATRIX_COLUMNS, n_shared - start)), np.float32
        )
        incidence[parent_indices[chunk], shingle_ids[chunk] - start] = 1
        counts += incidence[rows] @ incidence[columns].T
    return counts[row_indices, column_indices].astype(np.int64)


def _merge_components(matches: DataFrame) -> DataFrame:
    """Merge per-tile components and return ``links`` and ``class_id`` for each linked ``node``.

    Components are already resolved within each tile, so only the roots (``leader``) of nodes that
    appear in multiple tiles need merging.
    """
    nodes = materialize(
        matches.groupBy("node").agg(
            F.min("leader").alias("first"), F.sum("links").alias("links")
        )
    )
    root_edges = matches.join(nodes, "node").select("first", "leader").toDF("a", "b")
    components = materialize(connected_components(root_edges))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    merged = salted_join(
        components.withColumnRenamed("node", "first"), class_ids, "component"
    )
    root_classes = nodes.select("first").distinct().join(merged, "first", "left")
    return salted_join(nodes, root_classes, "first").select(
        "node", "links", F.coalesce("class_id", "first").alias("class_id")
    )
