"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from scoremill.llm import near_duplicates
from scoremill.llm.forest import LSHForest
from scoremill.llm.near_duplicates import jaccard_join, near_duplicate_classes
from scoremill.llm.queries import near_copy_classes
from scoremill.session import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text, read_sample_texts


def brute_force_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(shingle_sets, 0)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(
        sorted(shingle_sets.items(), key=lambda s: len(s[1])), 2
    ):
        if 5 * len(set_a) >= 4 * len(set_b) and 9 * len(set_a & set_b) >= 4 * (
            len(set_a) + len(set_b)
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in shingle_sets
    ]


def test_sample_corpus_near_duplicates_match_brute_force(spark, sample_book):
    expected = brute_force_near_duplicates(read_sample_texts(sample_book))
    assert_rows_equal(near_copy_classes(spark, sample_book), expected)
    assert sum(degree > 0 for _, _, degree in expected) > 50


def test_small_blocks_handle_large_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_words = generate_text(rng, 80).split()
    chain_words = generate_text(rng, 400).split()

    def make_variant() -> str:
        positions = rng.sample(range(80), rng.randint(1, 2))
        return " ".join(
            generate_text(rng, 1) if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    long_text = generate_text(rng, 60_000)
    texts = dict(
        enumerate(
            [make_variant() for _ in range(60)]
            + [" ".join(base_words).upper()] * 40
            + [
                " ".join(chain_words[pos : pos + 100])
                for pos in rng.sample(range(0, 300, 8), 38)
            ]
            + [
                "a b c d e f g h",
                "a b c d e f g h i",
                "q r s t u v w",
                "q r s t u v w x",
            ]
            + [
                None,
                "",
                "?!",
                "one two",
                "One, two!",
                "two one",
                long_text,
                long_text + " more",
            ]
        )
    )
    rows = [*texts.items(), (3, texts[3]), (None, texts[4])]
    docs = documents(spark, rows)
    expected = brute_force_near_duplicates(texts)
    assert_rows_equal(jaccard_join(docs, block_shingles=12_000), expected)
    assert_rows_equal(
        near_duplicate_classes(docs, block_shingles=12_000),
        [row[:2] for row in expected],
    )


def test_large_cluster_needs_few_tiles_per_block(spark, monkeypatch):
    rng, n_blocks = random.Random(3), 40
    base = generate_text(rng, 100)
    suffix = generate_text(rng, 20)
    cluster = [f"{base} copy{n}" for n in range(10 * n_blocks)]
    # The second text joins the cluster only via the first; the third is below the similarity threshold.
    borderline = [
        f"{base} {suffix}",
        f"{base} {suffix} {generate_text(rng, 20)}",
        f"{base} {generate_text(rng, 30)}",
    ]
    texts = dict(enumerate(cluster + borderline))
    make_tiles = near_duplicates._tiles
    recorded_tiles = []

    def record_tiles(pairs):
        recorded_tiles.append(materialize(make_tiles(pairs)))
        return recorded_tiles[-1]

    monkeypatch.setattr(near_duplicates, "_tiles", record_tiles)
    result = near_duplicate_classes(
        documents(spark, texts.items()), block_shingles=11_100
    )
    assert_rows_equal(result, [row[:2] for row in brute_force_near_duplicates(texts)])
    assert (
        sum(tiles.select("tile").distinct().count() for tiles in recorded_tiles)
        <= 4 * n_blocks
    )


def test_handles_empty_input_and_duplicate_id_with_different_texts(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    result = jaccard_join(documents(spark, [(1, "x"), (1, "y"), (2, "x"), (3, "y")]))
    assert sorted(map(tuple, result.collect())) in (
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)],
        [(1, 1, 1), (2, 2, 0), (3, 1, 1)],
    )


@pytest.mark.parametrize(("target", "prefix"), [(0.5, 8), (0.85, 4), (0.99, 1)])
def test_lsh_forest_shortens_prefix_to_reach_target_recall(target, prefix):
    forest = LSHForest(trees=4, target_recall=target)
    n_pairs = 1000
    shingles = np.random.default_rng(2).integers(0, 2**64, (n_pairs, 100), np.uint64)
    signatures = forest.signatures([*shingles[:, :90], *shingles[:, 10:]], forest.depth)
    observed_recall = (
        forest.search(*np.split(signatures, 2), np.eye(n_pairs, dtype=bool)).sum()
        / n_pairs
    )
    assert forest.shortest_prefix == prefix
    assert observed_recall == pytest.approx(forest.recall(prefix), abs=0.04)
