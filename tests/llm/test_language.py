"""Test code lengths against a byte-level reference PPM coder, and accuracy on held-out documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoremill.llm.language import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from scoremill.llm.queries import predicted_languages
from tests.comparing import assert_rows_equal
from tests.llm.corpus import SYLLABLES, documents, generate_text, read_sample_table


def iter_contexts(text: str, order: int):
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]


def compute_code_length(training_texts: list[str], text: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in iter_contexts(sample, order)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for context in contexts:
            counts = {
                b: n for b, n in next_byte_counts[context].items() if b not in excluded
            }
            if counts:
                weight = sum(counts.values()) + len(counts)
                bits += math.log2(weight / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    rng = random.Random(6)
    return [
        (n, generate_text(rng, 20, lang), lang) for n in range(4) for lang in SYLLABLES
    ]


@pytest.mark.parametrize("order", [3, 6])
def test_code_lengths_match_reference_coder(spark, lessons, order):
    model = train_language_model(documents(spark, lessons, "lang string"), order)
    rng = random.Random(7)
    texts = [
        "",
        "a",
        *(generate_text(rng, 9, lang) for lang in SYLLABLES),
        "",
        "Zq\x00\U0001f600",
        "",
    ]
    training_sets = [
        [text for _, text, label in lessons if label == lang] for lang in model.trees
    ]
    expected = [
        [compute_code_length(samples, text, order) for samples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_rare_labels_do_not_affect_code_lengths_of_other_languages(spark):
    # The text and the rare labels are synthetic.
    text = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=8000))
    rows = [(0, text, "north"), *((n, "x", f"stray {n}") for n in range(200))]
    model = train_language_model(documents(spark, rows, "lang string"))
    bits = model.code_lengths(pa.array([text[:300]]))[0, 0]
    assert bits == pytest.approx(compute_code_length([text], text[:300], 3))


@pytest.mark.parametrize(("order", "nodes_per_pass"), [(0, 45), (3, 400)])
def test_multi_pass_model_matches_single_pass_model(
    spark, lessons, order, nodes_per_pass
):
    relabeled_rows = [
        (n, text, "zouth") for n, text, lang in lessons if lang == "south"
    ]
    training_docs = documents(spark, lessons + relabeled_rows, "lang string")
    single_pass_model = train_language_model(training_docs, order)
    multi_pass_model = train_language_model(
        training_docs, order, nodes_per_pass=nodes_per_pass
    )
    sizes = [sum(map(len, part.trees.values())) for part in multi_pass_model.parts()]
    assert len(sizes) > 1 and max(sizes) <= nodes_per_pass

    rng = random.Random(7)
    texts = [
        None,
        "",
        "12",
        "Zq\x00\U0001f600",
        *(generate_text(rng, 9, lang) for lang in SYLLABLES),
    ]
    docs = documents(spark, [*enumerate(texts), *[(None, texts[-1])] * 2])
    for operator in (identify_languages, keep_identified):
        actual = operator(docs, multi_pass_model)
        expected = operator(docs, single_pass_model)
        assert actual.dtypes == expected.dtypes
        assert_rows_equal(actual, expected.collect())


def test_pruning_reallocates_unused_budget_and_preserves_retained_code_lengths(spark):
    text = "a" * 800 + "b" * 400 + "c" * 200 + "d" * 100 + "e" * 50
    docs = documents(spark, [(1, text, "north"), (2, "x", "south")], "lang string")
    for max_nodes, kept in [(6, "abcde"), (5, "abcd")]:
        tree = train_language_model(docs, 0, max_nodes).trees["north"]
        assert len(tree) == len(kept)
        bits = tree.code_lengths(np.array(list(kept.encode())), 0)
        np.testing.assert_allclose(
            bits, [compute_code_length([text], letter, 0) for letter in kept]
        )


def test_pruned_tree_fits_node_budget_and_satisfies_kraft_inequality(spark, lessons):
    model = train_language_model(
        documents(spark, lessons, "lang string"), max_nodes=300
    )
    for tree in model.trees.values():
        assert 0 < len(tree) <= 100
        for context in (b"tor", b"bue", b"xyz"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert 0.9 < np.exp2(-tree.code_lengths(ngrams, 3)).sum() <= 1 + 1e-12


@pytest.mark.parametrize(
    ("max_nodes", "kept"), [(1, "a"), (2, "a"), (3, "abc"), (4, "abcd")]
)
def test_pruning_keeps_or_drops_nearly_equal_counts_together(spark, max_nodes, kept):
    text = "a" * 5000 + "b" * 1001 + "c" * 1000 + "d" * 10
    model = train_language_model(
        documents(spark, [(1, text, "north")], "lang string"), 0, max_nodes
    )
    *bits, unseen_bits = model.trees["north"].code_lengths(np.array(list(b"abcdz")), 0)
    assert (
        "".join(
            letter
            for letter, letter_bits in zip("abcd", bits)
            if letter_bits < unseen_bits
        )
        == kept
    )


def test_language_identification_handles_edge_cases_and_ties(spark, lessons):
    relabeled_rows = [
        (n, text, "zouth") for n, text, lang in lessons if lang == "south"
    ]
    invalid_rows = [(1, None, "void"), (2, "", "void"), (3, "zzz", None)]
    model = train_language_model(
        documents(spark, lessons + relabeled_rows + invalid_rows, "lang string")
    )
    assert list(model.trees) == ["east", "north", "south", "zouth"]

    rng = random.Random(8)
    long_text = generate_text(rng, 2000) + generate_text(rng, 60_000, "east")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ €"),
        (None, long_text),
        *[(4, generate_text(rng, 30, "south"))] * 2,
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        identify_languages(docs, model).drop("bits_per_byte"),
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "east", 1),
            *[(4, "south", 0.5)] * 2,
        ],
    )
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, [], "lang string"))
    assert_rows_equal(
        identify_languages(docs, empty_model),
        [(row[0], "und", 0, None) for row in rows],
    )


def test_predicts_language_of_held_out_documents(spark, sample_book):
    predictions = predicted_languages(spark, sample_book).toPandas()
    predictions = predictions.merge(
        read_sample_table(sample_book, "documents"), how="outer"
    )
    assert list(predictions["held_out"]) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.97
