"""Tests for external suffix sorting and repeated span removal against brute-force results."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from hashlib import sha256
from itertools import pairwise
from multiprocessing import get_context

import numpy as np
import pytest

from scoremill.llm.external import SpillAllocator
from scoremill.llm.queries import repeated_bytes
from scoremill.llm.repeated_spans import ShardingConfig, remove_repeated_spans
from scoremill.llm.suffix_array import sort_suffixes
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text, read_sample_texts


def brute_force_repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if (window := data[offset : offset + window_size]) in seen:
                duplicate_mask[offset : offset + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


@pytest.mark.parametrize("block", [2, 7, 1000])
def test_external_suffix_and_lcp_arrays_match_brute_force(tmp_path, block):
    rng = random.Random(block)
    allocator = SpillAllocator(str(tmp_path), memory_bytes=100, block=block)
    for _ in range(40):
        text = rng.choices(
            range(1, rng.choice([2, 3, 4, 50])), k=rng.choice([0, 1, 2, 9, 70])
        )
        text = [*text[: rng.randint(1, 6)] * rng.choice([0, 20]), *text, *text[3:], 0]
        max_lcp = rng.choice([1, 2, 5, 100, 300])
        suffixes, lcp = sort_suffixes(np.array(text, np.uint16), max_lcp, allocator)

        expected_order = sorted(range(len(text)), key=lambda offset: text[offset:])
        full_lcp = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(expected_order)
        ]
        assert list(suffixes) == expected_order
        assert list(lcp) == [min(length, max_lcp) for length in [0, *full_lcp]]
    assert not list(tmp_path.iterdir())


def peak_memory_per_result_byte(folder: str) -> float:
    half = np.frombuffer(generate_text(random.Random(12), 20_000).encode(), np.uint8)
    text = np.concatenate([half, half, np.zeros(1, np.uint8)])
    allocator = SpillAllocator(folder, memory_bytes=2**12, block=2**10)
    sort_suffixes(text[-50:], 100, allocator)
    tracemalloc.start()
    suffixes, lcp = sort_suffixes(text, 100, allocator)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.count_nonzero(lcp == 100) == len(half) - 99
    return peak_bytes / suffixes.nbytes


def test_sort_peak_memory_is_under_half_the_result_size(tmp_path):
    # Run in a separate process because tracemalloc counts allocations from all threads.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(peak_memory_per_result_byte, str(tmp_path)).result() < 0.5


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_book):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_spans(
            read_sample_texts(sample_book), 100
        )
    ]
    assert_rows_equal(repeated_bytes(spark, sample_book), expected)


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (100, ShardingConfig()),
        (
            100,
            ShardingConfig(
                rare=2,
                crowded=20,
                shard_bytes=1,
                workspace=SpillAllocator(memory_bytes=999),
            ),
        ),
        (30, ShardingConfig(rare=3, crowded=3)),
    ],
    ids=["plain", "on disk with every kind of route", "short windows"],
)
def test_handles_overlaps_frequent_passages_and_edge_cases(spark, size, sharding):
    rng = random.Random(13)
    passage = generate_text(rng, 40, "east")
    long_text = generate_text(rng, 70_000)
    prefixes = [passage[: rng.randrange(40, 200)] for _ in range(60)]
    texts = [
        generate_text(rng, 5) + prefix + generate_text(rng, 5) for prefix in prefixes
    ]
    texts += [
        None,
        "",
        "\0" * size,
        "b" * (size + 1),
        "na " * 500,
        "na " * 40,
        *[passage] * 30,
    ]
    texts += [
        long_text[: size - 1],
        long_text[size - 1 : 2 * size - 2],
        long_text + long_text[262_000:262_300],
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows = [
        *texts.items(),
        *list(texts.items())[:5],
        (None, passage),
        (next(iter(texts)), ""),
    ]
    result_df = remove_repeated_spans(documents(spark, rows), size, sharding)
    assert_rows_equal(result_df, brute_force_repeated_spans(texts, size))


def test_long_periodic_text_keeps_only_first_period(spark):
    docs_df = documents(spark, [(1, "a" * 1_000_000), (2, "word " * 200_000)])
    assert_rows_equal(
        remove_repeated_spans(docs_df).select("doc_id", "kept"),
        [(1, b"a"), (2, b"word ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
