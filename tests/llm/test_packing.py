"""Test sequence packing by comparing reassembled pieces with full-text tokenization."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoremill.llm.packing import PackingConfig, pack_documents
from scoremill.llm.queries import default_tokenizer, packed_pieces
from scoremill.llm.tokens import tokenize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text, read_sample_texts


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_full_texts(
    texts: list[str], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    encodings = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assemble_sequences(pieces: pd.DataFrame) -> pd.DataFrame:
    """Aggregate to one row per sequence, asserting that its pieces are contiguous."""
    pieces = pieces.sort_values(["sequence_id", "offset"]).assign(
        cost=pieces["length"] ** 2
    )
    grouped = pieces.groupby(["sequence_id", "context", "step_id", "device"])
    assert (grouped["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    sequences = grouped[["length", "cost"]].sum().reset_index()
    assert sequences["sequence_id"].is_unique
    assert (sequences["length"] <= sequences["context"]).all()
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_deduplication_preserves_token_ids(name):
    rng = random.Random(14)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        " ",
        "\n",
    ] * 15
    parts = [*whitespace, *"a'sé1.\0\x7f᠎​\U0001f600ア—", "the", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(parts + parts[-16:] * 3, k=n % 30)) for n in range(3000)
    ]
    ids, offsets = tokenize(pa.array(texts), read_tokenizer_definition(name))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == encode_full_texts(
        texts, name
    )


@pytest.mark.parametrize("memo_bytes", [0, 2_000, 2**20])
def test_word_cache_preserves_token_ids_across_calls(memo_bytes):
    rng = random.Random(18)
    parts = [*"ab'sT1é.,.,!  \n", "the", "...", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(1500)]
    expected = encode_full_texts(texts)
    for start, end in [(0, 600), (0, 0), (0, 1), (400, 1500), (0, 600)]:
        ids, offsets = tokenize(
            pa.array(texts)[start:end], read_tokenizer_definition(), memo_bytes
        )
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected[start:end]


def test_added_token_containing_period_is_not_split():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    tokenizer.add_tokens(["e.g."])
    ids, _ = tokenize(pa.array(["so, e.g. this"]), tokenizer.to_str())
    assert ids.tolist() == tokenizer.encode("so, e.g. this").ids
    assert tokenizer.token_to_id("e.g.") in ids


def test_sample_corpus_packing_is_lossless_dense_and_balanced(spark, sample_book):
    texts = read_sample_texts(sample_book)
    pieces = packed_pieces(spark, sample_book).toPandas()
    tokens_by_doc = {
        i: np.array([*ids, 1], "<u4")
        for i, ids in zip(texts, encode_full_texts(list(texts.values())))
    }
    packed_counts = Counter()
    for piece in pieces.sort_values("start").itertuples():
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert len(pieces) < 1.3 * sum(
        -(-len(ids) // 2048) for ids in tokens_by_doc.values()
    )

    sequences = assemble_sequences(pieces)
    assert (sequences["length"] < sequences["context"]).sum() <= 1
    assert sequences["context"].max() == 2048
    assert (sequences.groupby("step_id")["context"].nunique() == 1).all()
    full_steps = sequences[
        sequences.groupby("step_id")["context"].transform("sum") == 65_536
    ]
    device_loads = (
        full_steps.groupby(["step_id", "device"])["cost"].sum().groupby("step_id")
    )
    assert (device_loads.max() / device_loads.mean()).mean() < 1.02


def test_short_documents_fill_longer_sequences_before_their_own_tier(spark):
    rows = [
        (n, " a" * (n_tokens - 1))
        for n, n_tokens in enumerate([16 + 13, 8, 6, 4, 3, 2])
    ]
    pieces = pack_documents(
        documents(spark, rows), default_tokenizer(), PackingConfig(tiers=(4, 8, 16))
    )
    assert_rows_equal(
        pieces.select("sequence_id", "context", "offset", "doc_id", "length"),
        [
            (0, 16, 0, 0, 16),
            *[(1, 16, 0, 0, 13), (1, 16, 13, 4, 3)],
            (2, 8, 0, 1, 8),
            *[(3, 8, 0, 2, 6), (3, 8, 6, 5, 2)],
            (4, 4, 0, 3, 4),
        ],
    )


def test_multi_pool_packing_of_edge_cases_is_order_independent(spark):
    rng = random.Random(15)
    rows = [(n, generate_text(rng, rng.randrange(200))) for n in range(40)]
    rows += [
        rows[0],
        (None, "x"),
        (50, None),
        (51, ""),
        (52, generate_text(rng, 20_000)),
    ]
    config = PackingConfig(pool_bytes=100_000)
    pieces, pieces_from_reversed = (
        pack_documents(
            documents(spark, input_rows), default_tokenizer(), config
        ).toPandas()
        for input_rows in (rows, rows[::-1])
    )
    assert pieces.equals(pieces_from_reversed)

    assert (assemble_sequences(pieces)["sequence_id"] // 2**32).nunique() == 3
    expected = Counter(
        i
        for ids in encode_full_texts([text or "" for _, text in rows])
        for i in [*ids, 1]
    )
    assert Counter(np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()) == expected
    assert pack_documents(documents(spark, []), default_tokenizer()).collect() == []
