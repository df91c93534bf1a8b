"""Test that each corpus pipeline stage drops exactly the rows injected for that stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from scoremill.session import materialize
from tests.building import table
from tests.llm.corpus import SYLLABLES, documents, generate_text

BENCHMARK_ITEM = generate_text(random.Random(16), 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rng = random.Random(17)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    clean_rows += [(20, generate_text(rng, 40_000), None), clean_rows[4]]
    expected_drops = {
        "language_id": [
            (30, None, None),
            (31, "", "east"),
            (32, "1 2", None),
            (33, "漢字", None),
        ],
        "exact_dedup": [(-1, *clean_rows[0][1:]), (None, *clean_rows[0][1:])],
        "near_dedup": [
            (50, clean_rows[1][1] + " laño", "south"),
            (None, generate_text(rng, 99), "north"),
        ],
        "decontamination": [
            (60, f"{generate_text(rng, 99)} {BENCHMARK_ITEM}", "north")
        ],
    }
    rows = clean_rows + [
        row for stage_rows in expected_drops.values() for row in stage_rows
    ]
    docs = documents(spark, rows, "lang string")
    columns = docs.columns
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        rows = [row for row in rows if row not in expected_drops[name]]
        assert docs.columns == columns
        assert sorted((row[:3] for row in docs.collect()), key=str) == sorted(
            rows, key=str
        ), name
    packed_rows = pack(spark, docs, folder).select("doc_id").collect()
    assert {row.doc_id for row in packed_rows} == {row[0] for row in clean_rows}


def test_empty_corpus_produces_no_sequences(spark, folder):
    documents(spark, [], "lang string").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
