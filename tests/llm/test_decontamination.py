"""Test the q-gram filter against brute-force edit distance, and detection of injected leaks."""

from __future__ import annotations

import random

import pytest

from scoremill.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
)
from scoremill.llm.qgrams import PassageIndex, normalize_text
from scoremill.llm.queries import benchmark_leaks
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    read_sample_texts,
    add_conflicting_columns,
)


def min_edit_distance(pattern: str, text: str, anywhere: bool = True) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, letters: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(letters)])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("letters", "hits_at_once"), [("ab", 500), ("abcdéж", 2**20)])
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr("scoremill.llm.qgrams._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(3)

    def generate_noise(size: int) -> str:
        return "".join(rng.choices(letters, k=size))

    passages = [generate_noise(size) for size in (12, 25, 30, 41, 50)]
    quotes = [
        apply_random_edits(rng, rng.choice(passages), rng.randrange(9), letters)
        for _ in range(80)
    ]
    texts = [
        generate_noise(rng.choice([0, 25])) + quote + generate_noise(rng.choice([0, 9]))
        for quote in quotes
    ]
    texts += ["", passages[4][:25], passages[4][25:]]
    matches = PassageIndex(
        [normalize_text(passage)[0] for passage in passages], 4, 0.1
    ).search(texts)

    distances = {
        (t, p): min_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) // 10
    }
    assert dict(zip(zip(matches.text, matches.passage), matches.edits)) == expected
    for t, p, start, end, edits in zip(*matches):
        assert (
            min_edit_distance(passages[p], texts[t][start:end], anywhere=False) == edits
        )


@pytest.mark.parametrize(("letters", "at_once"), [("ab", 200), ("abcdéж", 2**12)])
def test_best_passage_per_segment_matches_brute_force(monkeypatch, letters, at_once):
    monkeypatch.setattr("scoremill.llm.qgrams._HITS_AT_ONCE", at_once)
    monkeypatch.setattr("scoremill.llm.qgrams._BANDS_AT_ONCE", at_once)
    rng = random.Random(5)
    segments = ["".join(rng.choices(letters, k=size)) for size in (20, 30, 31, 44, 70)]
    passages = [
        (s, segment[offset : offset + 30])
        for s, segment in enumerate(segments)
        for offset in range(max(len(segment) - 29, 1))
    ]
    quotes = [passage for _, passage in passages] + segments * 3
    texts = [
        apply_random_edits(rng, quote, rng.randrange(7), letters) for quote in quotes
    ]
    matches = PassageIndex(
        [normalize_text(segment)[0] for segment in segments], 4, 0.1, 30
    ).search(texts)

    expected = {}
    for t, text in enumerate(texts):
        for edits, p in sorted(
            (min_edit_distance(passage, text), p)
            for p, (_, passage) in enumerate(passages)
        ):
            if edits <= len(passages[p][1]) // 10:
                expected.setdefault((t, passages[p][0]), (t, p, edits))
    assert sorted(zip(matches.text, matches.passage, matches.edits)) == sorted(
        expected.values()
    )
    for t, p, start, end, edits in zip(*matches):
        assert (
            min_edit_distance(passages[p][1], texts[t][start:end], anywhere=False)
            == edits
        )


def test_finds_excerpts_at_every_offset_within_edit_budget(spark):
    # The benchmark item and its corrupted excerpts are synthetic.
    item = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    texts, expected = [], []
    for offset in range(len(item) - 79):
        for edits in (0, 8, 9):
            excerpt = list(item[offset : offset + 80])
            excerpt[7 : 8 * edits : 8] = "0" * edits
            expected_values = (True, [1], edits) if edits <= 8 else (False, [], None)
            expected.append((len(texts), *expected_values))
            texts.append("".join(excerpt))
    benchmark = table(spark, "item_id long, text string", [(1, f"... {item}")])
    assert_rows_equal(
        flag_contaminated(documents(spark, list(enumerate(texts))), benchmark), expected
    )
    contaminated_docs = documents(spark, [(1, f"12 {item[20:100]} 34")])
    assert_rows_equal(find_leaks(contaminated_docs, benchmark), [(1, 1, 24, 3, 83, 0)])


def test_rejects_edit_budget_beyond_qgram_lemma_bound():
    with pytest.raises(ValueError, match="lower q"):
        PassageIndex([normalize_text("x" * 40)[0]], 8, 0.25)


@pytest.mark.parametrize("passages_per_pass", [5, 1000])
def test_flags_edited_reformatted_and_partial_quotes(spark, passages_per_pass):
    rng = random.Random(4)
    first = generate_text(rng, 30)
    second = generate_text(rng, 30, "east")
    items = [(1, first), (1, first), (2, second), (3, None), (4, ""), (5, "yes")]
    cases = [
        (f"{generate_text(rng, 50_000, 'south')} {first}", [1]),
        (second.upper().replace(" ", ",\n "), [2]),
        (apply_random_edits(rng, first, 10, "xyz"), [1]),
        (f"{second[30:160]} and {first[:90]}", [1, 2]),
        (f"yes {first[:50]} {generate_text(rng, 200)}", []),
        (None, []),
        ("", []),
    ]
    rows = [*enumerate(cases), (1, cases[1]), (None, cases[2])]
    result = flag_contaminated(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in rows]),
        add_conflicting_columns(table(spark, "item_id long, text string", items)),
        LeakSearchConfig(passages_per_pass=passages_per_pass),
    )
    expected = [(doc_id, bool(item_ids), item_ids) for doc_id, (_, item_ids) in rows]
    assert_rows_equal(result.drop("min_edits"), expected)


def test_spans_use_original_text_offsets_and_empty_inputs_return_no_rows(spark):
    item = "how many moons has the planet"
    quote = "HOW many -- moons has thé planet"
    benchmark = table(spark, "item_id long, text string", [(7, item)])
    docs = documents(spark, [(1, f"\U0001f600 ... {quote}?")])
    assert_rows_equal(find_leaks(docs, benchmark), [(1, 7, 0, 6, 6 + len(quote), 1)])
    assert find_leaks(docs, benchmark.limit(0)).collect() == []
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []


def test_sample_corpus_contamination_matches_substring_search(spark, sample_book):
    items = read_sample_table(sample_book, "benchmark")["text"]
    texts = read_sample_texts(sample_book)
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert_rows_equal(
        benchmark_leaks(spark, sample_book).select("doc_id", "contaminated"),
        expected.items(),
    )
