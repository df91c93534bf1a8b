"""Tests for toxicity scoring on held-out labels and the counterfactual penalty on identity terms."""

from __future__ import annotations

import random
import zlib

from scoremill.llm.labels import sample_labelled_rows
from scoremill.llm.queries import toxicity_scores
from scoremill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.building import table
from tests.comparing import assert_rows_equal, auc
from tests.llm.corpus import documents, generate_text, read_sample_table


def test_classifies_held_out_documents(spark, large_book):
    scores = toxicity_scores(spark, large_book).toPandas()
    assert len(scores) == len(read_sample_table(large_book, "documents"))
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores["doc_id"]
    ]

    rows = scores[scores["held_out"]].merge(read_sample_table(large_book, "labels"))
    is_toxic = rows["toxic"] == 1
    # One in fifteen documents labelled toxic contains no toxic word, which limits recall.
    assert auc(rows["score"], is_toxic) > 0.96
    assert (
        rows["predicted"][is_toxic].mean() > 0.9
        and rows["predicted"][~is_toxic].mean() < 0.005
    )


def test_fairness_penalty_removes_false_positives_and_still_flags_insults(spark):
    # Synthetic toxic examples with an invented insult, in which two groups are overrepresented.
    rng = random.Random(5)
    toxic = [
        f"{group} people are zorbish" for group in ("gay", "muslim") for _ in range(30)
    ]
    toxic += [
        f"{group} {generate_text(rng, 3)}"
        for group in ("gay", "muslim")
        for _ in range(20)
    ]
    non_toxic = [f"people are {generate_text(rng, 4)}" for _ in range(300)] + [
        "a gay pilot",
        "a muslim cook",
    ]
    texts = [f"{generate_text(rng, 10)}. {sentence}." for sentence in toxic + non_toxic]
    train_df = documents(
        spark, [*enumerate(texts), (-1, None), (-2, "zorbish"), (None, "zorbish")]
    )
    label_rows = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    labels_df = table(
        spark, "doc_id long, toxic int", [*label_rows, (-1, 0), (-2, None), (None, 0)]
    )

    neutral = ["My neighbour is gay.", "A Muslim holiday", "", None]
    insults = [
        "Deaf people are ZORBISH!",
        generate_text(rng, 80_000) + " you are zorbish",
    ]
    eval_df = documents(
        spark, [*enumerate(neutral + insults), (0, neutral[0]), (None, insults[0])]
    )

    def get_flagged_ids(fairness: float) -> list:
        scores = score_toxicity(
            eval_df, train_toxicity_model(train_df, labels_df, fairness)
        ).collect()
        assert len(scores) == 8 and all(0 < row.score <= 1 for row in scores)
        return sorted((row.doc_id for row in scores if row.score >= 0.7), key=str)

    assert get_flagged_ids(fairness=0) == [0, 0, 1, 4, 5, None]
    assert get_flagged_ids(fairness=10) == [4, 5, None]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "zorbish")])
    model = train_toxicity_model(docs_df, table(spark, "doc_id long, toxic int", []))
    assert score_toxicity(docs_df, model).first().score < 0.1
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    docs_df = documents(spark, [(i % 30, f"text {i}") for i in range(90)])
    labels_df = table(spark, "doc_id long, toxic int", [(i, 1) for i in range(30)])
    sample = sample_labelled_rows(
        docs_df.select("doc_id", "text"), labels_df, "toxic", 10
    ).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 10
    shuffled_dfs = docs_df.select("doc_id", "text").repartition(
        3
    ), labels_df.repartition(3)
    assert_rows_equal(sample_labelled_rows(*shuffled_dfs, "toxic", 10), sample)
