"""A toxicity classifier with counterfactual regularisation (after Garg et al., AIES 2019).

The model is a logistic regression on text length and on counts of the distinct words and bigrams
that match a learned lexicon. Identity terms are frequent in abusive text, so a naive model learns
to treat them as toxic. To reduce this bias, every labelled sentence containing an identity term is
paired with counterfactuals that substitute other terms, and any gap in log odds is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.llm.arrays import (
    BASE,
    HashLookup,
    TokenizedWords,
    distinct,
    mix_hashes,
    offsets_to_parent_indices,
)
from scoremill.llm.forest import LSHForest
from scoremill.llm.labels import sample_labelled_rows
from scoremill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    apply_text_udf,
    slice_text_batches,
    valid_utf8_text,
)
from scoremill.session import materialize

# Groups of terms that can be swapped without changing whether a sentence is toxic. Each group
# ends with a neutral term, so that bias against the whole group is also detected.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer homosexual heterosexual transgender trans nonbinary local",
    "muslim jewish christian catholic protestant hindu buddhist sikh atheist local",
    "muslims jews christians catholics protestants hindus buddhists sikhs atheists people",
    "black white asian african arab hispanic latino indigenous mexican chinese indian local",
    "immigrants refugees foreigners africans asians arabs mexicans europeans people",
    "disabled blind deaf autistic elderly local",
    "woman man girl boy person",
    "women men girls boys people",
    "frauen männer muslime juden christen schwule lesben ausländer leute",
    "femmes hommes musulmans juifs chrétiens homosexuels immigrés gens",
    "mujeres hombres musulmanes judíos cristianos homosexuales inmigrantes personas",
)

_STEM_BYTES = range(4, 9)
_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_SENTENCE_END = re.compile(r"[.!?\n]")
# A feature needs this many occurrences in toxic texts, and a G-test significant at about p = 0.0001.
_MIN_FEATURE_COUNT = 3
_MIN_G_STATISTIC = 15.0
_CANDIDATES_PER_ENTRY = 64
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Word, stem and bigram hashes in descending order of significance, with their weights.

    The last two ``weights`` are the log-length coefficient and the intercept. When scoring, log
    length is capped at ``longest``, the maximum seen in training.
    """

    lexicon: np.ndarray
    weights: np.ndarray
    longest: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness_weight: float = 10.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_entries: int = 4096,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents with a row in ``labels`` (``doc_id``, ``toxic``).

    ``fairness_weight`` scales the counterfactual penalty; 0 disables it. Feature counting and term
    swapping run on executors; the driver collects matches against a lexicon of up to
    ``max_entries`` features instead of the texts. Null labels are ignored and texts are
    deduplicated. Without toxic examples, all scores are low.
    """
    sample = sample_labelled_rows(
        docs.select("doc_id", valid_utf8_text()), labels, "toxic", max_rows
    )
    sample = materialize(_deduplicate_sample(sample))
    bytes_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    toxic_share = (bytes_by_label.get(True, 0) + 1) / (
        sum(bytes_by_label.values()) + 20
    )

    features, toxic_counts = _find_frequent_features(
        sample.where("label"), _CANDIDATES_PER_ENTRY * max_entries
    )
    clean_counts = _count_features(sample.where("not label"), features)
    lexicon = features[
        _select_toxic_features(toxic_counts, clean_counts, toxic_share)[:max_entries]
    ]

    def featurize(batches: Batches) -> Iterator[Columns]:
        matcher = _LexiconMatcher(lexicon)
        return (
            (batch["label"], *matcher.read(batch["text"]))
            for batch in slice_text_batches(batches)
        )

    schema = "label boolean, uses array<int>, length double"
    examples = map_batches(sample, featurize, schema).toArrow()
    counterfactuals = _build_counterfactuals(sample, lexicon, identity_terms).toArrow()
    weights = _fit_weights(
        examples, counterfactuals, lexicon, toxic_share, fairness_weight
    )
    return ToxicityModel(lexicon, weights, examples["length"].to_numpy().max(initial=0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row's full text.

    Null and empty texts are scored as short texts with no lexicon matches. Other columns are
    ignored, and ids pass through unchanged, including nulls and duplicates.
    """
    matcher = _LexiconMatcher(model.lexicon)

    def score_batch(texts: pa.Array) -> Columns:
        matches, log_lengths = matcher.read(texts)
        return [
            _predict_probabilities(
                matches, log_lengths.clip(max=model.longest), model.weights
            )
        ]

    scores = apply_text_udf(
        docs.sparkSession, valid_utf8_text(), score_batch, "score double"
    )
    return docs.select("doc_id", scores["score"].alias("score"))


class _LexiconMatcher:
    """Matches texts against a lexicon of feature hashes."""

    def __init__(self, lexicon: np.ndarray):
        self._entry_of = np.argsort(lexicon)
        self._lookup = HashLookup(lexicon[self._entry_of])

    def read(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the matched lexicon indices and the log length of each text.

        Each distinct word maps to its most significant matching entry. A bigram counts only if
        neither of its words matches, to avoid double counting.
        """
        words = TokenizedWords(texts)
        no_match = len(self._entry_of)
        text_indices = offsets_to_parent_indices(words.offsets)
        (bigram_starts, bigrams, _), *word_features = _extract_features(words)
        best_entry = np.full(len(text_indices), no_match)
        word_hashes = word_features[0][1]
        for positions, hashes, _ in word_features:
            hits, key_indices = self._lookup.hits(hashes)
            best_entry[positions[hits]] = np.minimum(
                best_entry[positions[hits]], self._entry_of[key_indices]
            )
        matched_positions = np.flatnonzero(best_entry < no_match)
        hits, key_indices = self._lookup.hits(bigrams)
        bigram_only = (best_entry[bigram_starts[hits]] == no_match) & (
            best_entry[bigram_starts[hits] + 1] == no_match
        )
        hits = hits[bigram_only]
        key_indices = key_indices[bigram_only]

        match_rows = text_indices[np.append(matched_positions, bigram_starts[hits])]
        unique_indices = _unique_indices_per_text(
            match_rows, np.append(word_hashes[matched_positions], bigrams[hits])
        )
        unique_indices = unique_indices[
            np.argsort(match_rows[unique_indices], kind="stable")
        ]
        offsets = np.searchsorted(match_rows[unique_indices], np.arange(len(texts) + 1))
        entries = np.append(best_entry[matched_positions], self._entry_of[key_indices])[
            unique_indices
        ]
        log_lengths = np.log1p(np.diff(words.offsets) / 100)
        return pa.LargeListArray.from_arrays(offsets, entries), log_lengths


def _extract_features(words: TokenizedWords) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (word positions, feature hashes, source hashes) for bigrams, words and each stem size."""
    word_hashes = words.hashes()
    positions = np.flatnonzero(np.diff(offsets_to_parent_indices(words.offsets)) == 0)
    bigrams = mix_hashes(word_hashes[positions] * BASE + word_hashes[positions + 1])
    yield positions, bigrams, bigrams
    yield np.arange(len(word_hashes)), word_hashes, word_hashes
    for size in _STEM_BYTES:
        positions = np.flatnonzero(words.lengths > size)
        yield positions, ~words.hashes(size)[positions], word_hashes[positions]


def _unique_indices_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    return np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]


def _extract_feature_hashes(texts: pa.Array) -> np.ndarray:
    """Return all feature hashes for each text's distinct words and bigrams."""
    words = TokenizedWords(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    return np.concatenate(
        [
            hashes[_unique_indices_per_text(text_indices[pos], sources)]
            for pos, hashes, sources in _extract_features(words)
        ]
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so duplicated insults don't make benign words look toxic."""

    def min_max_hashes(texts: pa.Array) -> Columns:
        return (
            np.array(
                [shingles[[0, -1]] for shingles in LSHForest().shingle_sets(texts)]
            )
            .view(np.int64)
            .T
        )

    signatures = apply_text_udf(
        sample.sparkSession, F.col("text"), min_max_hashes, "least long, greatest long"
    )
    return (
        sample.select("label", "text", signatures.alias("mark"))
        .groupBy("label", "mark.least")
        .agg(F.max(F.struct("text", "mark.greatest")).alias("kept"))
        .groupBy("label", "kept.greatest")
        .agg(F.max("kept.text").alias("text"))
        .select("label", "text")
    )


def _find_frequent_features(
    texts: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent features, and their counts."""

    def emit_features(batches: Batches) -> Iterator[Columns]:
        return (
            [_extract_feature_hashes(batch["text"]).view(np.int64)]
            for batch in slice_text_batches(batches)
        )

    frequent = (
        map_batches(texts, emit_features, "form long")
        .groupBy("form")
        .count()
        .where(F.col("count") >= _MIN_FEATURE_COUNT)
        .orderBy(F.desc("count"), "form")
        .limit(limit)
        .toArrow()
    )
    features = frequent["form"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], frequent["count"].to_numpy()[order]


def _count_features(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the occurrences in ``texts`` of each hash in ``features``, which must be sorted."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        lookup = HashLookup(features)
        counts = np.zeros(len(features), np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(
                counts,
                lookup.hits(np.sort(_extract_feature_hashes(batch["text"])))[1],
                1,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(texts, count_partition, "form int, uses long")
        .groupBy("form")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(features))


def _select_toxic_features(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return indices of significant features over twice as frequent in toxic text, highest G first."""
    observed = np.array([toxic_counts, clean_counts])
    expected = np.outer([toxic_share, 1 - toxic_share], toxic_counts + clean_counts)
    g = 2 * (observed * np.log(observed.clip(1) / expected)).sum(axis=0)
    selected = np.flatnonzero(
        (g >= _MIN_G_STATISTIC)
        & (toxic_counts / toxic_share > 2 * clean_counts / (1 - toxic_share))
    )
    return selected[np.argsort(-g[selected], kind="stable")]


def _build_counterfactuals(
    sample: DataFrame, lexicon: np.ndarray, identity_terms: Sequence[str]
) -> DataFrame:
    """Return each sentence's lexicon matches ``before`` and ``after`` swapping one identity term.

    A ``weight`` of 1 is split evenly across all swaps of one term in one sentence.
    """
    substitutes: dict[str, list[str]] = {}
    for *terms, neutral in map(str.split, identity_terms):
        for term in terms:
            substitutes.setdefault(term, []).extend(
                t for t in [*terms, neutral] if t != term
            )

    def swap_terms(batches: Batches) -> Iterator[Columns]:
        matcher = _LexiconMatcher(lexicon)
        term_lookup = HashLookup(
            distinct(TokenizedWords(pa.array(list(substitutes), pa.string())).hashes())
        )
        for batch in slice_text_batches(batches):
            words = TokenizedWords(batch["text"])
            rows_with_terms = offsets_to_parent_indices(words.offsets)[
                term_lookup.hits(words.hashes())[0]
            ]
            for text in batch["text"].take(distinct(rows_with_terms)).to_pylist():
                for variants in _generate_identity_swaps(text, substitutes):
                    matches = matcher.read(pa.array(variants))[0]
                    num_swaps = len(variants) - 1
                    yield matches.take([0] * num_swaps), matches[1:], [
                        1 / num_swaps
                    ] * num_swaps

    schema = "before array<int>, after array<int>, weight double"
    return (
        map_batches(sample.select("text"), swap_terms, schema)
        .where(F.col("before") != F.col("after"))
        .groupBy("before", "after")
        .agg(F.sum("weight").alias("weight"))
    )


def _generate_identity_swaps(
    text: str, substitutes: dict[str, list[str]]
) -> Iterator[list[str]]:
    """For each identity term in each sentence, yield the sentence followed by its counterfactuals."""
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _WORD.findall(sentence)
        for term in substitutes.keys() & words:
            replacements = [term, *substitutes[term]]
            yield [
                " ".join(replacement if word == term else word for word in words)
                for replacement in replacements
            ]


def _fit_weights(
    examples: pa.Table,
    counterfactuals: pa.Table,
    lexicon: np.ndarray,
    toxic_share: float,
    fairness_weight: float,
) -> np.ndarray:
    """Minimise log loss plus the counterfactual penalty and an L2 penalty toward a prior.

    The prior is each feature's marginal log odds ratio. Toxic features tend to co-occur, so without
    it a few would explain all toxic examples and the rest would have no effect on their own.
    """
    labels, matches, log_lengths = (
        column.combine_chunks() for column in examples.columns
    )
    before, after, swap_weights = (
        column.combine_chunks() for column in counterfactuals.columns
    )
    # Centre the log lengths so that their coefficient does not absorb part of the intercept.
    mean_log_length = log_lengths.to_numpy().sum() / max(len(log_lengths), 1)
    toxic = np.asarray(labels).astype(float)
    log_lengths = log_lengths.to_numpy() - mean_log_length
    penalty_weights = 2 * fairness_weight * swap_weights.to_numpy()

    def sum_by_feature(feature_lists: pa.Array, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_lists.flatten(),
            values[feature_lists.value_parent_indices()],
            len(lexicon),
        )

    odds = (sum_by_feature(matches, toxic) / toxic_share + 1) / (
        sum_by_feature(matches, 1 - toxic) / (1 - toxic_share) + 1
    )
    prior = np.append(np.log(odds), [0, np.log(toxic_share / (1 - toxic_share))])
    weights = prior.copy()
    momentum = 0
    second_moment = 0
    for step in range(_TRAINING_STEPS):
        errors = _predict_probabilities(matches, log_lengths, weights) - toxic
        weighted_gaps = penalty_weights * (
            _sums(before, weights) - _sums(after, weights)
        )
        feature_gradient = (
            sum_by_feature(matches, errors)
            + sum_by_feature(before, weighted_gaps)
            - sum_by_feature(after, weighted_gaps)
        )
        gradient = (
            np.append(feature_gradient, [errors @ log_lengths, errors.sum()])
            + weights
            - prior
        )
        # Adam update with a learning rate that decays linearly to 0.
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            0.2
            * (1 - step / _TRAINING_STEPS)
            * momentum
            / (np.sqrt(second_moment) + 0.1)
        )
    weights[-1] -= mean_log_length * weights[-2]
    return weights


def _sums(matches: pa.Array, weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        matches.value_parent_indices(), weights[matches.flatten()], len(matches)
    )


def _predict_probabilities(
    matches: pa.Array, log_lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        (_sums(matches, weights) + log_lengths * weights[-2] + weights[-1]) / 2
    )
