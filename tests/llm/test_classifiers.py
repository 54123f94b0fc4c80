"""Test the quality and toxicity models on held-out rows. The low-quality text, insults and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
)
from tests.support import values
from tickyard.llm.label_model import LabelModel
from tickyard.llm.learning import Network, fit_temperature, sigmoid
from tickyard.llm.quality_model import QualityModel, learn_word_vectors
from tickyard.llm.toxicity import ToxicityModel
from tickyard.llm.words import Words


def make_low_quality_text(seed: int) -> str:
    words = prose(seed).split()
    variants = [
        [f"{word}###" for word in words],
        words[:6] * 10,
        [f"{word.upper()}!!" for word in words],
    ]
    return " ".join(variants[seed % 3])


def make_text_with_keywords(seed: int, keywords: list[str], length: int = 60) -> str:
    return " ".join([prose(seed, length), *random.Random(seed).choices(keywords, k=4)])


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = Network.fit(features[:1500], labels[:1500], hidden=16, seed=0)
    assert (
        (network.probabilities(features[1500:]) > 0.5) == labels[1500:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we run fast"] * 10
    vectors = learn_word_vectors(create_documents_df(spark, list(enumerate(texts))))
    cat, dog, run = vectors.pooled(pa.array(["cat", "dog", "run"]))[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ run) < 0.5


def test_all_frequent_words_get_vectors_regardless_of_vocabulary_size(spark):
    words = [f"w{i:05}" for i in range(10_000)]
    contexts = ["the {} sleeps", "we {} fast"]
    text = " ".join(contexts[i % 2].format(word) for i, word in enumerate(words))
    docs = create_documents_df(spark, list(enumerate([text] * 10)))
    vectors = learn_word_vectors(docs).pooled(pa.array(words))[:, :64]
    assert (
        vectors[::2] @ vectors[0] == pytest.approx(1)
        and np.abs(vectors[1::2] @ vectors[0]).max() < 0.5
    )

    entries = QualityModel.fit(
        docs, create_labels_df(spark, []), vocabulary=100
    ).vectors.entries
    *frequent_ids, rare_id = entries.of(
        Words.between_spaces(pa.array([*words, "w99999"]))
    )
    assert len(set(frequent_ids)) == 100 and rare_id not in frequent_ids


def test_quality_model_trains_on_bounded_sample_and_scores_full_text(spark):
    rows = [
        (seed, make_low_quality_text(seed) if seed % 4 == 0 else prose(seed, 20 + seed))
        for seed in range(400)
    ]
    rows.append((400, " ".join([prose(400, 200), *[make_low_quality_text(0)] * 100])))
    labels_df = create_labels_df(
        spark,
        [(seed, int(seed % 4 != 0)) for seed in range(300)]
        + [(None, 1), (301, None), (777, 0)],
    )
    model = QualityModel.fit(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        labels_df,
        max_labelled_rows=200,
    )
    scores = values(
        model.score(create_documents_df(spark, rows[300:])), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if score < 0.5] == list(
        range(300, 401, 4)
    )
    [empty_text_score] = set(
        values(model.score(create_documents_df(spark, EDGE_CASE_ROWS[:3])), "score")
    )
    assert 0 <= empty_text_score <= 1


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.9, 0.85, 0.7])
    y_true = rng.random(50_000) < 0.3
    votes = y_true[:, None] == (rng.random((len(y_true), 6)) < accuracies)
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        1.0 * (patterns.mean(axis=1) > 0.5),
    )

    assert model.accuracies()[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations()[5, 6] > 0.95 and abs(model.correlations()[0, 1]) < 0.1
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean() + 0.02


def test_toxicity_model_learns_unknown_language_insults_from_labels(spark):
    insults = [f"grumbl{suffix}" for suffix in ("ak", "ik", "ox", "ut", "ep")]
    rows = [
        (seed, make_text_with_keywords(seed, insults) if seed % 8 == 0 else prose(seed))
        for seed in range(400)
    ]
    labels_df = create_labels_df(
        spark, [(seed, int(seed % 8 == 0)) for seed in range(150)]
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df
    )
    test_rows = [
        *rows[150:],
        (400, make_text_with_keywords(1, ["GRUMBLAZ!"], 50_000)),
        (401, prose(2, 50_000)),
        *EDGE_CASE_ROWS,
    ]
    flagged_df = model.score(create_documents_df(spark, test_rows)).filter(
        "score >= 0.3"
    )
    assert values(flagged_df, "doc_id") == list(range(152, 401, 8))


def test_toxicity_model_learns_words_cooccurring_with_known_insults_without_labels(
    spark,
):
    insults = ["idiot", "moron", "stupid", "pathetic", "zorblat", "zorblat"]
    rows = [
        (seed, make_text_with_keywords(seed, insults) if seed % 5 == 0 else prose(seed))
        for seed in range(500)
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, rows), create_labels_df(spark, [])
    )
    test_df = create_documents_df(
        spark,
        [
            (1, make_text_with_keywords(601, ["zorblat"])),
            (2, prose(602)),
            (3, "You stupid idiot"),
        ],
    )
    assert values(model.score(test_df).filter("score >= 0.3"), "doc_id") == [1, 3]
