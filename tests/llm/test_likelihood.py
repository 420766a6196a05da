"""Test that the masked model uses bidirectional context and sums normalized log-probabilities."""

import math
import random
from collections import Counter
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest

from marquee.llm import likelihood
from marquee.llm.likelihood import TrainingConfig, score_documents, train_masked_model
from marquee.llm.queries import document_likelihoods
from marquee.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import (
    index_by_id,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    split_words,
)
from tests.support import values

SHAPE = NetworkShape(inputs=6, classes=4, radius=2, embedding=3, hidden=5)


@pytest.fixture
def network() -> WindowNetwork:
    n_weights = sum(rows * columns for rows, columns in SHAPE.layers)
    return WindowNetwork(SHAPE, np.random.default_rng(0).normal(size=n_weights))


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic sentences whose middle word depends on both adjacent words."""
    pairs = ((rng.randrange(3), rng.randrange(3)) for _ in range(count))
    return [
        word for a, b in pairs for word in (f"left{a}", f"middle{a}{b}", f"right{b}")
    ]


def test_gradient_matches_finite_differences(network):
    inputs = np.array([0, 1, 2, 3, 1, 5, 4, 1])
    targets = np.array([1, -1, 3, 0])
    expected = []
    for index in range(len(network.weights)):
        step = np.eye(len(network.weights))[index] * 1e-6
        lower, upper = (
            WindowNetwork(SHAPE, network.weights + sign * step) for sign in (-1, 1)
        )
        loss_delta = lower.log_probabilities(inputs, targets) - upper.log_probabilities(
            inputs, targets
        )
        expected.append(loss_delta.mean() / 2e-6)
    assert network.gradient(inputs, targets) == pytest.approx(expected, abs=1e-5)


def test_masks_center_token_and_uses_bidirectional_context(network):
    def predict(*inputs: int) -> list[float]:
        return [
            network.log_probabilities(np.array(inputs), np.array([c]))[0]
            for c in range(4)
        ]

    assert np.exp(predict(1, 2, 3, 4, 5)).sum() == pytest.approx(1)
    assert predict(1, 2, 3, 4, 5) == predict(1, 2, 0, 4, 5)
    assert predict(0, 2, 3, 4, 5) != predict(1, 2, 3, 4, 5) != predict(1, 2, 3, 4, 0)


def test_holdout_sentences_have_lower_perplexity_than_shuffled(spark, monkeypatch):
    rng = random.Random(6)
    corpus_df = documents(
        spark, [" ".join(generate_sentences(rng, 600)) for _ in range(300)]
    )
    model = train_masked_model(corpus_df)
    holdout = [generate_sentences(rng, 50) for _ in range(10)]
    shuffled = [rng.sample(words, len(words)) for words in holdout]
    scores = index_by_id(
        score_documents(documents(spark, map(" ".join, holdout + shuffled)), model)
    )
    # With left context only, the lower bound on perplexity is 9 ** (1 / 3), about 2.08.
    assert max(scores[doc_id]["perplexity"] for doc_id in range(10)) < 1.3
    assert min(scores[doc_id]["perplexity"] for doc_id in range(10, 20)) > 15

    monkeypatch.setattr(likelihood, "_MERGED_AT_ONCE", 2)
    assert np.array_equal(train_masked_model(corpus_df).weights, model.weights)


@pytest.mark.parametrize("vocabulary", [0, 50, 10**6])
def test_untrained_scores_match_unigram_log_likelihood(spark, sample_texts, vocabulary):
    texts = [*list(sample_texts.values())[:40], "very long " * 100_000]
    counts = Counter(word for text in texts for word in split_words(text))
    docs_df = documents(spark, texts)
    model = train_masked_model(
        docs_df, replace(TrainingConfig(), vocabulary=vocabulary, epochs=0)
    )
    scores = index_by_id(score_documents(docs_df, model))
    for doc_id, text in enumerate(texts):
        total = counts.total() + 1
        expected = sum(math.log(counts[word] / total) for word in split_words(text))
        assert scores[doc_id]["log_likelihood"] == pytest.approx(expected, rel=1e-5)


def test_junk_sample_documents_have_higher_perplexity(spark, sample_dir, sample_texts):
    scores = index_by_id(document_likelihoods(spark, sample_dir))
    assert all(
        scores[doc_id]["n_tokens"] == len(split_words(text))
        for doc_id, text in sample_texts.items()
    )
    junk_perplexities = [
        scores[doc_id]["perplexity"]
        for doc_id, text in sample_texts.items()
        if "%%%" in text
    ]
    clean_perplexities = [
        scores[doc_id]["perplexity"]
        for doc_id, text in sample_texts.items()
        if "%%%" not in text
    ]
    assert mean(junk_perplexities) > 3 * mean(clean_perplexities)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "two words")
    empty_df = documents(spark, [])
    result_df = score_documents(docs_df, train_masked_model(docs_df))
    actual = values(
        result_df, "doc_id", "n_tokens", "log_likelihood < 0", "perplexity > 1"
    )
    assert actual == [
        (None, None, None, None),
        *((doc_id, 2, True, True) for doc_id in (1, 1, 2)),
        *((doc_id, 0, False, None) for doc_id in (3, 4)),
    ]
    assert preserves_conflicting_columns(result_df)
    assert score_documents(empty_df, train_masked_model(empty_df)).isEmpty()
