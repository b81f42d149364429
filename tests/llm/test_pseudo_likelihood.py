"""Tests the masked language model: normalization, bidirectional context and word order."""

import math
import random

import numpy as np
import pytest

from shoptrail.llm.corpus_queries import language_model_scores
from shoptrail.llm.pseudo_likelihood import (
    MaskedTrainingConfig,
    _hash_tokens,
    fit_language_model,
)
from shoptrail.llm.window_network import WindowNetwork
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import make_text_block, documents, edge_case_rows

NETWORK = WindowNetwork(group_size=8, embedding_size=8, hidden_size=16)
WORDS = [f"w{i}" for i in range(60)]


def make_sequential_text(seed, shuffled=False):
    """Generate text in which each word is followed by one of the next two in ``WORDS``."""
    rng = random.Random(seed)
    words = [
        WORDS[i % 60]
        for i in np.cumsum([rng.randrange(60), *rng.choices([1, 2], k=79)])
    ]
    return " ".join(rng.sample(words, len(words)) if shuffled else words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(seed, make_sequential_text(seed)) for seed in range(900)])
    return fit_language_model(
        docs, NETWORK, MaskedTrainingConfig(mask_rate=1, batch_size=64)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(NETWORK.initial_weights(np.ones(64), 0)))
    examples = rng.integers(0, 65, (50, 4)), rng.integers(0, 64, 50)
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        log_prob_minus, log_prob_plus = (
            NETWORK.log_probabilities(weights + sign * step, *examples).sum()
            for sign in (-1, 1)
        )
        assert NETWORK.gradient(weights, *examples) @ step == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-5
        )


def middle_token_probabilities(model, left, right):
    scores, offsets = model.token_scores(
        make_text_block(f"{left} {word} {right}" for word in WORDS)
    )
    return np.exp(scores[offsets[:-1] + len(left.split())])


def test_masked_token_distribution_sums_to_one_and_uses_bidirectional_context(model):
    assert middle_token_probabilities(model, "w3 w5", "w9 w11").sum() == pytest.approx(
        1, abs=0.01
    )
    assert middle_token_probabilities(model, "w3 w5", "w9 w11").argmax() == 7
    assert middle_token_probabilities(model, "w3 w5", "w7 w8").argmax() == 6
    assert middle_token_probabilities(model, "w6 w7", "w9 w11").argmax() == 8


def test_unseen_documents_have_lower_perplexity_than_shuffled_versions(spark, model):
    texts = [
        make_sequential_text(seed, shuffled)
        for shuffled in (False, True)
        for seed in range(5000, 5020)
    ]
    rows = to_sorted_tuples(model.score(documents(spark, enumerate(texts))))
    assert max(row[3] for row in rows[:20]) < 6 < 60 < min(row[3] for row in rows[20:])
    log_likelihoods = [
        model.token_scores(make_text_block([text]))[0].sum() for text in texts
    ]
    assert [row[2] for row in rows] == pytest.approx(log_likelihoods, rel=1e-5)


@pytest.mark.parametrize("taught", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_scoring_handles_edge_case_rows(spark, taught):
    trained = fit_language_model(
        documents(spark, taught),
        NETWORK,
        MaskedTrainingConfig(lexicon_size=100, stages=1),
    )
    scored = trained.score(documents(spark, edge_case_rows())).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in edge_case_rows()]
    assert [row[1:] for row in scored[:3]] == [(0, 0.0, None)] * 3
    assert all(
        row.log_likelihood < 0 and 1 < row.perplexity < math.inf for row in scored[3:]
    )
    assert trained.score(documents(spark, [])).collect() == []


def test_out_of_lexicon_words_are_scored_by_exact_counts(spark):
    """An untrained network predicts unigram frequencies, so scores depend only on word counts."""
    counts = {f"w{i}": 1 + i % 9 for i in range(400)}
    words = [word for word, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, " ".join(words[i::4])) for i, doc_id in enumerate([7, None, 7, None])
    ]
    docs = documents(spark, rows)
    untrained = fit_language_model(
        docs, NETWORK, MaskedTrainingConfig(lexicon_size=60, epochs=0)
    )

    expected = [
        [math.log(counts[word] / len(words)) for word in text.split()]
        for _, text in rows
    ]
    actual = [row.log_likelihood for row in untrained.score(docs).collect()]
    assert actual == pytest.approx([sum(log_probs) for log_probs in expected], rel=1e-4)
    assert untrained.token_scores(make_text_block([rows[0][1]]))[0] == pytest.approx(
        expected[0], abs=2e-3
    )


def test_scores_are_independent_of_lexicon_size(spark):
    docs = documents(spark, edge_case_rows())
    small_lexicon_df, full_lexicon_df = (
        fit_language_model(
            docs, NETWORK, MaskedTrainingConfig(lexicon_size=size, stages=1)
        ).score(docs)
        for size in (1, 100_000)
    )
    assert [row.log_likelihood for row in small_lexicon_df.collect()] == pytest.approx(
        [row.log_likelihood for row in full_lexicon_df.collect()], rel=1e-9
    )


def test_every_token_is_a_training_target_once_by_default(model):
    block = make_text_block(make_sequential_text(seed) for seed in range(100))
    batches = model.predictor._masked_batches(
        block, MaskedTrainingConfig(), np.random.default_rng(0)
    )
    targets = np.concatenate([batch_targets for _, batch_targets in batches])
    assert sorted(targets) == sorted(
        model.predictor.lexicon.look_up(_hash_tokens(block)[0])[0]
    )


def test_all_dataset_documents_are_scored(spark, small_shop):
    assert (
        language_model_scores(spark, small_shop).filter("perplexity > 1").count() == 200
    )
