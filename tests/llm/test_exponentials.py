"""Test single-precision accuracy of the fast exp2 and softmax stability with extreme logits."""

import numpy as np
import pytest

from shoptrail.llm.exponentials import FACTOR, MAX_EXPONENT, rational_powers
from shoptrail.llm.window_network import WindowNetwork


def test_rational_powers_relative_error_is_within_tolerance():
    exponents = np.linspace(-MAX_EXPONENT, MAX_EXPONENT, 100_003, dtype=np.float32)
    expected = np.exp2(exponents.astype(float)) * FACTOR
    assert np.abs(rational_powers(exponents) / expected - 1).max() < 1e-6


@pytest.mark.parametrize("spread", [0.5, 60], ids=["moderate", "extreme"])
def test_log_probabilities_match_reference_softmax(spread):
    network = WindowNetwork(2, 8, 3, 16)
    rng = np.random.default_rng(0)
    weights = network.initial_weights(np.ones(64), 0)
    layers = network.layers(weights)
    for layer in (layers.groups, layers.members):
        layer[:] = rng.normal(0, spread, layer.shape)
    contexts = rng.integers(0, 65, (3000, 4))
    targets = rng.integers(0, 64, 3000)

    hidden = np.tanh(
        layers.embeddings[contexts].reshape(3000, -1).astype(float) @ layers.hidden
    )
    features = np.c_[hidden, np.ones(3000)]
    member_logits = np.einsum("nh,nhm->nm", features, layers.members[targets // 8])
    expected = sum(
        logits[np.arange(3000), labels] - np.logaddexp.reduce(logits, axis=1)
        for logits, labels in (
            (features @ layers.groups, targets // 8),
            (member_logits, targets % 8),
        )
    )
    actual = network.log_probabilities(weights, contexts, targets)
    assert actual == pytest.approx(expected, abs=1e-5 * spread)
    expected_gradient = network.gradient(weights.astype(float), contexts, targets)
    gradient = network.gradient(weights, contexts, targets)
    assert gradient == pytest.approx(
        expected_gradient, abs=1e-5 * np.abs(expected_gradient).max()
    )
