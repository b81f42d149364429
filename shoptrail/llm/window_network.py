"""A network that predicts a masked token from the tokens on both sides of it.

It uses a two-level hierarchical softmax (group, then unit within the group), so a prediction costs
O(sqrt(vocabulary size)). All weights are stored in one flat array, so they are easy to average.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from shoptrail.llm.exponentials import FACTOR, MAX_EXPONENT, scaled_powers

_LOG2_E = math.log2(math.e)
_TOKENS_PER_STEP = 1024


class Layers(NamedTuple):
    """Per-layer views into a flat array of weights or gradients.

    The last row of ``groups``, and of each group's ``members``, holds the biases.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    groups: np.ndarray
    members: np.ndarray


def _logits_are_bounded(*layers: np.ndarray) -> bool:
    """Check whether the weights guarantee in-range logits, given activations in [-1, 1]."""
    return all(
        np.abs(layer).sum(axis=-2).max() * _LOG2_E < MAX_EXPONENT for layer in layers
    )


def _identity(logits: np.ndarray) -> np.ndarray:
    return logits


def _stabilise_logits(logits: np.ndarray) -> np.ndarray:
    """Shift, in place, only the rows that would overflow or underflow when exponentiated."""
    if logits.max() > MAX_EXPONENT or logits.min() < -MAX_EXPONENT:
        out_of_range = np.abs(logits).max(axis=1) > MAX_EXPONENT
        rows = logits[out_of_range]
        logits[out_of_range] = rows - rows.max(axis=1, keepdims=True)
        return np.maximum(logits, -MAX_EXPONENT)
    return logits


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    exp_logits = scaled_powers(logits)
    return exp_logits, exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)


def _flat_indices(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.arange(0, logits.size, logits.shape[1]) + targets


def _target_log_probabilities(
    logits: np.ndarray, stable_logits: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each row's target. Overwrites ``stable_logits``."""
    target_logits = logits.take(_flat_indices(logits, targets))
    return target_logits / _LOG2_E - np.log(_softmax_terms(stable_logits)[1] / FACTOR)


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return softmax minus the one-hot targets. Overwrites ``logits``, which must be in range."""
    grad, row_sums = _softmax_terms(logits)
    grad *= np.reciprocal(row_sums)[:, None]
    grad.reshape(-1)[_flat_indices(logits, targets)] -= 1
    return grad


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``table`` at possibly repeated indices.

    Rows of even width are viewed as complex numbers to add two elements at a time.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(indices, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), rows.ravel())


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: ``radius`` tokens on each side and ``group_size`` squared units."""

    radius: int = 2
    group_size: int = 64
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def units(self) -> int:
        """The vocabulary size, which is also the padding id used at text boundaries."""
        return self.group_size**2

    def _shapes(self) -> list[tuple[int, ...]]:
        group_size = self.group_size
        hidden_size = self.hidden_size
        return [
            (self.units + 1, self.embedding_size),
            (2 * self.radius * self.embedding_size, hidden_size),
            (hidden_size,),
            (hidden_size + 1, group_size),
            (group_size, hidden_size + 1, group_size),
        ]

    def layers(self, weights: np.ndarray) -> Layers:
        """Split a flat array into per-layer views."""
        shapes = self._shapes()
        offsets = [0, *accumulate(map(math.prod, shapes))]
        parts = (weights[start:end] for start, end in zip(offsets, offsets[1:]))
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial_weights(self, unit_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict smoothed unigram frequencies, regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = unit_counts.reshape(self.group_size, self.group_size) + 0.01
        layers.groups[-1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def _runs(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        """Return ``(group, slice)`` for each group present in the sorted targets."""
        bounds = np.searchsorted(
            targets, self.group_size * np.arange(self.group_size + 1)
        ).tolist()
        return [
            (group, slice(start, end))
            for group, (start, end) in enumerate(zip(bounds, bounds[1:]))
            if start < end
        ]

    def _forward(
        self, layers: Layers, preactivations: np.ndarray, runs: list[tuple[int, slice]]
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations, the features, and the base-2 group and member logits.

        The features are the hidden activations and a constant 1 for the bias, times ``_LOG2_E``.
        """
        hidden = np.tanh(preactivations, out=preactivations)
        features = np.empty((len(hidden), self.hidden_size + 1), hidden.dtype)
        features[:, :-1], features[:, -1] = hidden, 1
        features *= _LOG2_E
        group_logits = features @ layers.groups
        member_logits = np.empty_like(group_logits)
        for group, rows in runs:
            features[rows].dot(layers.members[group], member_logits[rows])
        return hidden, features, group_logits, member_logits

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target unit, given its row of context units."""
        order = np.argsort(targets, kind="stable")
        contexts, targets = contexts.take(order, axis=0), targets[order]
        layers = self.layers(weights)
        log_probs = np.empty(len(targets))
        groups, members = np.divmod(targets, self.group_size)
        stabilise = (
            _identity
            if _logits_are_bounded(layers.groups, layers.members)
            else _stabilise_logits
        )
        # Precompute each unit's contribution to the hidden layer for every window position.
        projections = layers.embeddings @ layers.hidden.reshape(
            2 * self.radius, -1, self.hidden_size
        )
        projections[0] += layers.hidden_bias
        for start in range(0, len(targets), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            preactivations, *rest = (
                table.take(units, 0)
                for table, units in zip(projections, contexts[batch].T)
            )
            for projection in rest:
                preactivations += projection
            *_, group_logits, member_logits = self._forward(
                layers, preactivations, self._runs(targets[batch])
            )
            group_log_probs = _target_log_probabilities(
                group_logits, stabilise(group_logits), groups[batch]
            )
            member_log_probs = _target_log_probabilities(
                member_logits, stabilise(member_logits), members[batch]
            )
            log_probs[order[batch]] = group_log_probs + member_log_probs
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood as a flat array."""
        order = np.argsort(targets, kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        gradient = np.zeros(len(weights), weights.dtype)
        runs = self._runs(targets)
        layers = self.layers(weights)
        grads = self.layers(gradient)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        preactivations = inputs @ layers.hidden
        preactivations += layers.hidden_bias
        hidden, features, group_logits, member_logits = self._forward(
            layers, preactivations, runs
        )
        groups, members = np.divmod(targets, self.group_size)
        features *= 1 / _LOG2_E

        grad_logits = _cross_entropy_gradient(_stabilise_logits(member_logits), members)
        grad_hidden = np.empty_like(hidden)
        member_weights_t = layers.members[:, :-1].transpose(0, 2, 1)
        for group, rows in runs:
            grad_rows = grad_logits[rows]
            features[rows].T.dot(grad_rows, grads.members[group])
            grad_rows.dot(member_weights_t[group], grad_hidden[rows])
        stabilise = (
            _identity if _logits_are_bounded(layers.groups) else _stabilise_logits
        )
        grad_logits = _cross_entropy_gradient(stabilise(group_logits), groups)
        grads.groups[:] = features.T @ grad_logits
        grad_hidden += grad_logits @ layers.groups[:-1].T

        hidden *= hidden
        grad_hidden *= np.subtract(1, hidden, out=hidden)
        grads.hidden[:] = inputs.T @ grad_hidden
        grads.hidden_bias[:] = (
            np.ones(len(grad_hidden), grad_hidden.dtype) @ grad_hidden
        )
        _scatter_add_rows(grads.embeddings, contexts, grad_hidden @ layers.hidden.T)
        return gradient
