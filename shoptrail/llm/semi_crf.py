"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling segments a text into typed entities and single non-entity tokens. Its score is the sum
of its entities' feature weights, plus a transition weight for each pair of adjacent entities.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm.blocks import TextBlock
from shoptrail.llm.pii_examples import Example
from shoptrail.llm.pii_patterns import Span
from shoptrail.llm.segment_features import (
    FEATURE_SLOTS,
    MAX_TOKENS,
    Segments,
    candidate_segments,
)

_LOG_ZERO = -1e9


class Entity(NamedTuple):
    """A typed segment with its token range ``[first, stop)``, score and byte range in the block."""

    stop: int
    first: int
    kind: int
    score: float
    start: int = 0
    end: int = 0


def viterbi_decode(entities: Sequence[Entity], transitions: np.ndarray) -> list[Entity]:
    """Run semi-Markov Viterbi on one text and return the best labelling's entities in order."""
    entities = sorted(entities)
    stops = [entity.stop for entity in entities]
    # best_ending[i] is the best (score, predecessor) of a labelling that ends with entity i.
    # best_prefix[n] is the best (score, last entity) of a labelling over the first n entities.
    best_ending, best_prefix = [], [(0.0, -1)]
    for index, entity in enumerate(entities):
        adjacent = range(
            bisect_left(stops, entity.first), bisect_left(stops, entity.first + 1)
        )
        via_adjacent = [
            (best_ending[i][0] + transitions[entities[i].kind, entity.kind], i)
            for i in adjacent
        ]
        score, predecessor = max([best_prefix[adjacent.start], *via_adjacent])
        best_ending.append((score + entity.score, predecessor))
        best_prefix.append(max(best_prefix[-1], (score + entity.score, index)))

    best_path, index = [], best_prefix[-1][1]
    while index >= 0:
        best_path.append(entities[index])
        index = best_ending[index][1]
    return best_path[::-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -60)).sum(axis=axis)
    ) + max_value.squeeze(axis)


def _forward_pass(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass over ``scores[stop, length - 1, text, kind]``.

    Returns ``(alpha_end, alpha_start, log_z)``. The first two hold, per token boundary, text and
    kind, the log weight of all partial labellings where an entity of that kind ends or starts,
    respectively, at the boundary. ``log_z`` is each text's log partition function.
    """
    alpha_end = np.full((len(scores), *scores.shape[2:]), _LOG_ZERO)
    alpha_start = np.zeros_like(alpha_end)
    log_z = np.zeros(scores.shape[2])
    for stop in range(1, len(scores)):
        max_len = min(stop, scores.shape[1])
        alpha_end[stop] = _logsumexp(
            alpha_start[stop - max_len : stop][::-1] + scores[stop, :max_len], 0
        )
        via_adjacent = _logsumexp(alpha_end[stop][:, :, None] + transitions, 1)
        alpha_start[stop] = np.logaddexp(log_z[:, None], via_adjacent)
        log_z = np.logaddexp(log_z, _logsumexp(alpha_end[stop], 1))
    return alpha_end, alpha_start, log_z


def forward_backward(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each typed segment's marginal probability and each transition's expected count."""
    text_ids = segments.text
    first = segments.first
    length = segments.length
    stop = first + length
    seq_len = stop.max()
    shape = seq_len + 1, MAX_TOKENS, text_ids.max() + 1, scores.shape[1]
    # The backward pass is the forward pass over the reversed texts.
    forward, backward = np.full((2, *shape), _LOG_ZERO)
    forward[stop, length - 1, text_ids] = backward[
        seq_len - first, length - 1, text_ids
    ] = scores
    alpha_end, alpha_start, log_z = _forward_pass(forward, transitions)
    beta_start, beta_end, _ = _forward_pass(backward, transitions.T)
    marginals = np.exp(
        alpha_start[first, text_ids]
        + scores
        + beta_end[seq_len - stop, text_ids]
        - log_z[text_ids, None]
    )
    transition_log_probs = (
        alpha_end[..., None]
        + transitions
        + beta_start[::-1, :, None, :]
        - log_z[:, None, None]
    )
    return marginals, np.exp(np.maximum(transition_log_probs, -60)).sum(axis=(0, 1))


@dataclass(frozen=True)
class SemiCrf:
    """A model with weights per feature slot and entity kind, and transitions between kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(self.weights[slots] for slots in segments.features.T)

    def label(self, block: TextBlock) -> dict[int, list[Span]]:
        """Predict entity spans, keyed by text index. Texts without entities are omitted."""
        # Safe to prune: dropping an entity that scores below this always improves the labelling.
        prune_threshold = -2 * max(self.transitions.max(), 0)
        candidates = defaultdict(list)
        for segments in candidate_segments(block):
            scores = self.scores(segments)
            rows, kinds = np.nonzero(scores > prune_threshold)
            first = segments.first[rows]
            text_ids = segments.text[rows]
            fields = first + segments.length[rows], first, kinds, scores[rows, kinds]
            fields += segments.start[rows], segments.end[rows]
            for text_id, *values in zip(
                text_ids.tolist(), *(field.tolist() for field in fields)
            ):
                candidates[text_id].append(Entity(*values))

        spans_by_text = {}
        for text_id, entities in candidates.items():
            if best_path := viterbi_decode(entities, self.transitions):
                start, end = block.offsets[text_id : text_id + 2]
                char_starts = start + np.flatnonzero(
                    block.data[start:end] & 0xC0 != 0x80
                )
                ranges = np.searchsorted(
                    char_starts, [(entity.start, entity.end) for entity in best_path]
                )
                spans_by_text[text_id] = [
                    Span(self.kinds[entity.kind], *bounds)
                    for entity, bounds in zip(best_path, ranges.tolist())
                ]
        return spans_by_text


def _observed_counts(
    segments: Segments,
    block: TextBlock,
    examples: Sequence[Example],
    kinds: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return gold label indicators per segment and kind, and the observed transition counts."""
    ranges = zip(segments.start.tolist(), segments.end.tolist())
    row_by_range = dict(zip(ranges, range(len(segments.start))))
    labels = np.zeros((len(row_by_range), len(kinds)))
    for offset, (text, spans) in zip(block.offsets.tolist(), examples):
        for kind, *bounds in spans:
            row = row_by_range.get(
                tuple(offset + len(text[:bound].encode()) for bound in bounds)
            )
            if row is not None:
                labels[row, kinds.index(kind)] = 1

    row, kind = np.nonzero(labels)
    text, first = segments.text[row], segments.first[row]
    stop = first + segments.length[row]
    is_adjacent = (text[1:] == text[:-1]) & (first[1:] == stop[:-1])
    transition_counts = np.zeros((len(kinds), len(kinds)))
    np.add.at(transition_counts, (kind[:-1][is_adjacent], kind[1:][is_adjacent]), 1)
    return labels, transition_counts


def train(
    examples: Sequence[Example],
    kinds: Sequence[str],
    batch_size: int = 64,
    learning_rate: float = 0.5,
) -> SemiCrf:
    """Maximise the likelihood of the labelled examples with one epoch of AdaGrad.

    A labelled span that is not a candidate segment cannot be learnt and is treated as a non-entity.
    """
    shape = FEATURE_SLOTS, len(kinds)
    model = SemiCrf(
        tuple(kinds), np.zeros(shape, np.float32), np.zeros((len(kinds), len(kinds)))
    )
    weight_grad_sq = np.ones(shape)
    transition_grad_sq = np.ones_like(model.transitions)
    for batch_start in range(0, len(examples), batch_size):
        batch = examples[batch_start : batch_start + batch_size]
        block = TextBlock.of(pa.array([text for text, _ in batch], pa.string()))
        parts = [
            vars(part).values() for part in candidate_segments(block) if len(part.text)
        ]
        if not parts:
            continue
        segments = Segments(*map(np.concatenate, zip(*parts)))
        labels, observed = _observed_counts(segments, block, batch, kinds)
        marginals, expected = forward_backward(
            segments, model.scores(segments), model.transitions
        )

        residuals = labels - marginals
        is_active = np.abs(residuals).max(axis=1) > 1e-4
        slots, inverse = np.unique(segments.features[is_active], return_inverse=True)
        gradient = np.zeros((len(slots), len(kinds)))
        np.add.at(
            gradient,
            inverse.reshape(-1, segments.features.shape[1]),
            residuals[is_active, None],
        )
        weight_grad_sq[slots] += gradient**2
        model.weights[slots] += (
            learning_rate * gradient / np.sqrt(weight_grad_sq[slots])
        )
        transition_grad_sq += (observed - expected) ** 2
        model.transitions[:] += (
            learning_rate * (observed - expected) / np.sqrt(transition_grad_sq)
        )
    return model
