"""Similarity digests from statistically improbable features (based on Roussev, 2010).

Each 64-byte sliding window is ranked by how rare its entropy is in the corpus. Windows that are the
rarest in many neighbourhoods are selected as features and inserted into a chain of Bloom filters.
Selection depends only on nearby bytes, so a passage's features are independent of its position.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.tables import ARRAY_SLICES_SCHEMA, array_slices, sum_arrays

WINDOW = 64
MIN_VOTES = 16
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Windows below this entropy class, such as separator lines and padding, are rare but uninformative.
_WEAK_CLASSES = 100
# Overlap only counts beyond this many standard deviations above that of unrelated filters.
_NOISE_MARGIN = 3
# Windows per chunk, sized so that the working arrays fit in the CPU cache.
_STEP = 1 << 16

# Change in window entropy per additional occurrence of a byte, in 1/1024 of a class. Fixed-point
# arithmetic keeps the cumulative sum exact, so a window's class does not depend on preceding bytes.
_SHARES = np.arange(1, WINDOW + 1) / WINDOW
_ENTROPY_TERMS = np.rint(
    -_SHARES * np.log(_SHARES) / np.log(WINDOW) * (ENTROPY_CLASSES - 1) * 1024
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS, prepend=0).astype(np.int32)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return each window's entropy class, from 0 (all bytes equal) to 1000 (all bytes distinct)."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int32)
    matches_after, matches_before = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_after[:-lag] += is_match
        matches_before[lag:] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> 10


def _entropy_classes_in_range(block: TextBlock, start: int, stop: int) -> np.ndarray:
    """Classify windows starting in ``[start, stop)``, using -1 for those not within one text."""
    classes = np.full(stop - start, -1, np.int32)
    data_start = max(start, 0)
    computed = entropy_classes(block.data[data_start : stop + WINDOW - 1])
    classes[data_start - start : data_start - start + len(computed)] = computed
    ends = block.offsets[slice(*np.searchsorted(block.offsets, [start, stop + WINDOW]))]
    invalid_starts = (ends[:, None] - start - np.arange(1, WINDOW)).ravel()
    classes[invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(classes))]] = (
        -1
    )
    return classes


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests using a rarest-first ranking of entropy classes.

    Digests are only comparable if they were built with the same ranking.
    """

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Fingerprinter":
        """Rank entropy classes by frequency over all corpus windows, breaking ties by class."""

        def count_classes(
            text_blocks: Iterable[tuple[pa.Array, TextBlock]],
        ) -> Iterator[Columns]:
            counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
            for _, block in text_blocks:
                for start in range(0, len(block.data), _STEP):
                    classes = _entropy_classes_in_range(block, start, start + _STEP)
                    counts += np.bincount(classes + 1, minlength=len(counts))
            yield array_slices(counts[1:])

        partial_counts = blocks.scan_blocks(docs, count_classes, ARRAY_SLICES_SCHEMA)
        counts = sum_arrays(partial_counts, [ENTROPY_CLASSES], np.int64)
        counts[:_WEAK_CLASSES] = np.inf
        return cls(np.argsort(np.argsort(counts, kind="stable")))

    def feature_starts(self, block: TextBlock) -> np.ndarray:
        """Return the start offsets of the windows selected as features.

        A feature has the leftmost minimum rank in at least ``MIN_VOTES`` runs of 64 windows.
        """
        rank_keys = np.append(self.ranks, ENTROPY_CLASSES).astype(np.int32) << 20
        margin = WINDOW - 1
        feature_offsets = [np.zeros(0, np.int64)]
        for start in range(0, len(block.data), _STEP):
            size = min(_STEP, len(block.data) - start)
            classes = _entropy_classes_in_range(
                block, start - margin, start + size + margin
            )
            rolling_min = rank_keys[classes] | np.arange(len(classes), dtype=np.int32)
            for width in 1 << np.arange(margin.bit_length()):
                rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
            # A window's votes come from consecutive runs, so comparing the first and last of
            # MIN_VOTES runs is sufficient.
            shifted_min = rolling_min[MIN_VOTES - 1 :]
            selected = (
                shifted_min[shifted_min == rolling_min[: len(shifted_min)]]
                & (1 << 20) - 1
            )
            selected = selected[np.diff(selected, prepend=-1) > 0]
            selected = selected[
                (selected >= margin)
                & (selected < margin + size)
                & (classes[selected] >= 0)
            ]
            feature_offsets.append(selected.astype(np.int64) + start - margin)
        return np.concatenate(feature_offsets)

    def digests(self, block: TextBlock) -> list[bytes]:
        """Build a Bloom filter chain for each text, inserting its distinct features in order."""
        sizes = np.diff(block.offsets)
        short_text_starts = block.offsets[:-1][(sizes > 0) & (sizes < WINDOW)]
        starts = np.sort(
            np.concatenate([self.feature_starts(block), short_text_starts])
        )
        text_ids = np.searchsorted(block.offsets, starts, "right") - 1
        hashes = block.hashes(
            starts, np.minimum(starts + WINDOW, block.offsets[text_ids + 1])
        )
        is_new = ~pd.Index(hashes + blocks.splitmix64(text_ids)).duplicated()
        text_ids = text_ids[is_new]
        hashes = hashes[is_new]

        counts = np.bincount(text_ids, minlength=len(block))
        offsets = blocks.counts_to_offsets(-(-counts // FEATURES_PER_FILTER))
        filter_ids = (
            offsets[text_ids]
            + blocks.positions_within_runs(counts) // FEATURES_PER_FILTER
        )
        filters = np.zeros((offsets[-1], FILTER_BITS // 8), np.uint8)
        for _ in range(BITS_PER_FEATURE):
            hashes, bits = np.divmod(hashes, np.uint64(FILTER_BITS))
            np.bitwise_or.at(
                filters, (filter_ids, bits // 8), (1 << bits % 8).astype(np.uint8)
            )
        return [
            filters[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
        ]

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a binary digest of the full text, with about one Bloom filter per 9 kB.

        Text shorter than a window is a single feature. Null or empty text gives an empty digest.
        """
        return blocks.map_text_column(text, self.digests, "binary")


def digest_similarity(left: bytes, right: bytes) -> float:
    """Score containment of the smaller digest in the larger from 0 to 1; equal digests score 1.

    Each filter in the smaller digest is scored against its best match, normalized between chance
    overlap and the maximum possible overlap. Filters with more bits set carry more weight.
    """
    if left == right or not (left and right):
        return float(left == right)
    chains = [
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in sorted((left, right))
    ]
    weighted = [
        (chain, np.bitwise_count(chain).sum(axis=1, dtype=float)) for chain in chains
    ]
    (query, query_bits), (target, target_bits) = sorted(
        weighted, key=lambda pair: pair[1].sum()
    )

    matched_bits = 0.0
    for query_filter, n_bits in zip(query, query_bits):
        overlap = np.bitwise_count(query_filter & target).sum(axis=1)
        max_overlap = np.minimum(n_bits, target_bits)
        expected = n_bits * target_bits / FILTER_BITS
        noise = np.minimum(
            expected + _NOISE_MARGIN * np.sqrt(expected), max_overlap - 0.5
        )
        # Matching a nearly empty final filter contributes at most that filter's set bit count.
        matched_bits += max(
            ((overlap - noise) / (max_overlap - noise) * max_overlap).max(), 0.0
        )
    return float(matched_bits / query_bits.sum())


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply ``digest_similarity`` to two fingerprint columns, treating nulls as empty digests."""

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [digest_similarity(a or b"", b or b"") for a, b in pairs], pa.float64()
        )

    return arrow_udf(compare, "double")(left, right)
