"""Test that feature selection matches its definition and similarity tracks text overlap."""

import math
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import fingerprints
from shoptrail.llm.fingerprints import (
    Fingerprinter,
    digest_similarity,
    entropy_classes,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    edge_case_rows,
    prose,
)

CORPUS = [prose(seed, 400) for seed in range(30)]


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter.fit(documents(spark, enumerate(CORPUS)))


def test_rolling_entropy_matches_per_window_entropy():
    data = f"{prose(1, 80)}{'=' * 80}".encode() + bytes(range(200))
    window_counts = [
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    ]
    expected = [
        -1000 * sum(n / 64 * math.log(n / 64, 64) for n in counts)
        for counts in window_counts
    ]
    assert (
        np.abs(entropy_classes(np.frombuffer(data, np.uint8)) - expected).max() < 1.02
    )


def test_entropy_classes_are_ranked_by_corpus_frequency(fingerprinter):
    classes = np.concatenate(
        [entropy_classes(make_text_block([text]).data) for text in CORPUS]
    )
    counts = np.bincount(classes, minlength=1001)[100:]
    assert (np.diff(counts[np.argsort(fingerprinter.ranks[100:])]) >= 0).all()


@pytest.mark.parametrize("step", [100, 1 << 16])
def test_selects_features_that_meet_vote_threshold(fingerprinter, monkeypatch, step):
    monkeypatch.setattr(fingerprints, "_STEP", step)
    texts = [
        prose(1, 300),
        "short",
        "",
        "x" * 64,
        "ab " * 90,
        prose(2, 14),
        prose(3, 200),
    ]
    block, expected = make_text_block(texts), []
    for offset, text in zip(block.offsets, texts):
        ranks = fingerprinter.ranks[entropy_classes(make_text_block([text]).data)]
        windows = (
            range(max(start, 0), min(start + 64, len(ranks)))
            for start in range(-63, len(ranks))
        )
        votes = Counter(min(window, key=ranks.item) for window in windows if window)
        expected += sorted(
            offset + position for position, count in votes.items() if count >= 16
        )
    assert fingerprinter.feature_starts(block).tolist() == expected


def test_digest_is_independent_of_other_texts_in_block(fingerprinter):
    batch_digests = fingerprinter.digests(make_text_block(EDGE_CASE_TEXTS))
    assert batch_digests == [
        fingerprinter.digests(make_text_block([text]))[0] for text in EDGE_CASE_TEXTS
    ]
    assert [bool(digest) for digest in batch_digests] == [
        bool(text) for text in EDGE_CASE_TEXTS
    ]
    assert len(batch_digests[-1]) > 10 * fingerprints.FILTER_BITS // 8


@pytest.mark.parametrize("words", [1000, 20_000])
def test_similarity_decreases_as_more_text_is_replaced(fingerprinter, words):
    text = prose(50, words)
    replacement = prose(51, words)
    overlap_ratios = [1, 0.75, 0.5, 0.25, 0]
    cutoffs = [int(ratio * len(text)) for ratio in overlap_ratios]
    digests = fingerprinter.digests(
        make_text_block(
            text[:cutoff] + replacement[cutoff : len(text)] for cutoff in cutoffs
        )
    )
    similarities = [digest_similarity(digests[0], digest) for digest in digests]
    assert similarities == [digest_similarity(digest, digests[0]) for digest in digests]
    assert (
        similarities
        == sorted(set(similarities), reverse=True)
        == pytest.approx(overlap_ratios, abs=0.2)
    )
    assert similarities[0] == 1 and similarities[-1] < 0.02


def test_excerpt_has_high_similarity_to_source(fingerprinter):
    text = prose(52, 1200)
    assert (
        digest_similarity(
            *fingerprinter.digests(make_text_block([text, text[1501:4000]]))
        )
        > 0.8
    )


def test_fingerprint_handles_edge_case_rows_and_empty_corpus(spark):
    fingerprint = Fingerprinter.fit(documents(spark, [])).fingerprint
    docs = documents(spark, edge_case_rows())
    similarity_exprs = [
        fingerprint_similarity(fingerprint(), fingerprint(column))
        for column in ("text", "label")
    ]
    rows = docs.select("text", fingerprint(), *similarity_exprs).collect()
    assert [row[2:] for row in rows] == [(1.0, 0.0)] * len(edge_case_rows())
    assert (
        len({(row[0] or "", row[1]) for row in rows})
        == len({row[1] for row in rows})
        == 10
    )
