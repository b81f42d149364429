"""Tests exact PII pattern matching, CRF inference against brute force, and selective redaction.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import pii, semi_crf
from shoptrail.llm.corpus_queries import personal_data, read_table
from shoptrail.llm.pii_examples import CUE_PHRASES, generate_synthetic_examples
from shoptrail.llm.pii_patterns import find_pattern_spans
from shoptrail.llm.segment_features import Segments, candidate_segments
from tests.llm.corpus import make_text_block, documents, edge_case_rows, prose


def reference_matches(text):
    """Return ``(kind, start, end)`` matches from a naive implementation of the PII patterns."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference():
    rng, kinds = random.Random(0), set()
    fragments = [
        *"a_@@..-+ (é٣",
        "1",
        "256",
        "007",
        "1.2",
        ".3.4",
        "b.c",
        "+49",
        "4242 4242",
        "42424242",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert list(find_pattern_spans(text)) == reference_matches(text), text
        kinds |= {span.kind for span in find_pattern_spans(text)}
    assert len(kinds) == 4


def enumerate_labellings(entities, start=0):
    yield []
    for entity in entities:
        if entity.first >= start:
            yield from (
                [entity, *rest] for rest in enumerate_labellings(entities, entity.stop)
            )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, stops = rng.permutation(list(itertools.combinations(range(7), 2)))[:12].T
    scores = rng.normal(0, 2, (12, 2))
    transitions = rng.normal(0, 2, (2, 2))
    entities = [
        semi_crf.Entity(stops[n], starts[n], kind, scores[n, kind], n)
        for n, kind in np.ndindex(12, 2)
    ]

    def get_transitions(path):
        return [
            (previous.kind, current.kind)
            for previous, current in itertools.pairwise(path)
            if previous.stop == current.first
        ]

    def score_path(path):
        return sum(entity.score for entity in path) + sum(
            transitions[pair] for pair in get_transitions(path)
        )

    all_paths = list(enumerate_labellings(entities))
    assert semi_crf.viterbi_decode(entities, transitions) == max(
        all_paths, key=score_path
    )

    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    normalizer = sum(math.exp(score_path(path)) for path in all_paths)
    for path in all_paths:
        for entity in path:
            marginals[entity.start, entity.kind] += (
                math.exp(score_path(path)) / normalizer
            )
        for pair in get_transitions(path):
            counts[pair] += math.exp(score_path(path)) / normalizer
    segments = Segments(
        np.zeros(12, int), starts, stops - starts, starts, stops, np.zeros((12, 0))
    )
    actual_marginals, actual_counts = semi_crf.forward_backward(
        segments, scores, transitions
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_counts, counts
    )


def test_model_predicts_spans_and_entity_types_on_unseen_sentences():
    examples = generate_synthetic_examples(2000, seed=1)
    labelled = pii.default_model().label(make_text_block(text for text, _ in examples))
    predicted = {(i, span) for i, spans in labelled.items() for span in spans}
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))
    unbatched = {
        i: pii.default_model().label(make_text_block([examples[i][0]])).get(0)
        for i in range(100)
    }
    assert unbatched == {i: labelled.get(i) for i in range(100)}


def test_plain_word_after_any_cue_phrase_is_candidate():
    for cue in CUE_PHRASES:
        [segments] = candidate_segments(make_text_block([f"{cue}plain"]))
        assert (len(cue), len(cue) + 5) in zip(segments.start, segments.end), cue


def test_redacts_secrets_without_digits_but_not_keywords_in_prose(spark):
    # These credentials are synthetic test data.
    templates = [
        "password={}",
        "passwd={}",
        'token = "{}"',
        "secret: {}",
        'api_key="{}"',
        "Bearer {}",
    ]
    expected = {
        f"it has {template.format(secret)} in it": f"it has {template.format('<SECRET>')} in it"
        for template in templates
        for secret in ("correcthorse", "BatteryStaple", "correct-horse-staple")
    }
    clean_texts = [
        "the password is long",
        "a token of thanks from the bearer of the secret garden key",
    ]
    expected |= dict(zip(clean_texts, clean_texts))
    docs = documents(spark, enumerate(expected))
    assert dict(docs.select("text", pii.redact_pii()).collect()) == expected


def test_redaction_replaces_only_pii(spark):
    long_text = prose(1, 40_000)
    expected_redactions = {
        "🎁 é write to ada.9@mail.example.org, or 10.0.0.255!": "🎁 é write to <EMAIL>, or <IP>!",
        "pay 4242 4242 4242 4242 or call (202) 555-0143 now": "pay <CARD> or call <PHONE> now",
        "ask Dr. Ada Example at 12 Sample Street today": "ask Dr. <PERSON> at <ADDRESS> today",
        "it has password=0f1e2d3c4b5a6978 in it": "it has password=<SECRET> in it",
        "it has 000-12-3456 in it": "it has <SSN> in it",
        "both at once +4222222222222": "both at once <PHONE>",
        f"{long_text} x@y.zz": f"{long_text} <EMAIL>",
    }
    clean_texts = [
        "Version 2.0 of 2019 costs 12.50 at 10:30",
        "9" * 20_000,
        "1 " * 20_000,
        "@" + "b" * 50_000,
    ]
    docs = documents(
        spark, [*enumerate([*expected_redactions, *clean_texts]), *edge_case_rows()]
    )
    rows = docs.select("text", pii.redact_pii(), pii.detect_pii_spans()).collect()
    assert len(rows) == docs.count()
    for text, redacted, spans in rows:
        assert redacted == expected_redactions.get(text, text)
        assert bool(spans) == (text in expected_redactions)
    assert rows[0][2] == [("email", 13, 35, True), ("ip", 40, 50, True)]
    assert documents(spark, []).select(pii.redact_pii()).collect() == []


def test_dataset_spans_include_all_pattern_matches_and_add_only_hex_strings(
    spark, medium_shop
):
    df = personal_data(spark, medium_shop).join(
        read_table(spark, medium_shop, "documents"), "doc_id"
    )
    extra_counts = Counter()
    for row in df.collect():
        matches = reference_matches(row.text)
        counts = Counter(kind for kind, *_ in matches)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [span for span in spans if span in matches] == matches
        for kind, start, end in set(spans) - set(matches):
            assert re.fullmatch("[0-9a-fA-F]{16,}", row.text[start:end])
            extra_counts[kind] += 1
    assert extra_counts["secret"] > 5
