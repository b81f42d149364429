"""PII detection and redaction using validated patterns, plus a semi-Markov CRF for other spans.

Both operations are column functions over a single text column. They leave other columns unchanged,
need no shuffle, and return the same result for duplicate rows.
"""

import functools

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from shoptrail.llm import pii_examples, semi_crf
from shoptrail.llm.blocks import TextBlock, map_text_column
from shoptrail.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from shoptrail.llm.segment_features import find_digits_and_at_signs
from shoptrail.llm.semi_crf import SemiCrf

SPANS_SCHEMA = "array<struct<kind string, start int, end int, by_pattern boolean>>"


@functools.cache
def default_model(sentences: int = 12_000) -> SemiCrf:
    """Train a model on synthetic sentences. ``semi_crf.train`` also accepts real labelled data."""
    return semi_crf.train(
        pii_examples.generate_synthetic_examples(sentences), pii_examples.KINDS
    )


def _filter_model_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[Span]:
    """Drop model spans that pattern matches fully cover, or that overlap one of the same kind."""
    max_end = max((span.end for span in model_spans), default=0)
    covered = {kind: np.zeros(max_end, bool) for kind in (None, *PATTERN_KINDS)}
    for kind, start, end in pattern_spans:
        covered[kind][start:end] = covered[None][start:end] = True
    return [
        span
        for span in model_spans
        if not covered[None][span.start : span.end].all()
        and not (
            span.kind in covered and covered[span.kind][span.start : span.end].any()
        )
    ]


def _detect_spans(
    block: TextBlock, model: SemiCrf
) -> list[list[tuple[str, int, int, bool]]]:
    ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys(PATTERN_KINDS + model.kinds))
    }
    model_spans = model.label(block)
    candidate_rows = np.unique(
        np.searchsorted(block.offsets, find_digits_and_at_signs(block), "right") - 1
    )
    spans_by_row = [[] for _ in range(len(block))]
    for row_idx in model_spans.keys() | candidate_rows.tolist():
        pattern_spans = list(find_pattern_spans(block[row_idx]))
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (*span, False)
            for span in _filter_model_spans(pattern_spans, model_spans.get(row_idx, []))
        ]
        spans_by_row[row_idx] = sorted(
            spans, key=lambda span: (ranks[span[0]], span[1])
        )
    return spans_by_row


def _replaced(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii_spans(
    text: Column | str = "text", model: SemiCrf | None = None
) -> Column:
    """Return a text's PII spans as ``SPANS_SCHEMA``, sorted by kind and then start.

    Offsets are in code points, and a null text has no spans. Pattern matches are kept regardless of
    the model's predictions, so spans of different kinds may overlap.
    """
    model = model or default_model()
    return map_text_column(
        text, lambda block: _detect_spans(block, model), SPANS_SCHEMA
    )


def redact_pii(text: Column | str = "text", model: SemiCrf | None = None) -> Column:
    """Replace each PII span with a tag such as ``<EMAIL>``. Other texts and nulls are unchanged.

    Overlapping spans are merged under the earliest span's tag, with ties going to the longest.
    """
    model = model or default_model()

    def redact_block(block: TextBlock) -> list[str | None]:
        indexed_spans = enumerate(_detect_spans(block, model))
        return [
            _replaced(block[i], spans) if spans else None for i, spans in indexed_spans
        ]

    return coalesce(map_text_column(text, redact_block, "string"), text)
