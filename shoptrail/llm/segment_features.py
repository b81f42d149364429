"""Candidate segment generation and hashed segment-level and context features."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm import blocks
from shoptrail.llm.blocks import TextBlock, Tokens
from shoptrail.llm.pii_examples import CUE_PHRASES
from shoptrail.llm.pii_patterns import LUHN_DOUBLED

# Maximum entity length in tokens. A token is a word, a number or a single symbol.
MAX_TOKENS = 16
FEATURE_SLOTS = 1 << 17

_MAX_SPACES = 6
_CONTEXT_TOKENS = 4
_STARTS_PER_STEP = 8192

# Phrases that introduce an entity, minus trailing punctuation, and "dot" for spelled-out addresses.
_CUES = sorted(
    {cue.lower().rstrip(string.punctuation + " ") for cue in CUE_PHRASES} | {"dot"}
)

_DIGIT, _LOWER, _UPPER, _AT = 1, 2, 4, 8
_JOINED, _SPACED, _NEW_LINE = range(3)
_FLAGS_BY_CHAR = (
    dict.fromkeys(string.punctuation + string.whitespace, 0)
    | dict.fromkeys(string.digits, _DIGIT)
    | dict.fromkeys(string.ascii_uppercase, _UPPER)
    | {"@": _AT}
)
_FLAGS = bytes(_FLAGS_BY_CHAR.get(chr(byte), _LOWER) for byte in range(256))
_BASE = 0x9FB21C651E98DF25


def find_digits_and_at_signs(block: TextBlock) -> np.ndarray:
    """Return the byte positions of all digits and @ signs in a block."""
    return np.flatnonzero(block.translated(_FLAGS) & (_DIGIT | _AT))


@dataclass(frozen=True)
class Segments:
    """Token spans with their text index, token range, byte range in the block and features."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def _cue_ends(token_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of the last token of each cue phrase match."""
    cue_hashes, offsets = TextBlock.of(pa.array(_CUES)).token_hashes(
        blocks.WORDS_AND_SYMBOLS
    )
    candidates = np.flatnonzero(np.isin(token_hashes, cue_hashes[offsets[1:] - 1]))
    matches = []
    for cue in np.split(cue_hashes, offsets[1:-1]):
        ends = candidates[candidates >= len(cue) - 1]
        for lag, cue_hash in enumerate(cue[::-1]):
            ends = ends[
                (token_hashes[ends - lag] == cue_hash)
                & (text_ids[ends - lag] == text_ids[ends])
            ]
        matches.append(ends)
    return np.concatenate(matches)


def _mark_anchor_tokens(
    block: TextBlock, tokens: Tokens, token_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of anchor tokens. Every entity contains one, so plain prose can be skipped.

    Anchors are tokens with a digit, @ signs, long words that start and end in uppercase, the last
    word of a cue phrase, and the tokens that follow it within the feature context window.
    """
    is_anchor = np.zeros(len(token_hashes), bool)
    is_anchor[
        np.searchsorted(tokens.starts, find_digits_and_at_signs(block), "right") - 1
    ] = True
    long_idx = np.flatnonzero(tokens.ends - tokens.starts >= 16)
    flags = block.translated(_FLAGS)
    is_anchor[long_idx] |= (
        flags[tokens.starts[long_idx]] & flags[tokens.ends[long_idx] - 1]
    ) == _UPPER
    cue_ends = _cue_ends(token_hashes, text_ids)
    for distance in range(_CONTEXT_TOKENS + 1):
        context_idx = np.minimum(cue_ends + distance, len(token_hashes) - 1)
        is_anchor[context_idx[text_ids[context_idx] == text_ids[cue_ends]]] = True
    return is_anchor


def _combine_hashes(*values: np.ndarray) -> np.ndarray:
    """Combine the arrays element-wise into 64-bit hashes."""
    combined = np.zeros(len(values[0]), np.uint64)
    for value in values:
        combined = (combined + value.astype(np.uint64)) * np.uint64(_BASE)
    return combined


class _Neighbourhoods:
    """Tokens near anchors, with prefix sums for constant-time statistics over any span."""

    def __init__(self, block: TextBlock) -> None:
        tokens = block.split(blocks.WORDS_AND_SYMBOLS)
        text_ids = blocks.offsets_to_run_ids(tokens.offsets)
        token_hashes = block.lowered().hashes(tokens.starts, tokens.ends)
        is_anchor = _mark_anchor_tokens(block, tokens, token_hashes, text_ids)
        radius = MAX_TOKENS + _CONTEXT_TOKENS
        anchor_cumsum = blocks.counts_to_offsets(np.pad(is_anchor, radius))
        nearby = np.flatnonzero(
            anchor_cumsum[2 * radius + 1 :] > anchor_cumsum[: -2 * radius - 1]
        )

        self.text = text_ids[nearby]
        self.position = nearby - tokens.offsets[text_ids[nearby]]
        self.start = tokens.starts[nearby]
        self.end = tokens.ends[nearby]
        previous_end = tokens.ends[nearby - 1]
        lines = np.searchsorted(
            np.flatnonzero(block.data == ord("\n")), [previous_end, self.start]
        )
        starts_line = (self.position == 0) | (lines[0] < lines[1])
        self.gap = np.select(
            [starts_line, previous_end < self.start], [_NEW_LINE, _SPACED], _JOINED
        )
        self._describe(block, token_hashes[nearby], is_anchor[nearby])

    def _describe(
        self, block: TextBlock, token_hashes: np.ndarray, is_anchor: np.ndarray
    ) -> None:
        sizes = self.end - self.start
        token_bytes = block.data[
            np.repeat(self.start, sizes) + blocks.positions_within_runs(sizes)
        ]
        token_block = TextBlock(token_bytes, blocks.counts_to_offsets(sizes))
        starts = token_block.offsets[:-1]
        byte_flags = token_block.translated(_FLAGS)
        flags = np.bitwise_or.reduceat(byte_flags, starts).astype(np.int64)
        prefix_idx = starts[:, None] + np.minimum(np.arange(4), sizes[:, None] - 1)

        self.is_word = flags & (_DIGIT | _LOWER | _UPPER) > 0
        self.may_open = self.is_word | np.isin(token_bytes[starts], list(b"+("))
        is_number = flags == _DIGIT
        has_digit = flags & _DIGIT > 0
        is_capitalised = byte_flags[starts] == _UPPER
        self.kind = np.where(
            self.is_word,
            256 + 2 * flags + (is_capitalised & ~has_digit),
            token_bytes[starts],
        )
        size_bin = np.select(
            [is_number, has_digit],
            [np.minimum(sizes, 20), np.digitize(sizes, [5, 8, 16, 24])],
            (flags == _UPPER) & (sizes == 20),
        )
        self.shape = self.kind * 32 + size_bin
        self.word = np.where(has_digit, self.shape.astype(np.uint64), token_hashes)
        is_code = ~is_number & (has_digit | (flags == _UPPER))
        self.opening_flags = _combine_hashes(*byte_flags[prefix_idx].T) * is_code
        self.opening = _combine_hashes(*token_bytes[prefix_idx].T) * (
            is_code & (sizes >= 16)
        )

        is_digit = byte_flags == _DIGIT
        digits = token_bytes[is_digit] - ord("0")
        doubled = np.array(LUHN_DOUBLED)[digits]
        is_odd = np.arange(len(digits)) % 2 == 1
        self.digits_before = blocks.counts_to_offsets(is_digit)[token_block.offsets]
        self.luhn = np.stack(
            [
                blocks.counts_to_offsets(np.where(mask, digits, doubled))
                for mask in (is_odd, ~is_odd)
            ]
        )
        prefix_value = (token_bytes[prefix_idx[:, :3]].astype(np.int64) - ord("0")) @ [
            100,
            10,
            1,
        ]
        indicators = {
            "anchors": is_anchor,
            "spaces": self.gap == _SPACED,
            "lines": self.gap == _NEW_LINE,
            "ats": flags == _AT,
            "lettered": flags & (_LOWER | _UPPER) > 0,
            "prose": (flags == _LOWER) & (self.gap != _JOINED),
            "beyond_byte": is_number
            & ((sizes > 3) | ((sizes == 3) & (prefix_value > 255))),
        }
        self.totals = {
            name: blocks.counts_to_offsets(mask) for name, mask in indicators.items()
        }

        powers = np.cumprod(np.full(len(sizes), _BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(len(sizes), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self.rolled_kinds, self.rolled_shapes = (
            np.cumsum(blocks.splitmix64(codes * 4 + self.gap) * powers)
            for codes in (self.kind, self.shape)
        )

    def _count(self, name: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.totals[name][last + 1] - self.totals[name][first]

    def _beside(
        self, values: np.ndarray, token_idx: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the values at ``token_idx + offset``, or zero outside the token's text."""
        shifted = np.clip(token_idx + offset, 0, len(values) - 1)
        in_bounds = (shifted == token_idx + offset) & (
            self.text[shifted] == self.text[token_idx]
        )
        return values[shifted] * in_bounds

    def _words_before(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two nearest preceding words in the context window, skipping symbols."""
        nearest = second = np.zeros(len(first), np.uint64)
        for offset in range(-_CONTEXT_TOKENS, 0):
            is_word = self._beside(self.is_word, first, offset)
            second = np.where(is_word, nearest, second)
            nearest = np.where(is_word, self._beside(self.word, first, offset), nearest)
        return nearest, second

    def candidates(self, start_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return inclusive bounds of single-line spans that contain an anchor and end in a word."""
        first = np.repeat(start_tokens, MAX_TOKENS)
        last = first + np.tile(np.arange(MAX_TOKENS), len(start_tokens))
        first = first[last < len(self.text)]
        last = last[last < len(self.text)]
        is_valid = (
            self.is_word[last]
            & (self._count("anchors", first, last) > 0)
            & (self._count("lines", first + 1, last) == 0)
            & (self._count("spaces", first + 1, last) <= _MAX_SPACES)
        )
        return first[is_valid], last[is_valid]

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature indices per token span."""
        kind_hash, shape_hash = (
            _combine_hashes(
                codes[first], (rolling[last] - rolling[first]) * self.inverses[first]
            )
            for codes, rolling in (
                (self.kind, self.rolled_kinds),
                (self.shape, self.rolled_shapes),
            )
        )
        digit_start = self.digits_before[first]
        digit_end = self.digits_before[last + 1]
        digit_count = np.minimum(digit_end - digit_start, 24)
        luhn_valid = (
            self.luhn[digit_end % 2, digit_end] - self.luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        has_letters = self._count("lettered", first, last) > 0
        space_count = self._count("spaces", first + 1, last)
        size_bin = np.digitize(
            self.end[last] - self.start[first], [4, 7, 10, 16, 24, 48]
        )
        prev_word, second_prev_word = self._words_before(first)
        left = _combine_hashes(self.gap[first], self._beside(self.kind, first, -1))
        right = _combine_hashes(
            self._beside(self.gap + 1, last, 1), self._beside(self.kind, last, 1)
        )
        templates = [
            _combine_hashes(np.zeros_like(first)),
            kind_hash,
            shape_hash,
            _combine_hashes(last - first, space_count),
            _combine_hashes(digit_count, has_letters),
            _combine_hashes(size_bin, digit_count > 0, has_letters, space_count > 0),
            _combine_hashes(
                luhn_valid & ~has_letters & (digit_count >= 13) & (digit_count <= 19)
            ),
            _combine_hashes(kind_hash, self._count("beyond_byte", first, last) > 0),
            _combine_hashes(self._count("ats", first, last), space_count > 0),
            _combine_hashes(np.minimum(self._count("prose", first + 1, last), 2)),
            self.shape[first],
            self.shape[last],
            self.word[first],
            self.word[last],
            self.opening[first],
            _combine_hashes(self.opening_flags[first], size_bin),
            left,
            right,
            _combine_hashes(
                left,
                self._beside(self.gap, first, -1),
                self._beside(self.kind, first, -2),
            ),
            _combine_hashes(
                right, self._beside(self.gap, last, 2), self._beside(self.kind, last, 2)
            ),
            prev_word,
            second_prev_word,
            _combine_hashes(prev_word, space_count, digit_count > 0),
        ]
        salts = blocks.splitmix64(np.arange(len(templates)))
        codes = (
            np.column_stack([template.astype(np.uint64) for template in templates])
            ^ salts
        )
        return (blocks.splitmix64(codes) % np.uint64(FEATURE_SLOTS)).astype(np.int32)


def candidate_segments(block: TextBlock) -> Iterator[Segments]:
    """Yield all candidate segments of a block in batches of bounded size."""
    context = _Neighbourhoods(block)
    start_tokens = np.flatnonzero(context.may_open)
    for batch_start in range(0, len(start_tokens), _STARTS_PER_STEP):
        first, last = context.candidates(
            start_tokens[batch_start : batch_start + _STARTS_PER_STEP]
        )
        yield Segments(
            text=context.text[first],
            first=context.position[first],
            length=last - first + 1,
            start=context.start[first],
            end=context.end[last],
            features=context.features(first, last),
        )
