"""Tests that the encoder's word cache does not change token ids."""

import numpy as np
import pytest

from shoptrail.llm import token_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_block, prose


@pytest.mark.parametrize("slots", [7, 1 << 22], ids=["full table", "roomy table"])
@pytest.mark.parametrize(
    "most_words", [100, 2_000_000], ids=["forgetting", "remembering"]
)
def test_cached_encoding_matches_full_text_encoding(monkeypatch, slots, most_words):
    monkeypatch.setattr(token_ids, "_SLOTS", slots)
    monkeypatch.setattr(token_ids, "_MOST_REMEMBERED_WORDS", most_words)
    encoder = token_ids._Encoder(
        token_ids.tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    )
    for texts in (
        [],
        EDGE_CASE_TEXTS,
        [prose(1, 500), None],
        [],
        EDGE_CASE_TEXTS[::-1],
    ):
        ids, offsets = encoder.ids(make_text_block(texts))
        expected = [encoder._encode(text or "") for text in texts]
        assert ids.tolist() == sum(expected, [])
        assert np.diff(offsets).tolist() == list(map(len, expected))
