"""Test the shared helpers against plain Python reference results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shoptrail.llm import blocks, tables
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_block, documents


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n.é\x00", max_size=30)))
def test_token_hashes_match_iff_words_match(texts):
    hashes, offsets = make_text_block(texts).token_hashes(blocks.WHOLE_WORDS)
    words = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_text_blocks_preserve_content_and_order():
    text_blocks = [
        block
        for _, block in blocks.iter_text_blocks(pa.array(EDGE_CASE_TEXTS), size=20)
    ]
    assert len(text_blocks) > 3
    actual = [block[i] for block in text_blocks for i in range(len(block))]
    assert actual == [text or "" for text in EDGE_CASE_TEXTS]


def test_map_documents_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    result = blocks.map_documents(docs, lambda block: [[block[0]]], "text string")
    assert to_sorted_tuples(result) == [(0, "a�")]


def test_id_range_buckets_are_monotonic_and_balanced_despite_outliers(spark):
    ids = [None, -(2**63), *range(400), 2**63 - 1]
    docs = documents(spark, [(doc_id, "") for doc_id in ids])
    bucket_expr, num_buckets = tables.bucket_by_id_range(docs)
    buckets = [row[0] for row in docs.orderBy("doc_id").select(bucket_expr).collect()]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == num_buckets == 8
    assert np.bincount(buckets).max() < 55
