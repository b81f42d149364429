"""Tests that bucket boundaries are optimal and batches hold each token once, within budget."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoptrail import settings
from shoptrail.llm import length_buckets
from shoptrail.llm.corpus_queries import (
    END_OF_DOCUMENT,
    WORD_VOCABULARY,
    build_training_batches,
)
from shoptrail.llm.length_buckets import (
    BatchingConfig,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)
from shoptrail.llm.token_ids import count_tokens, tokenizer_file
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import documents, edge_case_rows

BATCHING = BatchingConfig(max_length=50, bucket_count=4, token_budget=200)


def slots(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def lengths(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    return df.withColumns(
        dict.fromkeys(["bucket", "total", "count", "copy", "lane"], lit("extra"))
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, bucket_count):
    boundaries = optimal_boundaries(histogram, bucket_count)
    *shorter_lengths, max_length = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(bucket_count - 1, len(shorter_lengths))
    )
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= bucket_count
    assert slots(histogram, boundaries) == min(
        slots(histogram, [*splits, max_length]) for splits in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([7, rng.randint(1, 60), rng.randint(1, 200)]))
        for doc_id in range(600)
    ]
    rows += [
        (1000, 100),
        (1001, 5001),
        (None, 3),
        (1002, None),
        (1003, 0),
        *[(1004, 9)] * 3,
    ]
    plan = plan_batches(lengths(spark, rows), BATCHING)
    plan_rows = plan.collect()

    tokens = Counter(
        (row.doc_id, row.token_start + i)
        for row in plan_rows
        for i in range(row.n_tokens)
    )
    assert tokens == Counter(
        (doc_id, i) for doc_id, length in rows for i in range(length or 0)
    )
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in plan_rows), 4)
    batches = defaultdict(list)
    for row in plan_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == slots({row.n_tokens: 1}, boundaries)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(batch) == list(range(len(batch))) for batch in batches.values())
    assert all(len(batch) * padded <= 200 for (_, padded), batch in batches.items())
    assert sum(
        len(batch) < 200 // padded for (_, padded), batch in batches.items()
    ) <= len(boundaries)

    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS: "3"}):
        assert to_sorted_tuples(
            plan_batches(lengths(spark, rows[::-1]), BATCHING)
        ) == to_sorted_tuples(plan)


def test_skewed_duplicate_rows_are_numbered_across_partitions(spark):
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "50"}):
        sequences = length_buckets._split_into_sequences(
            lengths(spark, [(None, 9)] * 2000), 50
        )
        numbered = to_sorted_tuples(
            sequences.selectExpr("copy", "spark_partition_id()")
        )
    assert [copy_number for copy_number, _ in numbered] == list(range(1, 2001))
    assert max(Counter(partition_id for _, partition_id in numbered).values()) < 1000


def test_filled_batches_contain_planned_tokens_and_padding(spark):
    tokens = {
        doc_id: list(range(100 * doc_id, 100 * doc_id + 11 * doc_id))
        for doc_id in range(1, 9)
    }
    encoded = spark.createDataFrame(
        [*tokens.items(), (1, tokens[1])], "doc_id long, token_ids array<int>"
    )
    plan = plan_batches(
        lengths(
            spark, [(None, 5), *((doc_id, len(ids)) for doc_id, ids in tokens.items())]
        ),
        BATCHING,
    )
    batches = {
        row.batch_id: row for row in fill_batches(plan, encoded, pad_id=-1).collect()
    }

    assert sum(len(batch.lengths) for batch in batches.values()) == plan.count()
    for row in plan.collect():
        batch, ids = (
            batches[row.batch_id],
            tokens.get(row.doc_id, [])[row.token_start :][:50],
        )
        assert batch.lengths[row.slot] == len(ids)
        assert batch.input_ids[row.slot] == ids + [-1] * (row.padded_length - len(ids))


def test_packing_preserves_tokens_with_duplicate_and_null_doc_ids(spark):
    rows = [
        *edge_case_rows(),
        (5, "another text"),
        (6, "a"),
        (6, "b"),
        (None, "a"),
        (None, "b"),
    ]
    docs = documents(spark, rows)
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = Counter()
    for doc_id, text in rows:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        )
        expected.update(
            (doc_id, i, ids[i : i + 4096]) for i in range(0, len(ids), 4096)
        )

    packed = build_training_batches(docs).collect()
    assert expected == Counter(
        (row.doc_id, row.token_start, tuple(row.input_ids[: row.n_tokens]))
        for row in packed
    )
    assert all(
        set(row.input_ids[row.n_tokens :]) <= {END_OF_DOCUMENT} for row in packed
    )
    assert len({(row.batch_id, row.slot) for row in packed}) == len(packed)


def test_packed_sequences_match_batch_plan(spark):
    docs = documents(spark, edge_case_rows())
    plan = plan_batches(count_tokens(docs, tokenizer_file(WORD_VOCABULARY)))
    packed = build_training_batches(docs).drop("input_ids")
    assert (packed.dtypes, to_sorted_tuples(packed)) == (
        plan.dtypes,
        to_sorted_tuples(plan),
    )


def test_empty_input_returns_no_batches(spark):
    assert plan_batches(lengths(spark, []), BATCHING).collect() == []


def test_config_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchingConfig(max_length=100, token_budget=99)
