"""Test that compact token IDs use two bytes when they fit and otherwise widen losslessly."""

import numpy as np
import pytest

from shoptrail.llm.compact_ids import compacted, pad_ids
from shoptrail.llm.length_buckets import BatchingConfig, pack_batches, packed_sequences


@pytest.mark.parametrize("last, width", [(65_535, 2), (65_536, 4), (-1, 4)])
def test_ids_round_trip_through_narrowest_encoding(last, width):
    compact = compacted(np.array([5, 0, last], np.int32), np.array([0, 1, 1, 3]))
    assert [len(row["data"]) for row in compact.to_pylist()] == [width, 0, 2 * width]
    assert pad_ids(compact, np.array([0, 2, 4, 6]), -9).tolist() == [
        5,
        -9,
        -9,
        -9,
        0,
        last,
    ]


def test_batch_supports_mixed_id_widths(spark):
    rows = [(1, 3, [7, 8, 9]), (2, 3, [70_000, 3, 2**31 - 1])]
    encoded = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, token_ids array<int>"
    )
    packed = packed_sequences(
        pack_batches(encoded, -1, BatchingConfig(2, 1, 8))
    ).collect()
    expected = [[7, 8], [9, -1], [70_000, 3], [2**31 - 1, -1]]
    assert sorted(row.input_ids for row in packed) == expected
