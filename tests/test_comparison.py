"""Tests that the shared table comparison helper detects mismatches."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table

EXPECTED = {"page": ["/a", "/a", "/b"], "share": [0.25, 0.25, None]}


@pytest.mark.parametrize(
    "wrong",
    [
        {"page": ["/a", "/b"], "share": [0.25, None]},
        {"page": ["/a", "/a", "/b "], "share": [0.25, 0.25, None]},
        {"page": ["/a", "/a", "/b"], "share": [0.25, 0.25, 0.0]},
        {"page": ["/a", "/a", "/b"], "share": [0.25, 0.25000001, None]},
        {"page": ["/a", "/a", "/b"], "part": [0.25, 0.25, None]},
        {
            "page": ["/a", "/a", "/b"],
            "share": pa.array([0.25, 0.25, None], pa.float32()),
        },
    ],
    ids=[
        "lost repeat",
        "trailing space",
        "null as zero",
        "slightly off",
        "name",
        "type",
    ],
)
def test_assert_same_table_raises_on_mismatch(spark, wrong):
    with pytest.raises(AssertionError):
        assert_same_table(spark.createDataFrame(pa.table(wrong)), pa.table(EXPECTED))
