"""Tests that burst detection is accurate to the second for both normal and hot-key sessions."""

import pytest

from shoptrail.traffic.robots import flag_automated_views
from tests import builders
from tests.comparison import to_sorted_tuples

MIDNIGHT = 86_400


@pytest.mark.parametrize("hot", [False, True])
def test_flags_only_sessions_with_30_views_within_59_seconds(spark, request, hot):
    if hot:
        request.getfixturevalue("tiny_tasks")
    offsets = {
        "fast": [-30] * 15 + [29] * 15 + [5000],
        "a second slower": [-30] * 15 + [30] * 15,
        "a view short": [-30] * 15 + [29] * 14,
    }
    rows = [
        ("U", session_id, MIDNIGHT + offset, "/")
        for session_id in offsets
        for offset in offsets[session_id]
    ]
    flagged_df = flag_automated_views(builders.views(spark, rows))
    assert to_sorted_tuples(flagged_df.groupBy("session_id", "automated").count()) == [
        ("a second slower", False, 30),
        ("a view short", False, 29),
        ("fast", True, 31),
    ]
