"""Tests for the standard reports, using a manually verified example."""

import pytest

from shoptrail.reports import nearest, pages, pairs, purchases
from tests import builders
from tests.builders import EXAMPLE_TRANS, EXAMPLE_VIEWS, INT_MAX, INT_MIN
from tests.comparison import to_sorted_tuples


@pytest.fixture(params=[1, 2], ids=["loaded once", "loaded twice"])
def loads(request):
    return request.param


@pytest.fixture
def logs(spark, loads):
    return builders.make_staged_logs(
        spark, EXAMPLE_VIEWS * loads, EXAMPLE_TRANS * loads
    )


def test_tied_pages_share_a_rank_and_leave_a_gap(logs, loads):
    assert to_sorted_tuples(pages.page_popularity(logs[0])) == [
        ("Page1", 3 * loads, 1),
        ("Page2", 3 * loads, 1),
        ("Page3", 3 * loads, 1),
        ("Page4", 2 * loads, 4),
        ("Page5", 1 * loads, 5),
    ]


def test_users_per_page_counts_user_once_per_session(logs):
    visits = dict(to_sorted_tuples(pages.users_per_page(logs[0])))
    assert visits == {"Page1": 2, "Page2": 3, "Page3": 2, "Page4": 2, "Page5": 1}


def test_transactions_are_attributed_to_last_page_even_if_viewed_after_purchase(
    logs, loads
):
    single_load_counts = {"Page1": 2, "Page2": 1, "Page3": 1, "Page4": 1, "Page5": 1}
    actual = dict(to_sorted_tuples(purchases.transactions_per_page(*logs)))
    assert actual == {
        page: count * loads**2 for page, count in single_load_counts.items()
    }


def test_nearest_page_attribution_can_differ_from_last_page(logs, loads):
    single_load_counts = {"Page1": 2, "Page2": 1, "Page3": 2, "Page5": 1}
    actual = dict(to_sorted_tuples(nearest.transactions_per_nearest_page(*logs)))
    assert actual == {
        page: count * loads**2 for page, count in single_load_counts.items()
    }


def test_time_to_purchase_weights_ties_and_keeps_negative_deltas(logs):
    assert dict(to_sorted_tuples(purchases.time_to_purchase(*logs))) == {
        "U1": 65.0,
        "U2": 53.67,
        "U4": -50.0,
    }


def test_session_join_excludes_unmatched_sessions(logs, loads):
    assert pairs.session_join(*logs).count() == 13 * loads**2


def test_time_to_purchase_rounds_half_away_from_zero_and_does_not_overflow(spark):
    views = [(user, "many", 0, "/") for user in "+-"] * 199
    views += [("+", "one", 0, "/"), ("-", "one", 0, "/"), ("far", "S", INT_MIN, "/")]
    trans = [("+", "many", 1, "A"), ("+", "one", 2, "A"), ("far", "S", INT_MAX, "A")]
    trans += [("-", "many", -1, "A"), ("-", "one", -2, "A")]
    means_df = purchases.time_to_purchase(
        *builders.make_staged_logs(spark, views, trans)
    )
    assert dict(to_sorted_tuples(means_df)) == {"+": 1.01, "-": -1.01, "far": 2**32 - 1}


def test_duplicate_rows_are_counted_without_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "'U' AS user_id", "'S' AS session_id"
    )
    views = duplicates_df.selectExpr("*", "5 AS timestamp_page", "'/cart' AS page")
    trans = duplicates_df.selectExpr(
        "*", "7 AS timestamp_trans", "'A' AS transaction_kind"
    )
    assert to_sorted_tuples(purchases.transactions_per_page(views, trans)) == [
        ("/cart", 10**12)
    ]
    assert to_sorted_tuples(nearest.transactions_per_nearest_page(views, trans)) == [
        ("/cart", 10**12)
    ]
    assert to_sorted_tuples(purchases.time_to_purchase(views, trans)) == [("U", 2.0)]
