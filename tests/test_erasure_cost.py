"""Tests that erasure writes and shuffles data in a form that compresses well."""

from pathlib import Path

import pyarrow.parquet as pq

from shoptrail.plans.erasure import erase_users
from shoptrail.reports.pages import users_per_page
from shoptrail.schema import SESSION_KEY, VIEWS
from shoptrail.sessions.events import hot_sessions
from tests import builders
from tests.comparison import to_sorted_tuples
from tests.plan_text import get_shuffle_partition_counts


def test_erasure_writes_remaining_rows_with_zstd(spark, store):
    store.append(VIEWS.staging, builders.views(spark))
    erase_users(store, builders.views(spark).filter("user_id = 'U1'"))
    footers = map(
        pq.read_metadata, Path(store.folder(VIEWS.staging.name).path).glob("part-*")
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_users_per_page_is_unchanged_when_partitioned_by_session(spark, tiny_tasks):
    hot_session_rows = [
        ("guest", "S0", second, f"Page{second % 3}") for second in range(200)
    ]
    views_df, trans_df = builders.make_staged_logs(
        spark, builders.EXAMPLE_VIEWS + hot_session_rows
    )
    report_df = users_per_page(views_df, hot_sessions(views_df, trans_df))
    assert len(get_shuffle_partition_counts(report_df, *SESSION_KEY)) == 1
    assert to_sorted_tuples(report_df) == to_sorted_tuples(users_per_page(views_df))
