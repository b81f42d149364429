"""Tests for streaming jobs across micro-batches: watermarks, state eviction and checkpoint recovery."""

import os
from dataclasses import replace

import pytest

from shoptrail import settings
from shoptrail.schema import TRANS, VIEWS
from shoptrail.streaming import reports, windows
from shoptrail.streaming.feed import Feed
from tests import builders
from tests.builders import EXAMPLE_VIEWS, at
from tests.comparison import to_sorted_tuples

HOUR = 3600
NOON = 1_713_182_400
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
CHANGELOG_CHECKPOINTING = "stateStore.rocksdb.changelogCheckpointing.enabled"


@pytest.fixture
def views(folder):
    return Feed(VIEWS, folder / "views")


@pytest.fixture
def trans(folder):
    return Feed(TRANS, folder / "trans")


def deliver(feed, *rows):
    """Write ``(user, event time, detail, arrival time)`` rows to the feed. Times are seconds from noon."""
    feed_rows = [
        (user, "S", NOON + offset, detail, at(NOON + arrival))
        for user, offset, detail, arrival in rows
    ]
    feed.deliver(builders.make_df(feed.folder.spark, feed.log.feed, feed_rows))


def run_and_count_state(job):
    """Process all available data and return the number of rows left in the job's state store."""
    queries = job.start(availableNow=True)
    for query in queries:
        query.awaitTermination()
    return sum(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


def test_hourly_windows_close_and_clock_skew_does_not_drop_valid_rows(
    spark, folder, views
):
    job = windows.hourly_page_hits(views, folder / "job")
    deliver(
        views,
        ("U", 2 * HOUR - 1, "/fast", HOUR - 1),
        ("U", 99 * HOUR, "/wrong", HOUR - 1),
    )
    assert run_and_count_state(job) == 1
    assert to_sorted_tuples(job.result()) == []

    deliver(views, ("U", -1, "/slow", HOUR - 1), (None, 9 * HOUR, "/a", 9 * HOUR))
    deliver(views, ("U", 9 * HOUR, "/a", 9 * HOUR))
    assert run_and_count_state(job) == 1
    assert to_sorted_tuples(job.result()) == [
        (at(NOON - HOUR), "/slow", 1),
        (at(NOON + HOUR), "/fast", 1),
    ]

    quarantined_df = spark.read.parquet((folder / "job" / "set_aside_views").path)
    assert to_sorted_tuples(quarantined_df.select("page", "faults")) == [
        ("/a", "user_id"),
        ("/wrong", "untimely"),
    ]


def test_out_of_order_view_merges_two_session_windows(folder, views):
    job = windows.gap_sessions(views, folder / "job")
    deliver(views, ("U", 0, "/a", 0), ("U", 3600, "/a", 3600))
    assert run_and_count_state(job) == 2
    deliver(views, ("U", 1800, "/a", 3700), ("U", 5401, "/a", 5401))
    views.close()
    assert run_and_count_state(job) == 0
    assert to_sorted_tuples(job.result()) == [
        ("U", NOON, NOON + 3600, 3),
        ("U", NOON + 5401, NOON + 5401, 1),
    ]


def test_abandoned_cart_alert_waits_for_lagging_transaction_feed(folder, views, trans):
    job = windows.abandoned_carts(views, trans, folder / "job")
    deliver(
        views,
        *[(user, 10, "/cart", 10) for user in ("in time", "too late", "too early")],
    )
    deliver(views, ("waiting", 9 * HOUR, "/cart", 9 * HOUR))
    deliver(trans, ("too early", 9, "A", 9))
    job.run_available()
    assert to_sorted_tuples(job.result()) == []

    deliver(trans, ("in time", 1810, "A", 5000), ("too late", 1811, "A", 5000))
    deliver(trans, ("other", 9 * HOUR, "A", 9 * HOUR))
    deliver(views, ("waiting", 9 * HOUR, "/cart", 9 * HOUR + 1))
    job.run_available()
    expected_alerts = [("too early", "S", NOON + 10), ("too late", "S", NOON + 10)]
    assert to_sorted_tuples(job.result()) == expected_alerts

    job.finish()
    assert to_sorted_tuples(job.result()) == [
        *expected_alerts,
        ("waiting", "S", NOON + 9 * HOUR),
    ]


def test_join_matches_rows_in_either_arrival_order_and_evicts_state(
    folder, views, trans
):
    job = windows.session_join(views, trans, folder / "job")
    deliver(trans, ("U", 1800, "A", 1800))
    deliver(views, ("V", 1800, "/a", 1800))
    assert run_and_count_state(job) > 0

    deliver(views, *[("U", offset, "/a", 2000) for offset in (-1, 0, 1800, 1801)])
    deliver(trans, ("V", 2000, "B", 2000))
    views.close()
    trans.close()
    assert run_and_count_state(job) == 0
    deltas_df = job.result().select("user_id", "timestamp_delta")
    assert to_sorted_tuples(deltas_df) == [("U", 0), ("U", 1800), ("V", 200)]


def test_only_hot_session_transactions_are_replicated_across_salts(
    folder, views, trans, tiny_tasks
):
    deliver(
        views,
        *[("guest", offset, "/a", offset) for offset in range(200)],
        ("U", 0, "/a", 0),
    )
    deliver(trans, ("U", 300, "A", 300))
    # A transaction is buffered in state for both its own time bucket and the previous one.
    assert (
        run_and_count_state(windows.session_join(views, trans, folder / "job"))
        == 201 + 2
    )

    deliver(views, *[("U", offset, "/a", offset) for offset in range(1, 300)])
    deliver(trans, ("guest", 300, "A", 300))
    restarted_job = windows.session_join(views, trans, folder / "job")
    assert run_and_count_state(restarted_job) > 500 + 2 + 2 * 8
    assert to_sorted_tuples(restarted_job.result().groupBy("user_id").count()) == [
        ("U", 300),
        ("guest", 200),
    ]


def test_uses_rocksdb_state_store_and_splits_backlog_into_batches(spark, folder, views):
    for user in "UVU":
        deliver(views, (user, 0, "/a", 0))
    with settings.overridden(spark, {settings.MAX_BYTES_PER_BATCH: "1"}):
        job = reports.users_per_page(views, folder / "job")
    queries = job.start(availableNow=True)
    for query in queries:
        query.awaitTermination()
    assert len(queries[0].recentProgress) >= 3
    assert "rocksdbGetCount" in queries[0].lastProgress.stateOperators[0].customMetrics
    assert to_sorted_tuples(job.result()) == [("/a", 2)]


def test_stopped_join_resumes_from_one_snapshot_per_partition(
    folder, tmp_path, views, trans
):
    job = replace(
        windows.session_join(views, trans, folder / "job"), state_partitions=2
    )
    deliver(views, ("U", 0, "/a", 0))
    job.run_available()
    state_dir = tmp_path / "job/_progress/result/state"
    assert len({file.parent for file in state_dir.rglob("*.zip")}) == 2
    assert not list(state_dir.rglob("*.changelog"))

    deliver(trans, ("U", 5, "A", 5))
    job.finish()
    assert to_sorted_tuples(job.result().select("page", "timestamp_delta")) == [
        ("/a", 5)
    ]


@pytest.mark.parametrize(
    "chosen",
    [
        {"join.stateFormatVersion": "2", CHANGELOG_CHECKPOINTING: "true"},
        {"stateStore.providerClass": HDFS_STATE_STORE_PROVIDER},
    ],
    ids=["changelogs", "heap"],
)
def test_join_resumes_from_checkpoint_with_different_state_store_config(
    spark, folder, views, trans, chosen
):
    job = replace(
        windows.session_join(views, trans, folder / "job"), state_partitions=2
    )
    deliver(views, ("U", 0, "/a", 0))
    with settings.overridden(
        spark, {f"spark.sql.streaming.{k}": v for k, v in chosen.items()}
    ):
        job.run_available()
    deliver(trans, ("U", 5, "A", 5))
    job.finish()
    assert to_sorted_tuples(job.result().select("page", "timestamp_delta")) == [
        ("/a", 5)
    ]
