"""Run the streaming jobs on a data folder's recorded input and return their final results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import scratch
from shoptrail.schema import LOGS, TRANS, VIEWS, EventLog
from shoptrail.sources import tables
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore
from shoptrail.streaming import reports, windows
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import replay_deliveries, replay_feeds


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[..., StreamJob],
    *logs: EventLog
) -> DataFrame:
    folder = Folder(spark, scratch.create_scratch_folder(spark, "stream"))
    feeds = [Feed(log, folder / log.feed.name) for log in logs]
    feed_dfs = {feed: tables.feed(spark, data_dir, feed.log) for feed in feeds}
    return replay_feeds(build_job(*feeds, folder / "job"), feed_dfs)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV files in batches, staging the new files after each batch."""
    archives = {log: tables.lines(spark, data_dir, log) for log in LOGS}
    return replay_deliveries(archives, ParquetStore.at(spark))


def stream_page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page hits and ranks incrementally from the view stream."""
    return _run_replay(spark, data_dir, reports.page_popularity, VIEWS)


def stream_users_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per page incrementally from the view stream."""
    return _run_replay(spark, data_dir, reports.users_per_page, VIEWS)


def stream_transactions_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-page attribution incrementally from both streams."""
    return _run_replay(spark, data_dir, reports.transactions_per_page, VIEWS, TRANS)


def stream_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean time to purchase incrementally from both streams."""
    return _run_replay(spark, data_dir, reports.time_to_purchase, VIEWS, TRANS)


def stream_new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic incrementally for new users, known visitors and known buyers."""

    def build_job(views: Feed, folder: Folder) -> StreamJob:
        return reports.new_and_returning_users(
            views, *tables.history(spark, data_dir), folder
        )

    return _run_replay(spark, data_dir, build_job, VIEWS)


def stream_windowed_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page hits per hour of event time, excluding late or clock-skewed views."""
    return _run_replay(spark, data_dir, windows.hourly_page_hits, VIEWS)


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the view stream with a 30-minute inactivity gap."""
    return _run_replay(spark, data_dir, windows.gap_sessions, VIEWS)


def stream_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed transaction to its session's views from the preceding 30 minutes."""
    build_job = partial(
        windows.session_join, typical_views=tables.feed(spark, data_dir, VIEWS)
    )
    return _run_replay(spark, data_dir, build_job, VIEWS, TRANS)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for cart views not followed by a purchase within 30 minutes."""
    return _run_replay(spark, data_dir, windows.abandoned_carts, VIEWS, TRANS)
