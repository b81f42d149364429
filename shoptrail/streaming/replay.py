"""Replay recorded input through a streaming job, to backfill it or test a change on real data.

The job stops after each batch and resumes from its checkpoint for the next one.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame

from shoptrail import scratch, settings
from shoptrail.incremental.batches import arrival_periods
from shoptrail.parallel import run_in_parallel
from shoptrail.schema import EventLog
from shoptrail.sources.csv_logs import Landing, restore_deliveries, with_file_arrival
from shoptrail.sources.parquet import ParquetStore
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.ingest import build_ingest_job
from shoptrail.streaming.job import StreamJob


def replay_feeds(
    job: StreamJob, feed_dfs: Mapping[Feed, DataFrame], num_batches: int = 3
) -> DataFrame:
    """Deliver recorded rows to the job's feeds in arrival order, and return its final result."""
    spark = job.folder.spark
    row_count = sum(df.count() for df in feed_dfs.values())
    job = replace(
        job,
        state_partitions=settings.partitions_for(spark, row_count),
        count_state=False,
    )

    def deliver_batch(period: Column) -> None:
        run_in_parallel(
            spark, lambda feed: feed.deliver(feed_dfs[feed].filter(period)), feed_dfs
        )

    *earlier_periods, last_period = arrival_periods(feed_dfs.values(), num_batches)
    for period in earlier_periods:
        deliver_batch(period)
        job.run_available()
    deliver_batch(last_period)
    job.finish()
    return job.result()


def replay_deliveries(
    archives: Mapping[EventLog, DataFrame],
    warehouse: ParquetStore,
    num_batches: int = 2,
) -> DataFrame:
    """Replay archived CSV files through ``build_ingest_job`` in batches and return staged rows."""
    spark = warehouse.spark
    landing_root = scratch.create_scratch_folder(spark, "landing")
    lines = {log: with_file_arrival(archive) for log, archive in archives.items()}

    def restore_batch(period: Column, log: EventLog) -> Landing:
        return restore_deliveries(
            lines[log].filter(period), log, f"{landing_root}/{log.name}"
        )

    for period in arrival_periods(lines.values(), num_batches):
        job = build_ingest_job(
            run_in_parallel(spark, partial(restore_batch, period), lines), warehouse
        )
        job.run_available()
    return job.result()
