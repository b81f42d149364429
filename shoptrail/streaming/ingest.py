"""Streaming ingestion that stages each new CSV file in the landing folders exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import scratch
from shoptrail.functions.time import now
from shoptrail.plans.both_logs import common_fields, for_both_logs
from shoptrail.plans.ingest import check, invalid, is_faulty, valid
from shoptrail.schema import LOGS, EventLog
from shoptrail.sources.csv_logs import Landing
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore
from shoptrail.streaming.job import StreamJob


def _build_staging_writer(
    landing: Landing, warehouse: ParquetStore
) -> DataStreamWriter:
    log = landing.log

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.cleaned_up():
            checked_df = check(
                landing.data_lines(batch_df, keep_text=is_faulty(log)), log, now()
            )
            store = warehouse.for_load(f"batch-{batch_id}")
            store.append(log.rejected_lines, invalid(checked_df))
            store.append(log.traced_staging, valid(checked_df))

    return landing.stream().writeStream.foreachBatch(load_batch)


def build_ingest_job(landings: Sequence[Landing], warehouse: ParquetStore) -> StreamJob:
    """Build a job that appends valid lines from new files to staging, with one landing per log.

    Files are tracked by name, so the same content under a new name is loaded again. Spark records
    each batch's files before running it, and a retried batch overwrites its earlier attempt.
    The job's result is the staged data with each row's source file name.
    """
    writers = {
        landing.log.name: _build_staging_writer(landing, warehouse)
        for landing in landings
    }
    if len(writers) < len(landings):
        raise ValueError(
            "A log can be watched in only one landing; use a path pattern for more."
        )

    def read_staged(log: EventLog) -> DataFrame:
        return warehouse.read(log.traced_staging).select(
            "file_name", *common_fields(log)
        )

    warehouse.ensure(*[log.staging for log in LOGS])
    spark = warehouse.spark
    return StreamJob(
        Folder(spark, warehouse.root),
        writers,
        lambda: for_both_logs(spark, read_staged),
    )
