"""Entry points that run the batch jobs end to end on a data directory.

Each job writes to ``target`` (a new working directory by default), then reads back and returns its
output. Database jobs take a ``DatabaseStore`` instead and default to an embedded database, which
only works in local mode.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail import scratch
from shoptrail.functions.time import timestamp_literal, now
from shoptrail.operators.rows import union_by_name
from shoptrail.parallel import run_in_parallel
from shoptrail.plans import (
    erasure,
    maintenance,
    mending,
    strict_load,
)
from shoptrail.reports.pages import page_popularity
from shoptrail.reports.purchases import time_to_purchase
from shoptrail.schema import (
    DECIMAL_PURCHASE_TIME,
    LOGS,
    PAGE_HITS,
    RESULT_TABLES,
    CREATED_ON_COLUMN,
    TRANS,
    VIEWS,
    EventLog,
)
from shoptrail.sources import tables
from shoptrail.sources.csv_tables import CsvStore
from shoptrail.sources.parquet import ParquetStore
from shoptrail.sources.store import Store

# Fixed default timestamps for jobs whose output should be deterministic.
EXPORT_TIMESTAMP = datetime(2024, 4, 15, 0, 30, 0, 250_000, UTC)
APPEND_TIMESTAMPS = (
    datetime(2024, 4, 29, 0, 0, tzinfo=UTC),
    datetime(2024, 4, 29, 0, 5, tzinfo=UTC),
)
OLD_SNAPSHOT_TIMESTAMP = datetime(2024, 4, 1, tzinfo=UTC)
NEW_SNAPSHOT_TIMESTAMP = datetime(2024, 4, 15, 0, 30, tzinfo=UTC)

# Users with no rows staged since this cutoff are erased, unless the caller provides a user list.
RETAIN_SINCE = datetime(2024, 3, 18, tzinfo=UTC)

NIGHTLY_RUN_TIME = timedelta(minutes=10)

# Recorded nightly runs are replayed back to back, so retries do not need to wait for minutes.
_REPLAY_RETRY_DELAY = timedelta(seconds=2)


def _stage_history(data_dir: str, store: Store) -> None:
    history = ParquetStore(store.spark, data_dir)
    run_in_parallel(
        store.spark,
        lambda log: store.append(log.staging, history.read(log.staging)),
        LOGS,
    )
