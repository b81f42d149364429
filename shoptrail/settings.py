"""Tuning settings read from the Spark session. They affect work distribution, never results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_HOT_ROWS = "spark.shoptrail.minHotRows"
ROWS_PER_TASK = "spark.shoptrail.rowsPerTask"
SORTED_ROWS_PER_TASK = "spark.shoptrail.sortedRowsPerTask"
SLICE_SECONDS = "spark.shoptrail.sliceSeconds"
LEDGER_SLICE_ROWS = "spark.shoptrail.ledgerSliceRows"
RETAINED_VERSIONS = "spark.shoptrail.keptVersions"
MAX_BYTES_PER_BATCH = "spark.shoptrail.maxBytesPerBatch"

_COALESCE_PARTITIONS_PREFIX = "spark.sql.adaptive.coalescePartitions"


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never split, whatever its share of the data."""
    return int(spark.conf.get(MIN_HOT_ROWS, "10000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return how many lines of one file, or copies of one row, a single task writes."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def sorted_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task when sorting or grouping non-hot sessions or users."""
    return int(spark.conf.get(SORTED_ROWS_PER_TASK, "400000"))


def slice_seconds(spark: SparkSession) -> int:
    """Return how many seconds of a hot session's or user's timeline a single task sorts."""
    return int(spark.conf.get(SLICE_SECONDS, "900"))


def ledger_slice_rows(spark: SparkSession) -> int:
    """Return the approximate number of state rows an incremental result reads per key lookup."""
    return int(spark.conf.get(LEDGER_SLICE_ROWS, "250000"))


def retained_versions(spark: SparkSession) -> int:
    """Return the number of subsequent batches for which a stream retains each result version."""
    return int(spark.conf.get(RETAINED_VERSIONS, "10"))


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return the file stream options that split a backlog into micro-batches, if configured."""
    limit = spark.conf.get(MAX_BYTES_PER_BATCH, None)
    return {"maxBytesPerTrigger": limit} if limit else {}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return ``shuffle_partitions``, or fewer for small inputs; use where Spark cannot coalesce."""
    target_partitions = max(2, math.ceil(row_count / min_hot_rows(spark)))
    return min(target_partitions, shuffle_partitions(spark))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as they do under ``local[n]``."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def size_tasks_by_rows(
    spark: SparkSession, row_count: float
) -> AbstractContextManager[None]:
    """Within the block, size scan and shuffle partitions by the estimated ``row_count``, not bytes.

    This is intended for aggregations, where manual repartitioning would lose the partial
    aggregation that mitigates key skew. It affects only actions that run before the block exits.
    """
    num_tasks = math.ceil(row_count / sorted_rows_per_task(spark))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    partition_counts = {
        "spark.sql.files.minPartitionNum": num_tasks,
        f"{_COALESCE_PARTITIONS_PREFIX}.minPartitionNum": num_tasks,
        f"{_COALESCE_PARTITIONS_PREFIX}.initialPartitionNum": max(
            num_tasks, shuffle_partitions(spark)
        ),
    }
    return overridden(
        spark, {key: str(count) for key, count in partition_counts.items()}
    )
