"""Maintenance jobs that rewrite the append-only staging tables without modifying the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    sort_array,
    struct,
)

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.time import timestamp_to_utc_date, utc_date, to_long
from shoptrail.schema import CREATED_ON_COLUMN, EventLog
from shoptrail.scratch import materialize
from shoptrail.sources.parquet import ParquetStore

MAX_ROWS_PER_FILE = 10_000_000


def partition_by_day(
    source: ParquetStore,
    log: EventLog,
    target: ParquetStore,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Copy a staging table, partitioning it by UTC event date, and return a manifest of the copy.

    Rebalancing writes a small partition as one file and splits a large one across as many as
    needed. A rerun overwrites the whole copy.
    """
    path = target.folder(log.staging.name).path
    events = source.read_for_copy(log.staging, target).withColumn(
        "event_date", utc_date(log.time)
    )
    events.hint("rebalance", "event_date").write.options(
        maxRecordsPerFile=max_rows_per_file, partitionOverwriteMode="static"
    ).parquet(path, mode="overwrite", partitionBy="event_date")

    written = target.spark.read.schema(events.schema).parquet(path)
    return written.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct(CREATED_ON_COLUMN).alias("load_count"),
        F.min(to_long(log.time)).alias("first_time"),
        F.max(to_long(log.time)).alias("last_time"),
    )


def find_retried_loads(df: DataFrame, log: EventLog) -> DataFrame:
    """Return ``created_on, row_count, superseded_by`` for each load in a staging table.

    A load is superseded by a later load on the same UTC day that contains each of its rows at least
    as many times; ``superseded_by`` is the latest such load. Only days with multiple loads are
    compared. Rows are grouped by occurrence pattern (their count in each load), so the comparison
    runs on a few patterns instead of on every row.
    """
    load_date = timestamp_to_utc_date(CREATED_ON_COLUMN)
    loads = materialize(
        df.groupBy(CREATED_ON_COLUMN)
        .agg(count("*").alias("row_count"))
        .withColumn("loads_that_day", count("*").over(Window.partitionBy(load_date)))
    )
    occurrence_patterns = (
        df.join(loads.filter("loads_that_day > 1"), CREATED_ON_COLUMN, "semi")
        .groupBy(CREATED_ON_COLUMN, *log.fields)
        .agg(count("*").alias("copies"))
        .groupBy(load_date, *log.fields)
        .agg(
            sort_array(collect_list(struct(CREATED_ON_COLUMN, "copies"))).alias(
                "holders"
            )
        )
        .groupBy("holders")
        .agg(count("*").alias("distinct_rows"))
    )
    retry_candidates = (
        occurrence_patterns.select("*", inline("holders"))
        .select("*", inline("holders").alias("retried_on", "retried_copies"))
        .filter(
            (col("retried_on") > col(CREATED_ON_COLUMN))
            & (col("retried_copies") >= col("copies"))
        )
        .groupBy(CREATED_ON_COLUMN, "retried_on")
        .agg(F.sum(col("copies") * col("distinct_rows")).alias("row_count"))
        .groupBy(CREATED_ON_COLUMN, "row_count")
        .agg(F.max("retried_on").alias("superseded_by"))
    )
    # Including row_count in the join key keeps only retries that cover all of a load's rows.
    return loads.join(retry_candidates, [CREATED_ON_COLUMN, "row_count"], "left").drop(
        "loads_that_day"
    )


def drop_superseded_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop the rows of superseded loads. ``loads`` is the output of ``find_retried_loads``."""
    return df.join(
        loads.filter(col("superseded_by").isNotNull()), CREATED_ON_COLUMN, "anti"
    )


def remove_retried_loads(
    source: ParquetStore, log: EventLog, target: ParquetStore
) -> DataFrame:
    """Copy a staging table without its superseded loads, and report ``rows_kept`` per load.

    Duplicate rows within a retained load are real events and are preserved.
    """
    staged = source.read_for_copy(log.staging, target)
    loads = materialize(find_retried_loads(staged, log))
    target.replace(log.staging, drop_superseded_loads(staged, loads))

    retained_counts = (
        target.read(log.staging)
        .groupBy(CREATED_ON_COLUMN)
        .agg(count("*").alias("rows_kept"))
    )
    return loads.join(retained_counts, CREATED_ON_COLUMN, "left").withColumn(
        "rows_kept", zero_if_null("rows_kept")
    )
