"""Log delivery checks for duplicate files and late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from shoptrail.functions.constraints import invalid_staging_fields
from shoptrail.functions.numbers import to_decimal
from shoptrail.functions.time import DAY, HOUR, MINUTE, WEEK
from shoptrail.operators.joins import lookup
from shoptrail.schema import EventLog
from shoptrail.scratch import materialize
from shoptrail.sources.csv_logs import is_blank

TOLERANCES = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, WEEK)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return ``file_name, original_file, line_count`` for files that duplicate an earlier file.

    Loaders identify files by name only, so these duplicates are staged again. Only data lines are
    compared and counted, ignoring order, since headers and blank lines are never staged. A file's
    fingerprint is two sums of line hashes, which can be aggregated in parallel. The original is
    the earliest file to arrive, with ties broken by the smallest name.
    """
    is_non_blank = ~is_blank(col("line_text"))
    file_metadata = lines.groupBy("file_name").agg(
        F.min(when(is_non_blank, col("line_no"))).alias("header_no"),
        F.min("delivered_at").alias("arrived"),
    )
    hash_sums = [
        F.sum(to_decimal(xxhash64(lit(salt), "line_text"))) for salt in range(2)
    ]
    fingerprints = materialize(
        lookup(lines, file_metadata, ["file_name"])
        .filter(is_non_blank & (col("line_no") > col("header_no")))
        .groupBy("file_name", "arrived")
        .agg(array(*hash_sums).alias("fingerprint"), count("*").alias("line_count"))
    )
    earliest_file = F.min(struct("arrived", "file_name"))["file_name"]
    originals = fingerprints.groupBy("fingerprint").agg(
        earliest_file.alias("original_file")
    )
    return (
        lookup(fingerprints, originals, ["fingerprint"])
        .filter("file_name != original_file")
        .select("file_name", "original_file", "line_count")
    )


def feed_lateness(
    feed: DataFrame, log: EventLog, tolerances: Sequence[int] = TOLERANCES
) -> DataFrame:
    """Count the valid rows that arrive too late or too early for each tolerance, in seconds.

    Event-time jobs exclude such rows and wait more than twice the tolerance before finalizing a
    result. This report shows the trade-off between completeness and latency.
    """
    delay = unix_seconds("received_at") - col(log.time)
    tolerance_structs = [
        struct(
            lit(tolerance).alias("tolerance_seconds"),
            count("*").alias("valid_rows"),
            count_if(delay > tolerance).alias("late_rows"),
            count_if(delay < -tolerance).alias("early_rows"),
        )
        for tolerance in tolerances
    ]
    out_of_tolerance_count = col("late_rows") + col("early_rows")
    return (
        feed.filter(invalid_staging_fields(log).isNull())
        .agg(array(*tolerance_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn("untimely_share", try_divide(out_of_tolerance_count, "valid_rows"))
    )
