"""All-or-nothing loading of each delivered file."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.time import timestamp_literal
from shoptrail.operators.joins import HotKeys
from shoptrail.plans.ingest import check
from shoptrail.schema import CREATED_ON_COLUMN, EventLog
from shoptrail.scratch import materialize
from shoptrail.sources.csv_logs import is_blank, parse_lines
from shoptrail.sources.parquet import ParquetStore


def load_files_strict(
    lines: DataFrame, log: EventLog, warehouse: ParquetStore, created_on: datetime
) -> DataFrame:
    """Stage the archived files whose data lines are all valid, and return each file's load status.

    A single invalid line rejects the whole file. Rejected files are quarantined line for line in
    the archive format, so they can be repaired at ``first_bad_line`` and resubmitted.
    """
    hot_keys = HotKeys.find(lines, ["file_name"])
    is_non_blank = ~is_blank(col("line_text"))
    headers = materialize(
        lines.groupBy("file_name").agg(
            F.min(when(is_non_blank, col("line_no"))).alias("header_no")
        )
    )
    is_data = is_non_blank & (col("line_no") > col("header_no"))
    is_invalid = is_data & col("faults").isNotNull()
    file_statuses = materialize(
        check(parse_lines(hot_keys.join(lines, headers), log), log, created_on)
        .groupBy("file_name", "header_no")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )

    lines_with_status = hot_keys.join(lines, file_statuses).withColumn(
        CREATED_ON_COLUMN, timestamp_literal(created_on)
    )
    is_accepted = col("accepted")
    warehouse.append(log.refused_files, lines_with_status.filter(~is_accepted))
    warehouse.append(
        log.traced_staging,
        parse_lines(lines_with_status.filter(is_accepted & is_data), log),
    )

    loaded_counts = (
        warehouse.read(log.traced_staging)
        .filter(col(CREATED_ON_COLUMN) == timestamp_literal(created_on))
        .groupBy("file_name")
        .agg(count("*").alias("rows_loaded"))
    )
    return (
        file_statuses.drop("header_no")
        .join(loaded_counts, "file_name", "left")
        .withColumn("rows_loaded", zero_if_null("rows_loaded"))
    )
