"""Repair and reload CSV lines that were rejected only for formatting errors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    regexp_replace,
    substring_index,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from shoptrail.functions.constraints import conforms_to_type
from shoptrail.functions.time import now
from shoptrail.plans.ingest import check, valid
from shoptrail.schema import CREATED_ON_COLUMN, VIEWS, EventLog, Table
from shoptrail.scratch import materialize
from shoptrail.sources.csv_logs import as_time, split_lines, typed_fields
from shoptrail.sources.parquet import ParquetStore


def reviewed_lines_table(log: EventLog) -> Table:
    """Define the table of reprocessed rejects, with their original text and repaired fields.

    ``faults`` is null for recovered lines; all other lines remain rejected.
    """
    lineage_columns = {
        "file_name": StringType(),
        "line_text": StringType(),
        "rejected_on": TimestampType(),
    }
    columns = lineage_columns | log.staging.columns | {"faults": StringType()}
    return Table(f"reviewed_{log.name}_lines", columns, nullable=True)


def _repair_timestamp(text: Column) -> Column:
    """Trim spaces, drop any fractional part and convert epoch milliseconds to seconds."""
    integer_part = regexp_replace(trim(text), r"\.[0-9]+\z", "")
    return regexp_replace(integer_part, r"\A([0-9]{10})[0-9]{3}\z", "$1")


def mend(lines: DataFrame, log: EventLog) -> DataFrame:
    """Add the log's fields parsed from ``line_text``, repairing those that fail validation.

    An overlong page has its query string removed, and an overlong transaction kind is trimmed. IDs
    are never changed and missing values are never imputed.
    """
    *_, time_col, detail_col = log.csv_header
    shortened_detail = (
        substring_index(detail_col, "?", 1) if log is VIEWS else trim(detail_col)
    )
    is_valid_detail = conforms_to_type(col(detail_col), log.staging.columns[log.detail])
    is_valid_time = as_time(col(time_col)).isNotNull()
    repaired_columns = {
        time_col: when(is_valid_time, col(time_col)).otherwise(
            _repair_timestamp(col(time_col))
        ),
        detail_col: when(is_valid_detail, col(detail_col)).otherwise(shortened_detail),
    }
    return (
        split_lines(lines, log)
        .withColumns(repaired_columns)
        .select(*lines.columns, *typed_fields(log))
    )


def reload_rejects(
    warehouse: ParquetStore, log: EventLog, created_on: datetime | None = None
) -> DataFrame:
    """Repair unreviewed rejects, stage the valid ones and return the ``reviewed_lines_table`` rows.

    Recovered rows are staged under a load ID derived from their original load, so the job is
    idempotent: a rerun never stages a line twice, even after an interruption.
    """
    reviewed_table = reviewed_lines_table(log)
    created_on = created_on or now()
    warehouse.ensure(log.rejected_lines, reviewed_table)
    rejects = warehouse.read(log.rejected_lines).withColumnRenamed(
        CREATED_ON_COLUMN, "rejected_on"
    )
    load_key = unix_micros("rejected_on")

    # Collects only one row per load to the driver.
    rejected_counts, reviewed_counts = (
        set(df.groupBy(load_key).count().collect())
        for df in (rejects, warehouse.read(reviewed_table))
    )
    for load_micros, _ in sorted(rejected_counts - reviewed_counts):
        validated = materialize(
            check(mend(rejects.filter(load_key == load_micros), log), log, created_on)
        )
        load_store = warehouse.for_load(f"mended-{load_micros}")
        load_store.append(log.staging, valid(validated))
        load_store.append(reviewed_table, validated)
    return warehouse.read(reviewed_table)
