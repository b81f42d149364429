"""Validation of values against a table's declared column types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, length, lit, nullif, when
from pyspark.sql.types import DataType, VarcharType

from shoptrail.schema import EventLog

# Canonical field names for code that handles both logs uniformly.
COMMON_FIELDS = ("user_id", "session_id", "event_time", "detail")


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check whether ``value`` fits a NOT NULL column of ``data_type``. Never returns null."""
    if isinstance(data_type, VarcharType):
        return value.isNotNull() & (length(value) <= data_type.length)
    return value.try_cast(data_type).isNotNull()


def failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that are false, or null if there are none."""
    failed_names = [when(~condition, name) for name, condition in checks.items()]
    return nullif(concat_ws(",", *failed_names), lit(""))


def invalid_staging_fields(log: EventLog) -> Column:
    """Return the names of the fields that violate the staging schema, or null for a valid row."""
    return failed_check_names(
        {
            common_name: conforms_to_type(col(field), log.staging.columns[field])
            for common_name, field in zip(COMMON_FIELDS, log.fields, strict=True)
        }
    )
