"""Column-level profiling of incoming data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from shoptrail.functions.numbers import zero_if_null, sum_if


def _column_profile(name: str) -> Column:
    value = col("value")
    is_target_column = col("column_name") == name
    has_value = is_target_column & value.isNotNull()
    length = when(is_target_column, F.length(value))
    most_frequent = F.min(when(has_value, struct(-col("rows"), value, "rows")))
    return struct(
        lit(name).alias("column_name"),
        sum_if(is_target_column, "rows").alias("row_count"),
        sum_if(is_target_column & value.isNull(), "rows").alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(most_frequent["rows"]).alias("top_count"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, length range and mode in one scan.

    Values are compared as strings, and ties for the mode resolve to the smallest value. The result
    has one row per column even if the input is empty.
    """
    frequencies = (
        df.select(*[col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    profiles = frequencies.agg(array(*map(_column_profile, columns)).alias("profiles"))
    return profiles.select(inline("profiles"))
