"""Exact arithmetic for counts and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def to_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)``, for products of counts that could overflow 64 bits."""
    return value.cast("decimal(38,0)")


def rounded_mean(total: Column, weight: Column) -> Column:
    """Return ``total / weight`` for integer inputs, rounded half away from zero to two decimals.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005
    exactly.
    """
    hundredths = call_function(
        "div", F.abs(to_decimal(total)) * 200 + weight, to_decimal(weight) * 2
    )
    return when(total < 0, -hundredths).otherwise(hundredths) / 100


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))
