"""Window functions for keys with too many rows to sort in one task.

Each key's rows are split into slices by ranges of the first sort column. The slices are processed
in parallel, then combined using one or two boundary or summary rows per slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    lead,
    row_number,
)

from shoptrail.functions.time import period


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a key's rows, computed in reverse order if ``backward``.

    The current row is included unless ``exclusive`` is set. ``combine`` must be able to merge its
    own partial results, like ``sum``, ``product``, ``min`` and ``max``.
    """

    combine: Callable[[Column], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression, always sorting nulls first."""
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.exclusive else 0
        )
        return self.combine(self.value).over(frame)


def neighbours(
    row: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> dict[str, Column]:
    """Return standard window expressions for ``next`` (the lead of ``row``) and ``is_first``."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return {"next": lead(row).over(window), "is_first": row_number().over(window) == 1}


def with_sliced_neighbours(
    rows: DataFrame,
    row: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    width: int,
) -> DataFrame:
    """Add the ``neighbours`` columns. Only each slice's first and last rows are sorted per key.

    ``order_by`` must be unique within a key. Its first column must be an integer, which is
    bucketed into slices of size ``width``.
    """
    windowed = (
        rows.withColumn("_slice", period(order_by[0], width))
        .withColumns(neighbours(row, [*keys, "_slice"], order_by))
        .drop("_slice")
    )
    is_boundary = col("is_first") | col("next").isNull()
    cross_slice_cols = neighbours(row, keys, order_by)
    boundary_rows = windowed.filter(is_boundary).withColumns(
        cross_slice_cols | {"next": coalesce("next", cross_slice_cols["next"])}
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows)


def with_sliced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    width: int,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate.

    The first ``order_by`` column must be an integer, which is bucketed into slices of size
    ``width``. Each slice starts with a seed row holding the aggregate of all preceding slices.
    """
    sliced = rows.withColumns(
        {"_slice": period(order_by[0], width)}
        | {name: agg.value for name, agg in aggregates.items()}
    )
    column_aggs = {
        name: agg._replace(value=col(name)) for name, agg in aggregates.items()
    }
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[agg.combine(agg.value).alias(name) for name, agg in column_aggs.items()])
        .withColumns(
            {
                name: agg._replace(exclusive=True).over(keys, ["_slice"])
                for name, agg in column_aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    # Seed rows have null sort columns, so they sort first and can be filtered out afterwards.
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg.over([*keys, "_slice"], order_by)
                for name, agg in column_aggs.items()
            }
        )
        .filter(col(order_by[0]).isNotNull())
        .drop("_slice")
    )
