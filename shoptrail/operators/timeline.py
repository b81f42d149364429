"""Skew-tolerant window operations over session or user timelines of any length."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shoptrail import settings
from shoptrail.functions.time import period
from shoptrail.operators.joins import HotKeys, lookup
from shoptrail.operators.ranking import get_top_ranked
from shoptrail.operators.slices import (
    RunningAggregate,
    neighbours,
    with_sliced_neighbours,
    with_sliced_running_aggregates,
)
from shoptrail.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timelines:
    """Rows ordered within each key, split into ``short`` (regular) and ``long`` (hot) timelines.

    Nearly all timelines are short. They are shuffled once and processed with standard window
    functions. The timelines of hot keys, such as the guest account's unbounded session, are split
    into time slices instead. The first ``order`` column must be a time in seconds.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
    ) -> "Timelines":
        """Build one timeline for each value of ``hot_keys.keys``."""
        short_df, long_df = hot_keys.split(df)
        return cls(hot_keys.keys, order_by, hot_keys.gather(short_df), long_df)

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long timelines."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def by(self, column: str) -> "Timelines":
        """Subdivide each timeline by adding ``column`` to the partition keys."""
        return replace(self, keys=[*self.keys, column])

    def pruned(self, keys_df: DataFrame) -> "Timelines":
        """Filter short timelines to the keys in ``keys_df`` to save sorting; keep all long ones."""
        keys = [*self.keys]
        return replace(
            self, short=self.short.join(keys_df.select(keys).distinct(), keys)
        )

    def transform(self, transform_fn: Transform) -> "Timelines":
        """Apply a row-wise transformation that preserves the keys."""
        return self._map(transform_fn, transform_fn)

    def with_copies(self, distinct: bool = False) -> "Timelines":
        """Add ``copies``, the number of identical rows that each row represents.

        Long timelines are always deduplicated, since slicing cannot separate identical rows. Short
        timelines skip that cost unless ``distinct`` is set.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.columns).agg(count("*").alias("copies"))

        def add_unit_count(df: DataFrame) -> DataFrame:
            return df.withColumn("copies", lit(1).cast("long"))

        return self._map(deduplicate if distinct else add_unit_count, deduplicate)

    def with_next(self, *columns: str) -> "Timelines":
        """Add ``is_first`` and ``next``, a struct of the following row's ``columns`` or null.

        The sort key must be unique within each long timeline, as it is after ``with_copies``.
        """
        row = struct(*columns)
        return self._map(
            lambda df: df.withColumns(neighbours(row, self.keys, self.order)),
            lambda df: with_sliced_neighbours(
                df, row, self.keys, self.order, self._slice_width
            ),
        )

    def with_running(self, **aggregates: RunningAggregate) -> "Timelines":
        """Add one column per running aggregate."""
        window_cols = {
            name: agg.over(self.keys, self.order) for name, agg in aggregates.items()
        }
        return self._map(
            lambda df: df.withColumns(window_cols),
            lambda df: with_sliced_running_aggregates(
                df, self.keys, self.order, self._slice_width, **aggregates
            ),
        )

    def keep_least(self, value: Column) -> "Timelines":
        """Keep the rows with the minimum ``value`` in each timeline, including all ties."""

        def keep_min_sliced(df: DataFrame) -> DataFrame:
            sliced = df.withColumn("_slice", period(self.order[0], self._slice_width))
            candidates = materialize(
                get_top_ranked(sliced, [*self.keys, "_slice"], value)
            )
            min_per_key = candidates.groupBy(*self.keys).agg(
                F.min(value).alias("_least")
            )
            joined = lookup(candidates, min_per_key, self.keys)
            return joined.filter(value == col("_least")).select(*df.columns)

        return self._map(
            lambda df: get_top_ranked(df, self.keys, value), keep_min_sliced
        )

    @property
    def _slice_width(self) -> int:
        return settings.slice_seconds(self.short.sparkSession)

    def _map(self, short_fn: Transform, long_fn: Transform) -> "Timelines":
        long_df = None if self.long is None else long_fn(self.long)
        return replace(self, short=short_fn(self.short), long=long_df)
