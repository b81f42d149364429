"""Hot key detection and salted joins for skewed data.

Each hot key gets a number of salt buckets (``_lanes``). One side of the join is distributed across
the buckets and the other is replicated to all of them, so every match is produced exactly once.
Spark can still broadcast either side if it turns out to be small.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail import settings
from shoptrail.operators.rows import union_by_name

# Caps the hot key table, which is collected and broadcast. A key beyond the cap accounts for less
# than 1 / MAX_HOT_KEYS of the load and is left unsalted, like any regular key.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the minimum hot key size.
SAMPLED_ROWS_PER_HOT_KEY = 50

# Salt buckets and tiles are hash partitioned. Keeping them small limits skew from collisions.
SPLITS_PER_AVERAGE_PARTITION = 4


def _find_skewed_keys(key_loads: DataFrame) -> tuple[DataFrame | None, float, float]:
    """Return the skewed keys (or ``None``), the target split size and the total load.

    A key is skewed if its ``_load`` exceeds both half the load of an average shuffle partition and
    ``min_hot_rows``, below which a separate task is not worth the overhead.
    """
    spark = key_loads.sparkSession
    load = col("_load")
    threshold = settings.min_hot_rows(spark)
    observation = Observation()
    # Spark drops the observation if any step is empty, so a null-load sentinel row passes them all.
    sentinel = spark.range(1, numPartitions=1).select(
        lit(None).cast("double").alias("_load")
    )
    skewed_keys = (
        union_by_name([key_loads, sentinel])
        .observe(observation, F.sum(load).alias("load"))
        .filter((load > threshold) | load.isNull())
        .orderBy(load.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    total = observation.get["load"] or 0.0
    threshold = max(threshold, total / (2 * settings.shuffle_partitions(spark)))
    skewed_keys = skewed_keys.filter(pc.field("_load") > threshold)
    split_size = threshold / SPLITS_PER_AVERAGE_PARTITION
    return (
        (spark.createDataFrame(skewed_keys) if skewed_keys.num_rows else None),
        split_size,
        total,
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` too frequent for one task, each with its salt bucket count (``_lanes``).

    ``row_count`` is the estimated total number of rows across all keys, hot or not.
    """

    keys: Sequence[str]
    values: DataFrame | None
    lane: str = "_lane"
    row_count: float = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: float = math.inf
    ) -> "HotKeys":
        """Detect hot keys from a sample of ``rows``. Sampling only affects partitioning.

        Pass ``row_count``, or an upper bound on it, to skip detection for small tables.
        """
        min_hot_rows = settings.min_hot_rows(rows.sparkSession)
        if row_count <= min_hot_rows:
            return cls(keys, None)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
        sample = rows.select(*keys).sample(fraction=fraction, seed=0)
        key_loads = sample.groupBy(*keys).agg((count("*") / fraction).alias("_load"))
        skewed_keys, bucket_size, total = _find_skewed_keys(key_loads)
        num_salts = ceil(col("_load") / bucket_size).alias("_lanes")
        return cls(
            keys,
            None if skewed_keys is None else skewed_keys.select(*keys, num_salts),
            row_count=total,
        )

    @property
    def join_keys(self) -> list[str]:
        """The join columns: ``keys``, plus the salt column if there are hot keys."""
        return [*self.keys] if self.values is None else [*self.keys, self.lane]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into regular-key rows and hot-key rows (``None`` if no key is hot)."""
        if self.values is None:
            return rows, None
        hot_values = broadcast(self.values)
        keys = [*self.keys]
        return rows.join(hot_values, keys, "anti"), rows.join(hot_values, keys, "semi")

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition regular-key rows by key, keeping partition size bounded as the table grows.

        By default, Spark sizes partitions by compressed bytes and caps their number at the shuffle
        partitions setting. Narrow rows need tens of times their compressed size to sort and group.
        """
        spark = rows.sparkSession
        num_tasks = math.ceil(self.row_count / settings.sorted_rows_per_task(spark))
        if num_tasks <= 1:
            return rows.repartition(*self.keys)
        return rows.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *self.keys
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt. Hashing in the partition ID spreads out duplicate rows."""
        row_hash = xxhash64(*rows.columns, spark_partition_id())
        return self._assign(
            rows,
            lambda num_salts: when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(
                0
            ),
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._assign(
            rows, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt skewed ``rows`` and join them to a lookup table with few rows per key.

        Supports inner, left, semi and anti joins.
        """
        return (
            self.deal(rows)
            .join(self.copy(lookup_df), self.join_keys, how)
            .drop(self.lane)
        )

    def _assign(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.values is None:
            return rows
        return rows.join(broadcast(self.values), [*self.keys], "left").select(
            *rows.columns, salt_fn(coalesce("_lanes", lit(1))).alias(self.lane)
        )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has few rows per key.

    Detecting hot keys takes an extra scan of ``rows``. If that is expensive, build ``HotKeys`` from
    a cheaper table with the same skew and use its ``join`` method.
    """
    return HotKeys.find(rows, keys).join(rows, lookup_df, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``lookup`` function that shuffles and sorts ``rows`` only once."""
    hot_keys = HotKeys.find(rows, keys, row_count)
    num_tasks = settings.partitions_for(rows.sparkSession, row_count)
    salted = (
        hot_keys.deal(rows)
        .repartition(num_tasks, *hot_keys.join_keys)
        .sortWithinPartitions(hot_keys.join_keys)
    )
    salted.persist()

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated = hot_keys.copy(lookup_df).repartition(
            num_tasks, *hot_keys.join_keys
        )
        return salted.join(replicated.hint("merge"), hot_keys.join_keys).drop(
            hot_keys.lane
        )

    try:
        yield join
    finally:
        salted.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing partitions by output size rather than input size.

    Each key produces the cross product of its left and right rows. Large cross products are split
    into a grid of tiles, and each input row is replicated only along its grid row or column.
    """
    sides = {"_left": left, "_right": right}
    key_counts = (
        union_by_name(
            df.select(*keys, lit(True).alias(side)) for side, df in sides.items()
        )
        .groupBy(*keys)
        .agg(*[count(side).alias(side) for side in sides])
    )
    match_count = col("_left") * 1.0 * col("_right")
    skewed_keys, tile_size, _ = _find_skewed_keys(
        key_counts.withColumn("_load", match_count)
    )

    def build_hot_keys(side: str, other_side: str) -> HotKeys:
        bucket_size = greatest(lit(math.sqrt(tile_size)), tile_size / col(other_side))
        num_salts = ceil(col(side) / bucket_size).alias("_lanes")
        return HotKeys(
            keys,
            None if skewed_keys is None else skewed_keys.select(*keys, num_salts),
            f"{side}_lane",
        )

    left_hot_keys = build_hot_keys("_left", "_right")
    right_hot_keys = build_hot_keys("_right", "_left")
    tile_keys = list(dict.fromkeys(left_hot_keys.join_keys + right_hot_keys.join_keys))
    # An explicit partition count stops Spark from coalescing tiles because their input is small.
    num_tasks = settings.shuffle_partitions(left.sparkSession)
    left_tiles = right_hot_keys.copy(left_hot_keys.deal(left)).repartition(
        num_tasks, *tile_keys
    )
    right_tiles = left_hot_keys.copy(right_hot_keys.deal(right)).repartition(
        num_tasks, *tile_keys
    )
    return left_tiles.join(right_tiles, tile_keys).drop(
        left_hot_keys.lane, right_hot_keys.lane
    )
