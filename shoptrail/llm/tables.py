"""Materialized tables with known row counts, and distributed sums, samples and prefix sums."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_distinct,
    get,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail import settings
from shoptrail.llm.blocks import Columns, map_batches
from shoptrail.operators.joins import HotKeys
from shoptrail.scratch import materialize_counted

SMALL_TABLE_ROWS = "spark.shoptrail.smallTableRows"

ARRAY_SLICES_SCHEMA = "slice int, numbers binary"
_SLICE_LENGTH = 4096
_SAMPLED_IDS_PER_RANGE = 200


@dataclass(frozen=True)
class Counted:
    """A materialized table of a few fixed-width columns, with its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "Counted":
        """Materialize ``df`` in the shared scratch directory, counting rows during the write."""
        return cls(*materialize_counted(df))

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be small enough to broadcast or process in one task."""
        return self.count <= int(
            self.rows.sparkSession.conf.get(SMALL_TABLE_ROWS, "500000")
        )

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``df`` on this table's first column, broadcasting if small and salting if not."""
        join_key = self.rows.columns[0]
        if self.is_small:
            return df.join(broadcast(self.rows), join_key, how)
        return HotKeys.find(df, [join_key]).join(df, self.rows, how)

    def restrict(self, df: DataFrame, how: str = "semi") -> DataFrame:
        """Semi- or anti-join ``df`` to this table of keys. Keys in ``df`` are assumed unique."""
        return df.join(
            broadcast(self.rows) if self.is_small else self.rows, self.rows.columns, how
        )

    def renamed(self, *names: str) -> "Counted":
        """Return this table with its columns renamed."""
        return Counted(self.rows.toDF(*names), self.count)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key, with the greatest ``content``.

    The keys are checked first, so full rows are shuffled only if there are duplicates.
    """
    keyed_df = df.filter(col(key).isNotNull())
    row_count, key_count = keyed_df.agg(F.count("*"), count_distinct(key)).first()
    if row_count == key_count:
        return keyed_df
    max_row = max_by(struct("*"), struct(content))
    return keyed_df.groupBy(key).agg(max_row.alias("kept")).select("kept.*")


def bounded_sample(df: DataFrame, key: str, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of ``row_count`` rows, chosen and ordered by a ``key`` hash."""
    key_hash = pmod(xxhash64(key, lit("sample")), lit(1 << 40))
    # Pre-filter so that each task does not return a full sample of its own.
    fraction = (1.2 * max_rows + 100) / max(row_count, 1)
    return (
        df.filter(key_hash < fraction * (1 << 40))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def array_slices(values: np.ndarray) -> Columns:
    """Split a task's array into ``ARRAY_SLICES_SCHEMA`` rows for ``sum_arrays``."""
    flat = values.ravel()
    starts = range(0, flat.size, _SLICE_LENGTH)
    return [
        list(starts),
        [flat[start : start + _SLICE_LENGTH].tobytes() for start in starts],
    ]


def sum_arrays(slices: DataFrame, shape: Sequence[int], dtype: type) -> np.ndarray:
    """Sum per-task arrays of ``dtype`` slice by slice, collecting only the total to the driver."""

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["slice"].to_pylist(), batch["numbers"]):
                addend = np.frombuffer(values.as_buffer(), dtype).astype(np.float64)
                sums[start] = sums.get(start, 0) + addend
        yield [list(sums), [values.tobytes() for values in sums.values()]]

    total = np.zeros(math.prod(shape))
    for start, values in map_batches(
        slices.repartition("slice"), sum_slices, ARRAY_SLICES_SCHEMA
    ).collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values)
    return total.reshape(shape)


def bucket_by_id_range(docs: DataFrame) -> tuple[Column, int]:
    """Return a column assigning rows to balanced ``doc_id`` range buckets, and the bucket count.

    The bounds come from a sample of the id column and affect only the layout. They are fixed, so a
    retried task partitions rows identically. Null ids go to the first bucket.
    """
    partition_count = settings.shuffle_partitions(docs.sparkSession)
    ids = docs.select(col("doc_id").cast("long")).dropna()
    sample = bounded_sample(
        ids, "doc_id", ids.count(), partition_count * _SAMPLED_IDS_PER_RANGE
    ).toArrow()
    parts = np.array_split(np.sort(sample["doc_id"]), partition_count)
    bounds = np.unique([part[-1] for part in parts if len(part)] or [0])

    def bisect_step(low: Column, step: Column) -> Column:
        exceeds_bound = get(lit(bounds), low + step - 1) < col("doc_id")
        return when(exceeds_bound, low + step).otherwise(low)

    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return least(aggregate(steps, lit(0), bisect_step), lit(len(bounds) - 1)), len(
        bounds
    )


def exclusive_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], bucket_col: str, amount: Column
) -> DataFrame:
    """For each group and bucket, sum ``amount`` over the group's earlier buckets as ``before``."""
    window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    totals = df.groupBy(*group_cols, bucket_col).agg(F.sum(amount).alias("total"))
    prefix_sum = F.sum("total").over(window) - col("total")
    return totals.select(*group_cols, bucket_col, prefix_sum.alias("before"))
