"""Helpers to split recorded rows into batches and apply them to incremental reports."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shoptrail.incremental.tables import VersionedTable
from shoptrail.operators.rows import union_by_name
from shoptrail.parallel import run_in_parallel


class IncrementalReport(ABC):
    """A report, backed by versioned tables, that merges numbered batches idempotently."""

    def __init__(self, *tables: VersionedTable):
        self._tables = tables

    @abstractmethod
    def merge(self, batch_id: int, batch_df: DataFrame, /) -> None:
        """Apply a batch, skipping it if it has already been applied."""

    @abstractmethod
    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current result, or the snapshot after batch ``as_of``."""

    def retire(self, keep_from: int) -> list[str]:
        """Expire the versions before a completed batch; see ``VersionedTable.retire``."""
        return [path for table in self._tables for path in table.retire(keep_from)]


def merge_batches(
    spark: SparkSession,
    reports: Iterable[IncrementalReport],
    batches: Sequence[DataFrame],
) -> None:
    """Apply batches in order, numbered from 0, to each report. Reports are updated in parallel."""

    def apply_batches(report: IncrementalReport) -> None:
        for batch_id, batch_df in enumerate(batches):
            report.merge(batch_id, batch_df)

    run_in_parallel(spark, apply_batches, reports)


def arrival_periods(feeds: Iterable[DataFrame], period_count: int) -> list[Column]:
    """Return ordered ``received_at`` filters that split the feeds into equal time intervals."""
    micros = unix_micros("received_at")
    arrivals = union_by_name(feed.select("received_at") for feed in feeds)
    min_ts, max_ts = (
        bound or 0 for bound in arrivals.agg(F.min(micros), F.max(micros)).first()
    )
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // period_count
        for i in range(period_count + 1)
    ]
    received_at = col("received_at")
    return [
        (received_at >= timestamp_micros(lit(start)))
        & (received_at < timestamp_micros(lit(end)))
        for start, end in pairwise(boundaries)
    ]
