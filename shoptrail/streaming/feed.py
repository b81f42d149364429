"""Streaming source for a log: a folder that receives unvalidated Parquet data in arrival order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptrail import settings
from shoptrail.functions.constraints import invalid_staging_fields
from shoptrail.functions.time import HOUR, MINUTE
from shoptrail.schema import EventLog
from shoptrail.sources.files import Folder

# A row is on time if its event time and arrival time differ by at most this, in either direction.
CLOCK_TOLERANCE = HOUR

# Files may become visible out of order, as long as their rows arrived less than this far apart.
DELIVERY_SLACK = 10 * MINUTE

# The maximum event time can be an hour ahead of its arrival time while a later row is an hour
# behind. The delay covers both hours so that the watermark never drops an on-time row.
WATERMARK_DELAY = f"{2 * CLOCK_TOLERANCE + DELIVERY_SLACK} seconds"

# Sentinel timestamp, later than any valid event time.
END_OF_TIME = 2**32


def _is_within_tolerance(log: EventLog) -> Column:
    arrival = unix_seconds("received_at")
    return col(log.time).between(arrival - CLOCK_TOLERANCE, arrival + CLOCK_TOLERANCE)


@dataclass(frozen=True)
class Feed:
    """A source with data in ``<folder>/rows`` and an end-of-stream marker in ``<folder>/closed``."""

    log: EventLog
    folder: Folder

    def deliver(self, df: DataFrame) -> None:
        """Append rows. Their arrival times must not precede those already delivered."""
        df.write.parquet((self.folder / "rows").path, mode="append")

    def close(self) -> None:
        """Write the end-of-stream marker so that jobs flush all pending state."""
        sentinel_df = self.folder.spark.range(
            END_OF_TIME, END_OF_TIME + 1, numPartitions=1
        )
        sentinel_df.toDF(self.log.time).write.parquet(
            (self.folder / "closed").path, mode="append"
        )

    def valid(self) -> DataFrame:
        """Stream the rows that pass staging validation, including late ones."""
        return self._in_batches().filter(invalid_staging_fields(self.log).isNull())

    def timely(self, predicate: Column | None = None) -> DataFrame:
        """Stream valid, on-time rows with a watermark on the event time column ``event_at``.

        Rows outside the clock tolerance are dropped before watermarking, so clock skew cannot make
        other rows late. Pass any filter as ``predicate``: Spark would push a downstream filter
        below the watermark, where it would drop the end-of-stream marker.

        A backlog is always read as one batch, since one file could make the next file's rows late.
        """
        df = self._stream("rows").filter(
            invalid_staging_fields(self.log).isNull() & _is_within_tolerance(self.log)
        )
        df = df if predicate is None else df.filter(predicate)
        return (
            df.unionByName(self._stream("closed").fillna(""))
            .select(
                *self.log.fields, timestamp_seconds(self.log.time).alias("event_at")
            )
            .withWatermark("event_at", WATERMARK_DELAY)
            .filter(col("event_at") < timestamp_seconds(lit(END_OF_TIME)))
        )

    def set_aside(self, include_untimely: bool) -> DataFrame:
        """Stream invalid rows, and optionally out-of-tolerance rows, with their ``faults``."""
        errors = invalid_staging_fields(self.log)
        if include_untimely:
            errors = coalesce(errors, when(~_is_within_tolerance(self.log), "untimely"))
        return (
            self._in_batches().withColumn("faults", errors).filter(errors.isNotNull())
        )

    def delivered(self) -> DataFrame:
        """Read all rows delivered so far as a batch DataFrame."""
        return self.folder.spark.read.schema(self.log.feed.schema).parquet(
            self._source("rows")
        )

    def _source(self, name: str) -> str:
        source = self.folder / name
        source.create()
        return source.path

    def _stream(self, name: str, **options: str) -> DataFrame:
        reader = self.folder.spark.readStream.schema(self.log.feed.schema).options(
            **options
        )
        return reader.parquet(self._source(name))

    def _in_batches(self) -> DataFrame:
        return self._stream("rows", **settings.batch_limit_options(self.folder.spark))
