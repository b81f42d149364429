"""Streaming jobs: groups of queries that run together to maintain a persisted result."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import scratch, settings
from shoptrail.incremental.batches import IncrementalReport
from shoptrail.sources.files import Folder
from shoptrail.streaming.feed import Feed

_STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_TRACK_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_JOIN_STATE_FORMAT = "spark.sql.streaming.join.stateFormatVersion"

# Applied only to keys that are not already set in the session.
STREAMING_DEFAULTS = {
    # RocksDB keeps state on disk, so it can exceed the heap size.
    _STATE_STORE_PROVIDER: _ROCKSDB_PROVIDER,
    # Merge session windows locally to reduce the rows shuffled for very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries checkpointed in ``folder``. A job rebuilt on the same folder resumes.

    ``feeds`` are the sources that drive the watermark. ``state_partitions`` defaults to the
    session's shuffle partitions and cannot change after the first run. ``count_state`` adds state
    row counts to each batch's progress metrics, at the cost of one lookup per write.
    """

    folder: Folder
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]
    feeds: Sequence[Feed] = ()
    state_partitions: int | None = None
    count_state: bool = True

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger, such as ``processingTime="1 minute"``."""
        spark = self.folder.spark
        partitions = self.state_partitions or settings.shuffle_partitions(spark)
        session_conf = spark.conf.getAll
        defaults = STREAMING_DEFAULTS | {
            # Changelogs are cheaper to write than snapshots, but must be replayed on every restart.
            _CHANGELOG_CHECKPOINTING: str(not trigger.get("availableNow")).lower(),
            _TRACK_STATE_ROWS: str(self.count_state).lower(),
        }
        if (
            session_conf.get(_STATE_STORE_PROVIDER, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        ):
            # With this format, a join uses one state store per partition instead of four.
            defaults[_JOIN_STATE_FORMAT] = "3"
        overrides = {
            key: value for key, value in defaults.items() if key not in session_conf
        }
        with settings.overridden(
            spark, overrides | {settings.SHUFFLE_PARTITIONS: str(partitions)}
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(self.folder / "_progress" / name).path
                )
                for name, writer in self.writers.items()
            ]

    def run_available(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self) -> None:
        """Close the feeds and run one last time to flush all pending state.

        The feeds are closed together because, after a restart, Spark advances the watermark only
        once every feed has produced new data.
        """
        for feed in self.feeds:
            feed.close()
        self.run_available()


def _file_sink(df: DataFrame, folder: Folder) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", folder.path)


def _side_output_sinks(
    feeds: Sequence[Feed], folder: Folder, untimely: bool
) -> dict[str, DataStreamWriter]:
    streams = {f"set_aside_{feed.log.name}": feed.set_aside(untimely) for feed in feeds}
    return {name: _file_sink(df, folder / name) for name, df in streams.items()}


def build_append_job(df: DataFrame, feeds: Sequence[Feed], folder: Folder) -> StreamJob:
    """Build a job that appends final results for on-time data to ``<folder>/result`` exactly once."""
    output = folder / "result"
    writers = {"result": _file_sink(df, output)} | _side_output_sinks(
        feeds, folder, untimely=True
    )
    return StreamJob(
        folder,
        writers,
        lambda: folder.spark.read.schema(df.schema).parquet(output.path),
        feeds,
    )


def build_merge_job(
    df: DataFrame, feeds: Sequence[Feed], folder: Folder, report: IncrementalReport
) -> StreamJob:
    """Build a job that merges each micro-batch of valid rows into a persisted report.

    Merges are idempotent: Spark retries an interrupted batch with the same ID, and the report
    applies each ID only once.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.cleaned_up():
            # A batch must be computed exactly once, even if the report skips it, for Spark to
            # commit its state. Reading it back in the job's session enables adaptive execution.
            report.merge(batch_id, scratch.materialize(batch_df, folder.spark))
        report.retire(keep_from=batch_id - settings.retained_versions(folder.spark))

    writers = {"result": df.writeStream.outputMode("update").foreachBatch(merge_batch)}
    return StreamJob(
        folder, writers | _side_output_sinks(feeds, folder, untimely=False), report.read
    )
