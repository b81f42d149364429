"""Session tables for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schema import LOGS, SESSION_KEY
from shoptrail.sessions import concurrency, sampling, summary, visits
from shoptrail.sources import tables
from shoptrail.sources.parquet import ParquetStore


def session_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ``sessions`` table with one row per session and return it."""
    store = ParquetStore.at(spark, target)
    return store.save(
        "sessions", summary.session_summary(*tables.history(spark, data_dir))
    )


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's events into visits at inactivity gaps longer than 30 minutes."""
    return visits.sessionize_by_gap(*tables.history(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return concurrency.peak_concurrent_sessions(tables.views(spark, data_dir))


def sample_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a 10% session sample of both logs and return each sampled session's row counts."""
    source = ParquetStore(spark, data_dir)
    store = ParquetStore.at(spark, target)
    samples = [sampling.write_sample(source, log, store) for log in LOGS]
    return summary.session_bounds(*samples).select(
        *SESSION_KEY, "view_count", "trans_count"
    )
