"""Readers for a data folder, a ``ParquetStore`` that holds both logs in up to three forms.

* ``staged_views`` and ``staged_trans``: validated history with load timestamps.
* ``view_feed`` and ``trans_feed``: typed but unvalidated rows with their arrival time.
* ``view_lines`` and ``trans_lines``: archived raw lines from delivered CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schema import LOGS, TRANS, VIEWS, EventLog
from shoptrail.sources.parquet import ParquetStore


def read_staged(spark: SparkSession, data_dir: str, log: EventLog) -> DataFrame:
    """Read the staged history of a log."""
    return ParquetStore(spark, data_dir).read(log.staging)


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged page views."""
    return read_staged(spark, data_dir, VIEWS)


def history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged page views and transactions."""
    return read_staged(spark, data_dir, VIEWS), read_staged(spark, data_dir, TRANS)


def feed(spark: SparkSession, data_dir: str, log: EventLog) -> DataFrame:
    """Read the recorded feed of a log."""
    return ParquetStore(spark, data_dir).read(log.feed)


def feeds(spark: SparkSession, data_dir: str) -> dict[EventLog, DataFrame]:
    """Read the recorded feeds of both logs."""
    return {log: feed(spark, data_dir, log) for log in LOGS}


def lines(spark: SparkSession, data_dir: str, log: EventLog) -> DataFrame:
    """Read the archived CSV lines of a log."""
    return ParquetStore(spark, data_dir).read(log.archive)
