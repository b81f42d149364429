"""Data quality reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators.rows import union_by_name
from shoptrail.quality import deliveries, inflation, loads, profile, unmatched
from shoptrail.schema import LOGS
from shoptrail.sources import tables


def reconcile_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete and duplicate nightly loads, and late-arriving and future-dated rows."""
    return loads.reconcile_daily_loads(*tables.history(spark, data_dir))


def popularity_after_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the page ranking as of each nightly load, since publishing overwrites it."""
    return loads.popularity_after_each_load(tables.views(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the two unvalidated feeds."""
    return union_by_name(
        profile.profile_columns(tables.feed(spark, data_dir, log), log.fields).select(
            lit(log.feed.name).alias("table_name"), "*"
        )
        for log in LOGS
    )


def unmatched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with views but no transactions, or transactions but no views."""
    return unmatched.find_unmatched_sessions(*tables.history(spark, data_dir))


def retry_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much retried loads inflated each page's hits, rank and attributed purchases."""
    return inflation.retry_inflation(*tables.history(spark, data_dir))
