"""Standard reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.reports import nearest, pages, pairs, purchases, scorecard
from shoptrail.sources import tables


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and rank of each page."""
    return pages.page_popularity(tables.views(spark, data_dir))


def users_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of visitors per page, counting a user once per session."""
    return pages.users_per_page(tables.views(spark, data_dir))


def count_session_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per session and page."""
    return pages.session_page_hits(tables.views(spark, data_dir))


def transactions_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases attributed to the last page viewed in their session."""
    return purchases.transactions_per_page(*tables.history(spark, data_dir))


def transactions_per_page_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-page attribution counts with one column per transaction kind."""
    return purchases.transactions_per_page_by_kind(*tables.history(spark, data_dir))


def transactions_per_nearest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases attributed to the page viewed nearest in time within their session."""
    return nearest.transactions_per_nearest_page(*tables.history(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's mean seconds from a session's first view to its last purchase."""
    return purchases.time_to_purchase(*tables.history(spark, data_dir))


def session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to all transactions in its session."""
    return pairs.session_join(*tables.history(spark, data_dir))


def session_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that the three purchase reports select in each session."""
    return pairs.session_top_pairs(*tables.history(spark, data_dir))


def page_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, audience, attribution and conversion metrics, one row per page."""
    return scorecard.page_scorecard(*tables.history(spark, data_dir))
