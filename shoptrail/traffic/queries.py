"""Traffic report queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import tables
from shoptrail.traffic import anomalies, audience, pages, robots, sections


def popularity_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by views, excluding sessions that request 30 pages within a minute."""
    return robots.popularity_without_bots(tables.views(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's view count against the baseline for that hour of day."""
    return anomalies.hourly_traffic_anomalies(tables.views(spark, data_dir))


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pages with a week-over-week comparison."""
    return pages.daily_top_pages(tables.views(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, sessions and users by week and page, with subtotals."""
    return pages.traffic_cube(tables.views(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users, plus new users, for each day."""
    return audience.rolling_active_users(tables.views(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and buyer counts by week for each weekly cohort of new users."""
    return audience.weekly_cohort_retention(*tables.history(spark, data_dir))


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, sessions, users and attributed transactions from products to the site root."""
    return sections.site_section_rollup(*tables.history(spark, data_dir))
