"""Entry points that run the purchase analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.purchases import (
    buyers,
    comparison,
    funnel,
    multi_touch,
    preceding_page,
    timing,
)
from shoptrail.sources import tables


def transaction_preceding_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the last page viewed at or before it in the same session."""
    return preceding_page.transaction_preceding_page(*tables.history(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the buyer's views in the preceding week, under three rules."""
    return multi_touch.multi_touch_attribution(*tables.history(spark, data_dir))


def compare_attribution_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's credit under the last-page, nearest-page and preceding-page rules."""
    return comparison.compare_attribution_rules(*tables.history(spark, data_dir))


def time_to_purchase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact weekly percentiles of session time to purchase."""
    return timing.time_to_purchase_distribution(*tables.history(spark, data_dir))


def purchase_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of sessions that have not yet converted, by elapsed minute."""
    return timing.purchase_survival_curve(*tables.history(spark, data_dir))


def user_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time and sessions to first purchase, and median gap between purchases."""
    return buyers.user_purchase_history(*tables.history(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach the product, cart, checkout and purchase steps, in that order."""
    return funnel.purchase_funnel(*tables.history(spark, data_dir))


def top_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common paths of up to four pages before a session's first purchase."""
    return funnel.top_purchase_paths(*tables.history(spark, data_dir))
