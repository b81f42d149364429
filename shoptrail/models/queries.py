"""Entry points that train and apply the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    churn,
    forecast,
    next_page,
    outliers,
    purchases,
    recommendations,
    segments,
)
from shoptrail.sources import tables

# Monday 2024-04-08 00:00 UTC, in epoch seconds.
DEFAULT_CUTOFF = 1_712_534_400

# A week earlier, which leaves a two-week window for observing churn.
CHURN_CUTOFF = 1_711_929_600


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict purchase probability for sessions from ``cutoff`` on, given the first three views."""
    return purchases.purchase_propensity(*tables.history(spark, data_dir), cutoff)


def time_to_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual time to purchase for converting sessions from ``cutoff`` on."""
    return purchases.time_to_purchase_model(*tables.history(spark, data_dir), cutoff)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next page for every step of sessions from ``cutoff`` on."""
    return next_page.next_page_prediction(tables.views(spark, data_dir), cutoff)


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend to each user ten products that they have not viewed yet."""
    return recommendations.page_recommendations(tables.views(spark, data_dir), cutoff)


def page_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a week of forecast and actual daily views for every page."""
    return forecast.page_traffic_forecast(tables.views(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by session count, views per session and conversion rate."""
    return segments.user_segments(*tables.history(spark, data_dir))


def unusual_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's outlier score on timing, pages and purchases, with the main reason."""
    return outliers.unusual_session_scores(*tables.history(spark, data_dir))


def user_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: int = CHURN_CUTOFF
) -> DataFrame:
    """Return each known user's two-week churn probability and whether they actually churned."""
    return churn.user_churn_prediction(*tables.history(spark, data_dir), cutoff)
