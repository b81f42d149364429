"""Navigation queries that read their input from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.navigation import patterns, transitions
from shoptrail.sources import tables


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each page-to-page transition."""
    return transitions.page_transitions(tables.views(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits, bounces and dwell time per page."""
    return transitions.page_engagement(tables.views(spark, data_dir))


def page_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for pages viewed together in at least 1% of sessions."""
    return patterns.page_association_rules(tables.views(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page sequences that occur in at least 1% of sessions."""
    return patterns.frequent_page_sequences(tables.views(spark, data_dir))
