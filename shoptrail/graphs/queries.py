"""Graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.graphs import communities, identity, importance, markov
from shoptrail.sources import tables


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every page from observed page transitions."""
    return importance.page_importance(tables.views(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to every page."""
    return importance.click_depth(tables.views(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to purchase."""
    return markov.page_purchase_probability(*tables.history(spark, data_dir))


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions lost by removing each of the ten most viewed pages."""
    return markov.removal_effect_attribution(*tables.history(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected by shared session ids."""
    return identity.linked_user_groups(*tables.history(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that visitors mostly navigate within."""
    return communities.page_communities(tables.views(spark, data_dir))
