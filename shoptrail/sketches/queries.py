"""Approximate reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators.rows import union_by_name
from shoptrail.sketches import audiences, distributions, similarity
from shoptrail.sources import tables
from shoptrail.sources.parquet import ParquetStore


def approx_users_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and sessions per page."""
    return audiences.approx_users_per_page(tables.views(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save daily user sketches per page and estimate seven-day reach from the sketches alone."""
    daily_sketches = audiences.daily_audiences(tables.views(spark, data_dir))
    return audiences.rolling_reach(
        ParquetStore.at(spark, target).save("daily_audiences", daily_sketches)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages and users that each account for at least 0.5% of all views."""
    views = tables.views(spark, data_dir)
    return union_by_name(
        distributions.heavy_hitters(views, column).select(
            lit(column).alias("dimension"), "*"
        )
        for column in ("page", "user_id")
    ).withColumnRenamed("total_rows", "total_views")


def approx_time_to_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of session time to purchase."""
    return distributions.time_to_purchase_quantiles(*tables.history(spark, data_dir))


def approx_similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages that share at least 30% of their users."""
    return similarity.similar_pages(tables.views(spark, data_dir))
