"""Distinct user counts from HyperLogLog sketches, which are nearly exact at low cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from shoptrail.functions.time import utc_date
from shoptrail.schema import SESSION_KEY, VIEWS

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14


def _hll_sketch(*columns: str) -> Column:
    # Hash first to combine multiple columns into one value and ensure empty strings are counted.
    return hll_sketch_agg(xxhash64(*columns), HLL_PRECISION)


def approx_users_per_page(views: DataFrame) -> DataFrame:
    """Count views exactly and estimate distinct users and sessions per page, in one pass."""
    return views.groupBy("page").agg(
        count("*").alias("page_count"),
        hll_sketch_estimate(_hll_sketch("user_id")).alias("user_estimate"),
        hll_sketch_estimate(_hll_sketch(*SESSION_KEY)).alias("session_estimate"),
    )


def daily_audiences(views: DataFrame) -> DataFrame:
    """Return ``page, event_date, view_count, audience``: mergeable daily user sketches per page."""
    return views.groupBy("page", utc_date(VIEWS.time).alias("event_date")).agg(
        count("*").alias("view_count"), _hll_sketch("user_id").alias("audience")
    )


def rolling_reach(audiences: DataFrame, days: int = 7) -> DataFrame:
    """Return views and estimated users over the trailing ``days`` for each ``daily_audiences`` row.

    A user seen on several days counts once. Each page's window holds one sketch per day.
    """
    trailing_window = (
        Window.partitionBy("page")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return audiences.select(
        "page",
        "event_date",
        F.sum("view_count").over(trailing_window).alias(f"views_{days}d"),
        hll_sketch_estimate(hll_union_agg("audience").over(trailing_window)).alias(
            "reach_estimate"
        ),
    )
