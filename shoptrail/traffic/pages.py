"""Daily and weekly page traffic aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    when,
)

from shoptrail.functions.numbers import zero_if_null, sum_columns
from shoptrail.functions.time import utc_date, week_start
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.rows import union_by_name
from shoptrail.schema import SESSION_KEY, VIEWS
from shoptrail.scratch import materialize


def daily_page_hits(views: DataFrame) -> DataFrame:
    """Count views per page and UTC day, returning ``event_date, page, page_count``."""
    return views.groupBy(utc_date(VIEWS.time).alias("event_date"), "page").agg(
        count("*").alias("page_count")
    )


def daily_top_pages(views: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` pages, including ties, with view share and hits a week earlier."""
    hits = materialize(daily_page_hits(views))
    daily_totals = hits.groupBy("event_date").agg(
        F.sum("page_count").alias("day_count")
    )
    prior_week_hits = hits.select(
        date_add("event_date", 7).alias("event_date"),
        "page",
        col("page_count").alias("count_week_before"),
    )
    return (
        with_rank(hits, "page_count", within=["event_date"], top=top)
        .join(daily_totals, "event_date")
        .join(prior_week_hits, ["event_date", "page"], "left")
        .select(
            "event_date",
            "page",
            "page_count",
            "rank",
            (col("page_count") / col("day_count")).alias("share"),
            zero_if_null("count_week_before").alias("count_week_before"),
        )
    )


def _weekly_user_rollup(views: DataFrame, *columns: str) -> DataFrame:
    """Count views and distinct sessions by user, ``columns`` and week (null for all weeks)."""
    weeks = explode(array(week_start(VIEWS.time), lit(None)))
    session_count = count_distinct("session_id")
    return (
        views.select(*SESSION_KEY, *columns, weeks.alias("week_start"))
        .groupBy("user_id", *columns, "week_start")
        .agg(count("*").alias("view_count"), session_count.alias("session_count"))
    )


def traffic_cube(views: DataFrame) -> DataFrame:
    """Count views and exact distinct sessions and users by week and page, with all subtotals.

    Each session belongs to one user, so per-user counts are additive and the grand total is as
    parallel as any other grain. Partial aggregation by page barely reduces the row count, so
    non-hot users are shuffled once and aggregated locally, while hot users are distributed by
    page and session.
    """
    hot_users = HotKeys.find(views, ["user_id"])
    non_hot_views, hot_views = hot_users.split(views)
    user_rollups = [
        _weekly_user_rollup(views),
        _weekly_user_rollup(hot_users.gather(non_hot_views), "page"),
    ]
    if hot_views is not None:
        user_rollups.append(_weekly_user_rollup(hot_views, "page"))

    has_week = col("week_start").isNotNull()
    has_page = col("page").isNotNull()
    grain = (
        when(has_week & has_page, "week_page")
        .when(has_week, "week")
        .when(has_page, "page")
        .otherwise("total")
    )
    return (
        union_by_name(user_rollups)
        .groupBy("week_start", "page")
        .agg(
            *sum_columns("view_count", "session_count"), count("*").alias("user_count")
        )
        .select(grain.alias("grain"), "*")
    )
