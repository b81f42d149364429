"""View and visitor counts per page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shoptrail.operators.joins import HotKeys
from shoptrail.operators.ranking import with_rank
from shoptrail.schema import SESSION_KEY


def page_hits(views: DataFrame) -> DataFrame:
    """Return ``page, page_count``: the views per page. Duplicate rows count as separate hits."""
    return views.groupBy("page").agg(count("*").alias("page_count"))


def page_popularity(views: DataFrame) -> DataFrame:
    """Return ``page, page_count, rank``. Tied pages share a rank and leave a gap after it."""
    return with_rank(page_hits(views), "page_count")


def session_page_hits(views: DataFrame) -> DataFrame:
    """``user_id, session_id, page, page_count``: one row per visit of a session to a page."""
    return views.groupBy(*SESSION_KEY, "page").agg(count("*").alias("page_count"))


def count_visits(visits: DataFrame) -> DataFrame:
    """Return ``page, user_per_page_count``. The input must be unique by session and page."""
    return visits.groupBy("page").agg(count("*").alias("user_per_page_count"))


def users_per_page(views: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return ``page, user_per_page_count``: visitors per page, counting a user once per session.

    If the ``hot`` sessions are given, the remaining views are co-located by session. Their ids
    then repeat within a shuffle block and compress very well.
    """
    if hot is None:
        return count_visits(session_page_hits(views))
    regular_views, hot_views = hot.split(views.select(*SESSION_KEY, "page"))
    visits = session_page_hits(hot.gather(regular_views))
    if hot_views is not None:
        visits = visits.unionByName(session_page_hits(hot_views))
    return count_visits(visits)
