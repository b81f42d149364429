"""Event log transformations shared by most session analyses."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS, EventLog

# Break timestamp ties by page so that the order is deterministic.
VIEW_ORDER = ["time", "page"]

# Inactivity timeout: a longer gap means that the visitor has left.
IDLE_SECONDS = 1800


def union_events(views: DataFrame, trans: DataFrame) -> DataFrame:
    """``user_id, session_id, time, is_view, page``: both logs as one; transactions have no page."""

    def common_columns(log: EventLog) -> list[Column | str]:
        return [
            *SESSION_KEY,
            to_long(log.time).alias("time"),
            lit(log is VIEWS).alias("is_view"),
        ]

    return union_by_name(
        [
            views.select(*common_columns(VIEWS), "page"),
            trans.select(*common_columns(TRANS)),
        ]
    )


def hot_sessions(views: DataFrame, trans: DataFrame) -> HotKeys:
    """Find the sessions with too many rows across both logs for a single task."""
    return HotKeys.find(
        views.select(SESSION_KEY).union(trans.select(SESSION_KEY)), SESSION_KEY
    )


def timed_views(views: DataFrame) -> DataFrame:
    """``user_id, session_id, time, page``: the views with their time in 64 bits."""
    return views.select(*SESSION_KEY, to_long(VIEWS.time).alias("time"), "page")


def _with_next_view(sessions: Timelines) -> DataFrame:
    return sessions.with_copies().with_next(*VIEW_ORDER).rows


def views_with_next(views: DataFrame) -> DataFrame:
    """Return ``timed_views`` with ``is_first`` and ``next``, the session's following view.

    Each row represents ``copies`` consecutive identical views.
    """
    return _with_next_view(
        Timelines.of(timed_views(views), HotKeys.find(views, SESSION_KEY), VIEW_ORDER)
    )


def views_until_purchase(
    views: DataFrame, trans: DataFrame, buying_only: bool
) -> DataFrame:
    """Return ``views_with_next``, excluding views after their session's first transaction.

    ``bought`` is true if the session has a transaction. Views of non-hot sessions are joined to
    it in the same task that sorts them, so they are shuffled only once regardless of data size.
    """
    hot = hot_sessions(views, trans)
    sessions = Timelines.of(timed_views(views), hot, VIEW_ORDER)
    regular_trans, hot_trans = hot.split(trans.select(*SESSION_KEY, TRANS.time))
    has_purchase = col("bought_at").isNotNull()

    def get_first_purchases(purchases: DataFrame) -> DataFrame:
        return purchases.groupBy(*SESSION_KEY).agg(F.min(TRANS.time).alias("bought_at"))

    def filter_until_purchase(
        session_views: DataFrame, first_purchases: DataFrame
    ) -> DataFrame:
        return (
            session_views.join(
                first_purchases, SESSION_KEY, "inner" if buying_only else "left"
            )
            .filter(~has_purchase | (col("time") <= col("bought_at")))
            .select(*SESSION_KEY, *VIEW_ORDER, has_purchase.alias("bought"))
        )

    regular_views = filter_until_purchase(
        sessions.short,
        get_first_purchases(hot.gather(regular_trans)).hint("shuffle_hash"),
    )
    # At most one row per hot session is broadcast.
    hot_views = (
        None
        if hot_trans is None
        else filter_until_purchase(
            sessions.long, broadcast(get_first_purchases(hot_trans))
        )
    )
    return _with_next_view(replace(sessions, short=regular_views, long=hot_views))
