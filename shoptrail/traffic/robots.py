"""Bot detection based on page request rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lead, lit, stack

from shoptrail.functions.time import DAY
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.slices import RunningAggregate, with_sliced_running_aggregates
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize
from shoptrail.sessions.events import timed_views

BURST_VIEWS = 30
BURST_SECONDS = 60


def _flag_non_hot_sessions(
    views: DataFrame, burst_views: int, burst_seconds: int
) -> DataFrame:
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("time")
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        views.withColumn(
            "span", lead("time", burst_views - 1).over(session_window) - col("time")
        )
        .withColumn(
            "automated",
            count_if(col("span") < burst_seconds).over(unbounded_window) > 0,
        )
        .drop("span")
    )


def _flag_hot_sessions(
    views: DataFrame, burst_views: int, burst_seconds: int
) -> DataFrame:
    """Flag hot sessions that contain a burst, using a sliding-window view count.

    Each second's views are added to a running sum and subtracted ``burst_seconds`` later.
    """
    time, count = col("time"), col("count")
    stacked_deltas = stack(lit(2), time, count, time + burst_seconds, -count)
    deltas = (
        views.groupBy(*SESSION_KEY, "time")
        .count()
        .select(*SESSION_KEY, stacked_deltas.alias("time", "change"))
    )
    rolling_count = RunningAggregate(F.sum, col("change"))
    session_flags = (
        with_sliced_running_aggregates(
            deltas, SESSION_KEY, ["time", "change"], DAY, recent=rolling_count
        )
        .groupBy(*SESSION_KEY)
        .agg((F.max("recent") >= burst_views).alias("automated"))
    )
    # Safe to broadcast: one row per hot session, so at most ``MAX_HOT_KEYS`` rows.
    return views.join(broadcast(session_flags), SESSION_KEY)


def flag_automated_views(
    views: DataFrame, burst_views: int = BURST_VIEWS, burst_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Return ``timed_views`` with an ``automated`` flag set on all views of sessions with a burst.

    A burst is ``burst_views`` views spanning less than ``burst_seconds``.
    """
    non_hot_views, hot_views = HotKeys.find(views, SESSION_KEY).split(
        timed_views(views)
    )
    flagged = _flag_non_hot_sessions(non_hot_views, burst_views, burst_seconds)
    if hot_views is None:
        return flagged
    return flagged.unionByName(
        _flag_hot_sessions(hot_views, burst_views, burst_seconds)
    )


def popularity_without_bots(views: DataFrame) -> DataFrame:
    """Rank pages by human views, counting views from automated sessions separately."""
    counts = (
        flag_automated_views(views)
        .groupBy("page")
        .agg(
            count_if(~col("automated")).alias("page_count"),
            count_if("automated").alias("automated_count"),
        )
    )
    return with_rank(materialize(counts), "page_count")
