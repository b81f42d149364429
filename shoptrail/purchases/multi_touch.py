"""Multi-touch attribution of each transaction to the user's views within a lookback window.

Joining transactions to their touches would be quadratic for highly active users, so this module
makes two sweep-line passes over each user's timeline. The first computes each transaction's
attribution window. The second adds the transaction's per-view credit at the start of that window
and subtracts it at the end, so each view gets its credit from a running sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shoptrail.functions.numbers import zero_if_null, sum_if, sum_columns
from shoptrail.functions.time import WEEK, to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.slices import RunningAggregate
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import TRANS
from shoptrail.scratch import materialize
from shoptrail.sessions.events import union_events, timed_views

ATTRIBUTION_RULES = ("first_touch", "last_touch", "equal_share")

# Tie-breaking order for events in the same second; it makes both window bounds inclusive.
_OPEN, _VIEW, _CLOSE = range(3)
_TIMELINE_ORDER = ["time", "phase"]


def _timeline_event(time: Column, phase: int, *values: Column) -> Column:
    return struct(time.alias("time"), lit(phase).alias("phase"), *values)


def _attribution_windows(
    view_events: DataFrame, trans: DataFrame, hot_keys: HotKeys, lookback: int
) -> DataFrame:
    """Return the touch count and the first and last touch times per user and purchase time."""
    purchase_time = to_long(TRANS.time)
    bounds = array(
        _timeline_event(purchase_time - lookback, _OPEN),
        _timeline_event(purchase_time, _CLOSE),
    )
    boundary_events = trans.select(
        "user_id", purchase_time.alias("bought_at"), inline(bounds)
    )

    phase = col("phase")
    touch = when(phase == _VIEW, struct("time", "copies"))
    timelines = (
        Timelines.of(
            union_by_name([view_events.drop("page"), boundary_events]),
            hot_keys,
            _TIMELINE_ORDER,
        )
        .with_copies(distinct=True)
        .with_running(
            seen=RunningAggregate(F.sum, touch["copies"]),
            previous=RunningAggregate(F.max, touch),
            following=RunningAggregate(F.min, touch, backward=True),
        )
    )
    cumulative_views = zero_if_null("seen")
    return (
        timelines.rows.filter(phase != _VIEW)
        .groupBy("user_id", "bought_at", col("copies").alias("purchases"))
        .agg(
            F.sum(
                when(phase == _CLOSE, cumulative_views).otherwise(-cumulative_views)
            ).alias("touches"),
            F.max(when(phase == _OPEN, col("following"))).alias("first"),
            F.max(when(phase == _CLOSE, col("previous"))).alias("last"),
        )
        .filter("touches > 0")
    )


def _credit_change_events(windows: DataFrame) -> DataFrame:
    """Return the events on each user's timeline at which the per-view credit changes.

    ``equal_share`` is added at the start of a window and subtracted at its end. The other two rules
    apply only to views in the same second as the event.
    """
    first = col("first")
    last = col("last")
    purchases = col("purchases")
    share = purchases / col("touches")

    def build_event(
        touch: Column, phase: int, open_windows_delta: int, **credit: Column
    ) -> Column:
        credit_columns = [
            credit.get(rule, lit(0.0)).alias(rule) for rule in ATTRIBUTION_RULES
        ]
        return _timeline_event(
            touch["time"],
            phase,
            lit(open_windows_delta).alias("switched_on"),
            *credit_columns
        )

    events = array(
        build_event(
            first, _OPEN, 1, first_touch=purchases / first["copies"], equal_share=share
        ),
        build_event(last, _OPEN, 0, last_touch=purchases / last["copies"]),
        build_event(last, _CLOSE, -1, equal_share=-share),
    )
    return (
        windows.select("user_id", inline(events))
        .groupBy("user_id", *_TIMELINE_ORDER)
        .agg(*sum_columns("switched_on", *ATTRIBUTION_RULES))
    )


def multi_touch_attribution(
    views: DataFrame, trans: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Return each page's credit under ``first_touch``, ``last_touch`` and ``equal_share``.

    A transaction's touches are the user's views, in any session, from ``lookback`` seconds before
    it up to the transaction time. Each rule assigns a total credit of 1, split equally among ties.
    """
    hot_keys = HotKeys.find(union_events(views, trans), ["user_id"])
    view_events = timed_views(views).drop("session_id").withColumn("phase", lit(_VIEW))
    credit_events = materialize(
        _credit_change_events(
            _attribution_windows(view_events, trans, hot_keys, lookback)
        )
    )
    phase = col("phase")
    timelines = (
        Timelines.of(
            union_by_name([view_events, credit_events]), hot_keys, _TIMELINE_ORDER
        )
        .with_copies()
        .with_running(
            switched_on=RunningAggregate(F.sum, col("switched_on")),
            share=RunningAggregate(F.sum, col("equal_share")),
            latest=RunningAggregate(
                F.max, when(phase == _OPEN, struct("time", *ATTRIBUTION_RULES))
            ),
        )
    )
    # Identify touches by the integer count of open windows; the share has floating-point error.
    touches = timelines.rows.filter((phase == _VIEW) & (col("switched_on") > 0))
    is_same_second = col("latest.time") == col("time")
    view_count = col("copies")
    return touches.groupBy("page").agg(
        sum_if(is_same_second, col("latest.first_touch") * view_count).alias(
            "first_touch"
        ),
        sum_if(is_same_second, col("latest.last_touch") * view_count).alias(
            "last_touch"
        ),
        F.sum(col("share") * view_count).alias("equal_share"),
    )
