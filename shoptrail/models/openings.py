"""Session features built from the first three views and the user's prior history."""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.pages import PAGE_KINDS, page_kind
from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.slices import RunningAggregate
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import SESSION_KEY, TRANS
from shoptrail.scratch import materialize
from shoptrail.sessions.events import IDLE_SECONDS, VIEW_ORDER, timed_views

OPENING_VIEWS = 3

# Smoothing priors for users with little history, in ln(1 + seconds): about 40 seconds between
# views, and about five minutes to the first purchase.
_DEFAULT_LOG_PAUSE = 3.7
_DEFAULT_LOG_WAIT = 5.7

_HISTORY_COLUMNS = (
    "sessions",
    "buying_sessions",
    "pauses",
    "pause_total",
    "waits",
    "wait_total",
)


def _nth_view(n: int) -> Column:
    return get("opening", n - 1)


def _log_seconds(seconds: Column) -> Column:
    """Return ``ln(1 + seconds)``, capping seconds at ``IDLE_SECONDS``; null if null or negative."""
    return when(seconds >= 0, log1p(least(seconds, lit(IDLE_SECONDS))))


def _log_pauses() -> list[Column]:
    times = [_nth_view(n)["time"] for n in range(1, OPENING_VIEWS + 1)]
    return [_log_seconds(later - earlier) for earlier, later in pairwise(times)]


def _build_sessions(views: DataFrame, trans: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*SESSION_KEY).orderBy(*VIEW_ORDER)
    )
    # Spark applies the row number limit within each partition before the shuffle.
    openings = (
        timed_views(views)
        .withColumn("place", row_number)
        .filter(col("place") <= OPENING_VIEWS)
        .groupBy(*SESSION_KEY)
        .agg(sort_array(collect_list(struct(*VIEW_ORDER))).alias("opening"))
        .withColumn("started", _nth_view(1)["time"])
    )
    purchases = trans.groupBy(*SESSION_KEY).agg(
        F.min(to_long(TRANS.time)).alias("first_trans_time"),
        F.max(to_long(TRANS.time)).alias("last_trans_time"),
    )
    return openings.join(purchases, SESSION_KEY, "full")


def _history_increments(sessions: DataFrame) -> DataFrame:
    """Return each session's user history increments, timestamped by their last source event."""

    def build_increment(time: Column, **values: Column) -> Column:
        padded = [
            values.get(name, lit(None)).cast("double").alias(name)
            for name in _HISTORY_COLUMNS
        ]
        return struct(time.alias("time"), *padded)

    one = lit(1)
    purchase_time = col("first_trans_time")
    log_wait = _log_seconds(purchase_time - col("started"))
    increments = [
        build_increment(col("started"), sessions=one),
        build_increment(
            purchase_time,
            buying_sessions=one,
            waits=log_wait.isNotNull(),
            wait_total=log_wait,
        ),
        *[
            build_increment(_nth_view(n)["time"], pauses=one, pause_total=pause)
            for n, pause in enumerate(_log_pauses(), start=2)
        ],
    ]
    return sessions.select("user_id", inline(array(*increments))).filter(
        col("time").isNotNull()
    )


def session_openings(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return the ``opening``, purchase times and user history of every session with views.

    History is point-in-time: it covers only other sessions' events before this session's start.
    """
    sessions = materialize(_build_sessions(views, trans))
    starts = sessions.filter(col("started").isNotNull()).withColumn(
        "time", col("started")
    )
    is_increment = col("session_id").isNull()
    events = union_by_name([starts, _history_increments(sessions)]).withColumn(
        "is_fact", is_increment
    )
    timelines = Timelines.of(
        events, HotKeys.find(sessions, ["user_id"]), ["time", "is_fact"]
    )
    running_totals = timelines.with_running(
        **{name: RunningAggregate(F.sum, col(name)) for name in _HISTORY_COLUMNS}
    )
    purchased_before_start = zero_if_null(
        (col("first_trans_time") < col("started")).cast("int")
    )
    return (
        running_totals.rows.filter(~is_increment)
        .drop("time", "is_fact")
        .fillna(0.0, list(_HISTORY_COLUMNS))
        .withColumn("buying_sessions", col("buying_sessions") - purchased_before_start)
    )


def with_features(openings: DataFrame) -> DataFrame:
    """Add a ``features`` vector to ``session_openings`` output, without using purchase times."""
    kinds = {
        f"kind_{n}": page_kind(_nth_view(n)["page"])
        for n in range(1, OPENING_VIEWS + 1)
    }
    page_features = [
        column == kind for column in map(col, kinds) for kind in PAGE_KINDS
    ]
    timing_features = [
        value for pause in _log_pauses() for value in (pause, pause == 0)
    ]

    sessions = col("sessions")
    buying_sessions = col("buying_sessions")
    history_features = [
        log1p(buying_sessions),
        log1p(greatest(sessions - buying_sessions, lit(0))),
        (buying_sessions + 1) / (greatest(sessions, buying_sessions) + 4),
        (col("pause_total") + 2 * _DEFAULT_LOG_PAUSE) / (col("pauses") + 2),
        (col("wait_total") + 2 * _DEFAULT_LOG_WAIT) / (col("waits") + 2),
    ]
    values = array(
        *[
            zero_if_null(value.cast("double"))
            for value in page_features + timing_features + history_features
        ]
    )
    return (
        openings.withColumns(kinds)
        .withColumn("features", array_to_vector(values))
        .drop(*kinds)
    )
