"""Session-level aggregates, with one row per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.time import to_long
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS
from shoptrail.sessions.events import union_events


def session_bounds(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return each session's row count and first and last time in each log; times may be null."""
    view_time = when(col("is_view"), col("time"))
    trans_time = when(~col("is_view"), col("time"))
    return (
        union_events(views, trans)
        .groupBy(*SESSION_KEY)
        .agg(
            *_count_and_time_bounds("view", view_time),
            *_count_and_time_bounds("trans", trans_time),
        )
    )


def session_summary(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``session_bounds`` plus the distinct page count and the entry and exit pages."""
    by_page = views.groupBy(*SESSION_KEY, "page").agg(
        *_count_and_time_bounds("view", to_long(VIEWS.time))
    )
    view_stats = by_page.groupBy(*SESSION_KEY).agg(
        F.sum("view_count").alias("view_count"),
        count("*").alias("distinct_pages"),
        F.min(struct("first_view_time", "page")).alias("entry"),
        F.max(struct("last_view_time", "page")).alias("exit"),
    )
    trans_stats = trans.groupBy(*SESSION_KEY).agg(
        *_count_and_time_bounds("trans", to_long(TRANS.time))
    )
    return view_stats.join(trans_stats, SESSION_KEY, "full").select(
        *SESSION_KEY,
        *[
            zero_if_null(name).alias(name)
            for name in ("view_count", "distinct_pages", "trans_count")
        ],
        "entry.first_view_time",
        "exit.last_view_time",
        "first_trans_time",
        "last_trans_time",
        col("entry.page").alias("entry_page"),
        col("exit.page").alias("exit_page"),
    )


def _count_and_time_bounds(event_type: str, time: Column) -> list[Column]:
    return [
        count(time).alias(f"{event_type}_count"),
        F.min(time).alias(f"first_{event_type}_time"),
        F.max(time).alias(f"last_{event_type}_time"),
    ]
