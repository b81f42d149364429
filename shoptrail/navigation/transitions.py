"""Page transitions between consecutive views in a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from shoptrail.functions.numbers import sum_if
from shoptrail.operators.joins import lookup
from shoptrail.scratch import materialize
from shoptrail.sessions.events import IDLE_SECONDS, views_with_next


def count_moves(linked_views: DataFrame) -> DataFrame:
    """Aggregate the output of ``views_with_next`` to ``from_page, to_page, transition_count``.

    Duplicates of a view count as self-transitions.
    """
    to_next = struct(
        col("next.page").alias("to_page"), lit(1).cast("long").alias("moves")
    )
    to_self = struct(col("page").alias("to_page"), (col("copies") - 1).alias("moves"))
    return (
        linked_views.select(
            col("page").alias("from_page"), inline(array(to_next, to_self))
        )
        .filter(col("to_page").isNotNull() & (col("moves") > 0))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("transition_count"))
    )


def page_links(views: DataFrame) -> DataFrame:
    """Return the weighted edges of the page graph: transition counts without self-loops."""
    return count_moves(views_with_next(views)).filter(
        col("from_page") != col("to_page")
    )


def with_shares(transitions: DataFrame) -> DataFrame:
    """Add ``share``, each row's fraction of all outgoing transitions from its ``from_page``."""
    transitions = materialize(transitions)
    page_totals = transitions.groupBy("from_page").agg(
        F.sum("transition_count").alias("leaving")
    )
    return lookup(transitions, page_totals, ["from_page"]).select(
        *transitions.columns, (col("transition_count") / col("leaving")).alias("share")
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Return transition counts and shares, including self-transitions, with no idle timeout."""
    return with_shares(count_moves(views_with_next(views)))


def page_engagement(views: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return views, entries, exits, bounces and mean dwell time per page.

    Dwell time is the gap until the session's next view; gaps longer than ``idle_seconds`` are
    excluded. A duplicate view has a dwell time of 0 and does not count as a bounce.
    """
    is_last = col("next").isNull()
    copies = col("copies")
    dwell = col("next.time") - col("time")
    timed_views = count_if(dwell <= idle_seconds) + F.sum(copies - 1)
    return (
        views_with_next(views)
        .groupBy("page")
        .agg(
            F.sum(copies).alias("page_count"),
            count_if("is_first").alias("entries"),
            count_if(is_last).alias("exits"),
            count_if(col("is_first") & is_last & (copies == 1)).alias("bounces"),
            timed_views.alias("timed_views"),
            try_divide(sum_if(dwell <= idle_seconds, dwell), timed_views).alias(
                "mean_dwell"
            ),
        )
    )
