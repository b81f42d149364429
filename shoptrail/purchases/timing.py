"""Percentiles and survival analysis of session time to purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    product,
    when,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.time import MINUTE, period, week_start
from shoptrail.operators.slices import RunningAggregate, with_sliced_running_aggregates
from shoptrail.scratch import materialize
from shoptrail.sessions.summary import session_bounds

# Both jobs compute running aggregates over a histogram, so this width also caps the rows per slice.
_HISTOGRAM_SLICE_WIDTH = 100_000


def session_time_to_purchase(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return converted sessions with ``span``: signed seconds from first view to last purchase."""
    span = col("last_trans_time") - col("first_view_time")
    return (
        session_bounds(views, trans).withColumn("span", span).filter(span.isNotNull())
    )


def time_to_purchase_distribution(
    views: DataFrame, trans: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact percentiles of ``span`` by week of last transaction, including negative spans.

    Uses the nearest-rank method: percentile p is the smallest span with at least p% of the week's
    spans at or below it.
    """
    histogram = materialize(
        session_time_to_purchase(views, trans)
        .groupBy(week_start("last_trans_time").alias("week_start"), "span")
        .agg(count("*").alias("sessions"))
    )
    span = col("span")
    session_count = col("sessions")
    cumulative_histogram = with_sliced_running_aggregates(
        histogram,
        ["week_start"],
        ["span"],
        _HISTOGRAM_SLICE_WIDTH,
        at_or_below=RunningAggregate(F.sum, session_count),
        at_or_above=RunningAggregate(F.sum, session_count, backward=True),
    )
    cumulative_count = col("at_or_below")
    total = cumulative_count + col("at_or_above") - session_count
    return cumulative_histogram.groupBy("week_start").agg(
        F.sum(session_count).alias("session_count"),
        sum_if(span < 0, session_count).alias("negative_count"),
        *[
            F.min(when(cumulative_count * 100 >= total * p, span)).alias(f"p{p}")
            for p in percentiles
        ],
    )


def purchase_survival_curve(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of unconverted sessions after each minute.

    A converted session's duration runs from its first view to its first transaction, clamped to a
    minimum of 0. All other sessions are right-censored at their last view.
    """
    has_purchase = col("trans_count") > 0
    end_time = coalesce("first_trans_time", "last_view_time")
    duration_seconds = greatest(end_time - col("first_view_time"), lit(0))
    histogram = materialize(
        session_bounds(views, trans)
        .filter("view_count > 0")
        .groupBy(period(duration_seconds, MINUTE).alias("duration_minutes"))
        .agg(
            count_if(has_purchase).alias("purchases"),
            count_if(~has_purchase).alias("censored"),
        )
    )

    order_by = ["duration_minutes"]
    at_risk = RunningAggregate(F.sum, col("purchases") + col("censored"), backward=True)
    risk_table = materialize(
        with_sliced_running_aggregates(
            histogram, [], order_by, _HISTOGRAM_SLICE_WIDTH, at_risk=at_risk
        )
    )
    survival = RunningAggregate(product, 1 - col("purchases") / col("at_risk"))
    return with_sliced_running_aggregates(
        risk_table, [], order_by, _HISTOGRAM_SLICE_WIDTH, survival=survival
    ).select("duration_minutes", "at_risk", "purchases", "censored", "survival")
