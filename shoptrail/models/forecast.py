"""Forecasting each page's daily views."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    struct,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.time import DAY, period
from shoptrail.schema import VIEWS
from shoptrail.scratch import materialize

HALF_LIFE_DAYS = 28

# Weight of the overall daily median, the fallback for a weekday with stale or missing data.
_FALLBACK_WEIGHT = 0.001


def _poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median (Choi, 1994), which minimises the absolute error."""
    return floor(rate + 1 / 3).cast("double")


def _weekday_factors(days: np.ndarray, counts: np.ndarray) -> list[float]:
    """Return each weekday's weighted median of shop views, divided by the time-decayed total."""
    if not len(days):
        return [0.0] * 7

    def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
        return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))

    weights = 2.0 ** ((days - days.max()) / HALF_LIFE_DAYS)
    overall_median = weighted_median(counts, weights)
    total = float(counts @ weights)
    return [
        weighted_median(
            np.append(counts[mask], overall_median),
            np.append(weights[mask], _FALLBACK_WEIGHT),
        )
        / total
        for mask in (days % 7 == weekday for weekday in range(7))
    ]


def page_traffic_forecast(views: DataFrame, cutoff: int, days: int = 7) -> DataFrame:
    """Return ``forecast_views`` and ``actual_views`` per known page for ``days`` from ``cutoff``.

    ``cutoff`` is rounded down to UTC midnight. Most pages are too sparse for their own time series,
    so the forecast is top-down. Total traffic is forecast as the median for the same weekday, which
    is robust to a duplicated nightly load, and then allocated by page share. All earlier views are
    used, with weights that halve every ``HALF_LIFE_DAYS`` back from the last day with data.
    """
    first_day = cutoff // DAY
    day, count = col("day"), col("count")
    daily_views = materialize(
        views.groupBy(
            "page", (period(VIEWS.time, DAY) - first_day).alias("day")
        ).count()
    )
    # Safe to collect: 32-bit event times span fewer than 50,000 days.
    daily_totals = (
        daily_views.filter(day < 0).groupBy("day").agg(F.sum(count)).toArrow()
    )
    past_days, past_counts = map(np.asarray, daily_totals.columns)
    factors = _weekday_factors(past_days, past_counts)
    last_day = max(past_days.tolist(), default=0)
    decayed_views = sum_if(
        day < 0, count * F.pow(2.0, (day - last_day) / HALF_LIFE_DAYS)
    )

    horizon = [
        struct(
            date_from_unix_date(lit(first_day + offset)).alias("event_date"),
            sum_if(day == offset, count).alias("actual_views"),
            _poisson_median(decayed_views * factors[offset % 7]).alias(
                "forecast_views"
            ),
        )
        for offset in range(days)
    ]
    return (
        daily_views.groupBy("page")
        .agg(F.min(day).alias("first_seen"), array(*horizon).alias("horizon"))
        .filter("first_seen < 0")
        .select("page", inline("horizon"))
    )
