"""User churn prediction with the MBG/NBD model (Batislam, Denizel and Filiztekin, 2007).

Each user has their own constant return rate and their own probability of dropping out after any
active day. Fitting the distributions of these needs no labels, so training uses the full history
rather than only the data that ends a full horizon before the cutoff.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, floor, greatest, lit, log2, when

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.time import DAY, period
from shoptrail.scratch import materialize
from shoptrail.sessions.events import union_events

_PATTERN = ("returns", "span", "age")

# The search over log-parameters stops at this step size.
_PRECISION = 0.01
# Weak L2 regularisation, which keeps the log-parameters finite when there are very few users.
_PRIOR_WEIGHT = 0.1


class BgNbdParams(NamedTuple):
    """Daily rate ~ gamma(``shape``, ``days``); dropout probability ~ beta(``go``, ``stay``)."""

    shape: float
    days: float
    go: float
    stay: float

    def log_likelihood(
        self, frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each activity pattern.

        The user returned on ``frequency`` of ``age`` days, most recently on day ``recency``.
        """
        r, alpha, a, b = self
        steps = np.arange(frequency.max(initial=0) + 1)
        log_factors = np.log((r + steps) * (b + steps + 1) / (a + b + steps + 1))
        log_coeffs = np.cumsum(log_factors) - log_factors + math.log(b / (a + b))
        log_alive = -(r + frequency) * np.log(alpha + age)
        log_dropout = np.log(a / (b + frequency)) - (r + frequency) * np.log(
            alpha + recency
        )
        return (
            log_coeffs[frequency]
            + r * math.log(alpha)
            + np.logaddexp(log_alive, log_dropout)
        )

    def chance_of_absence(self, horizon_days: int) -> Column:
        """Return the probability that a user has dropped out or will not visit in the horizon."""
        frequency, recency, age = map(col, _PATTERN)
        exponent = self.shape + frequency
        exposure = self.days + age
        p_no_visits = F.pow((self.days + recency) / exposure, exponent)
        p_alive = p_no_visits / (p_no_visits + self.go / (self.stay + frequency))
        return 1 - p_alive * (1 - F.pow(exposure / (exposure + horizon_days), exponent))


def _quantise_count(name: str) -> Column:
    """Truncate a count to its six most significant bits: exact below 64, within about 3% above."""
    bin_width = F.pow(2, greatest(floor(log2(name)) - 5, lit(0)))
    return (floor(col(name) / bin_width) * bin_width).cast("long").alias(name)


def fit_bg_nbd(users: DataFrame) -> BgNbdParams:
    """Maximise the likelihood by compass search, using user counts per activity pattern."""
    # Quantising leaves a few hundred values per column, which bounds the number of patterns.
    pattern_counts = users.groupBy(*map(_quantise_count, _PATTERN)).count().toArrow()
    pattern_counts = pattern_counts.sort_by([(name, "ascending") for name in _PATTERN])
    *pattern, counts = map(np.asarray, pattern_counts.columns)

    def objective(log_params: np.ndarray) -> float:
        return (
            counts @ BgNbdParams(*np.exp(log_params)).log_likelihood(*pattern)
            - _PRIOR_WEIGHT * log_params @ log_params
        )

    best = np.zeros(len(BgNbdParams._fields))
    step = 1.0
    directions = np.vstack([np.eye(len(best)), -np.eye(len(best))])
    while step > _PRECISION:
        trial = max(best + step * directions, key=objective)
        best, step = (
            (trial, step) if objective(trial) > objective(best) else (best, step / 2)
        )
    return BgNbdParams(*np.exp(best).tolist())


def user_churn_prediction(
    views: DataFrame, trans: DataFrame, cutoff: int, horizon_days: int = 14
) -> DataFrame:
    """Return ``user_id, last_seen_time, churned, probability`` for users seen before ``cutoff``.

    A user has churned if they have no view or transaction in the horizon from the cutoff. The
    probability uses only rows before the cutoff. A timestamp of 0 or less comes from an unset
    clock: the user is included, but the event does not count as an active day.
    """
    time = col("time")
    before_cutoff = time < cutoff
    days_ago = when(before_cutoff & (time > 0), period(cutoff - 1 - time, DAY)).alias(
        "days_ago"
    )
    users = materialize(
        union_events(views, trans)
        .filter(time < cutoff + horizon_days * DAY)
        .groupBy("user_id", before_cutoff.alias("is_past"), days_ago)
        .agg(F.max(time).alias("time"))
        .groupBy("user_id")
        .agg(
            F.max(when(before_cutoff, time)).alias("last_seen_time"),
            bool_and(before_cutoff).alias("churned"),
            greatest(count("days_ago") - 1, lit(0)).alias("returns"),
            zero_if_null(F.max("days_ago") - F.min("days_ago")).alias("span"),
            zero_if_null(F.max("days_ago")).alias("age"),
        )
        .filter(col("last_seen_time").isNotNull())
    )
    probability = fit_bg_nbd(users).chance_of_absence(horizon_days)
    return users.select(
        "user_id", "last_seen_time", "churned", probability.alias("probability")
    )
