"""Peak session concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, stack, struct

from shoptrail.functions.time import DAY, period, utc_date, to_long
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.slices import RunningAggregate, with_sliced_running_aggregates
from shoptrail.schema import SESSION_KEY, VIEWS
from shoptrail.scratch import materialize


def peak_concurrent_sessions(views: DataFrame) -> DataFrame:
    """For each day with views, return the peak open session count and the first second it occurs.

    A session is open from its first to its last view, inclusive. Session starts and ends are
    netted per second and accumulated in a running sum. A row is added for each midnight so that
    sessions carried over from earlier days are counted.
    """
    time = to_long(VIEWS.time)
    changes = (
        views.groupBy(*SESSION_KEY)
        .agg(F.min(time).alias("opens"), (F.max(time) + 1).alias("closes"))
        .select(
            stack(lit(2), "opens", lit(1), "closes", lit(-1)).alias("time", "change")
        )
    )
    midnights = views.select((period(time, DAY) * DAY).alias("time")).distinct()
    net_changes = materialize(
        union_by_name(
            [changes, midnights.withColumns({"change": lit(0), "has_views": lit(True)})]
        )
        .groupBy("time")
        .agg(F.sum("change").alias("change"), bool_or("has_views").alias("has_views"))
    )
    concurrency = with_sliced_running_aggregates(
        net_changes, [], ["time"], DAY, sessions=RunningAggregate(F.sum, col("change"))
    )
    return (
        concurrency.groupBy(utc_date("time").alias("event_date"))
        .agg(
            F.max("sessions").alias("peak_sessions"),
            max_by("time", struct("sessions", -col("time"))).alias("peak_time"),
            bool_or("has_views").alias("has_views"),
        )
        .filter("has_views")
        .drop("has_views")
    )
