"""Gap-based sessionization, for when client-supplied session ids are unreliable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from shoptrail.functions.numbers import sum_columns
from shoptrail.functions.time import period
from shoptrail.operators.joins import lookup
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize
from shoptrail.sessions.events import IDLE_SECONDS, union_events


def sessionize_by_gap(
    views: DataFrame, trans: DataFrame, gap: int = IDLE_SECONDS
) -> DataFrame:
    """Return each user's numbered visits, split after more than ``gap`` seconds of inactivity.

    Events in the same ``gap``-second time bucket always belong to the same visit. They are
    therefore pre-aggregated per bucket, and only each user's non-empty buckets are sorted.
    """
    buckets = materialize(
        union_events(views, trans)
        .groupBy(*SESSION_KEY, period("time", gap).alias("period"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            count_if("is_view").alias("view_count"),
            count_if(~col("is_view")).alias("trans_count"),
        )
    )
    bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    counts = sum_columns("view_count", "trans_count")

    user_window = Window.partitionBy("user_id").orderBy("period")
    idle_time = col("start_time") - lag("end_time").over(user_window)
    visit_numbers = (
        buckets.groupBy("user_id", "period")
        .agg(*bounds)
        .withColumn("after_pause", idle_time > gap)
        .withColumn("visit_no", count_if("after_pause").over(user_window) + 1)
        .select("user_id", "period", "visit_no")
    )
    return (
        lookup(buckets, visit_numbers, ["user_id", "period"])
        .groupBy(*SESSION_KEY, "visit_no")
        .agg(*bounds, *counts)
        .groupBy("user_id", "visit_no")
        .agg(*bounds, *counts, count("*").alias("supplied_sessions"))
    )
