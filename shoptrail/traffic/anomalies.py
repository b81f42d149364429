"""Detect hours with unusually high or low traffic for the time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    median,
    pmod,
    posexplode,
    when,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.time import HOUR, period, utc_date
from shoptrail.schema import VIEWS


def hourly_traffic_anomalies(
    views: DataFrame, mad_multiplier: float = 4.0
) -> DataFrame:
    """Classify all 24 hours of each day with traffic as ``high``, ``low`` or ``normal``.

    Thresholds use the median for that hour of day across all days and the median absolute
    deviation (MAD), floored at 1. Both are robust to outliers. Window partitions are bounded
    because 32-bit event times span fewer than 50,000 days.
    """
    hourly_counts = views.groupBy(period(VIEWS.time, HOUR).alias("hour")).count()
    hour_aggs = [sum_if(pmod("hour", lit(24)) == hour, "count") for hour in range(24)]
    hourly_grid = (
        hourly_counts.groupBy(utc_date(col("hour") * HOUR).alias("event_date"))
        .agg(array(*hour_aggs).alias("counts"))
        .select("event_date", posexplode("counts").alias("hour_of_day", "view_count"))
    )

    hour_window = Window.partitionBy("hour_of_day")
    deviation = col("view_count") - col("usual_count")
    threshold = mad_multiplier * greatest("usual_deviation", lit(1.0))
    label = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        hourly_grid.withColumn("usual_count", median("view_count").over(hour_window))
        .withColumn("usual_deviation", median(F.abs(deviation)).over(hour_window))
        .withColumn("verdict", label)
    )
