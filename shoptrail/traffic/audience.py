"""Active user and cohort retention metrics.

Activity is first reduced to one row per user and day or week, so per-user window partitions are
bounded by the date range regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.time import utc_date, week_start
from shoptrail.schema import VIEWS
from shoptrail.sessions.events import union_events


def rolling_active_users(
    views: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct user counts over trailing ``periods`` (days) for each day with views.

    Each active day covers its user only until their next active day, which avoids both double
    counting and a distinct count over a sliding window. The result also includes ``new_users``.
    """
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    days_to_next = datediff(lead("active_on").over(user_window), "active_on")
    activity_intervals = (
        views.select("user_id", utc_date(VIEWS.time).alias("active_on"))
        .distinct()
        .select(
            "active_on",
            least(days_to_next, lit(max(periods))).alias("days"),
            (row_number().over(user_window) == 1).alias("is_new"),
        )
        .groupBy("active_on", "days", "is_new")
        .agg(count("*").alias("users"))
    )
    age = col("age")
    return (
        activity_intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("active_on", age).alias("event_date"))
        .agg(
            *[sum_if(age < days, "users").alias(f"users_{days}d") for days in periods],
            sum_if((age == 0) & col("is_new"), "users").alias("new_users"),
            bool_or(age == 0).alias("has_views"),
        )
        .filter("has_views")
        .drop("has_views")
    )


def weekly_cohort_retention(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return weekly active users, buyers and retention per cohort (first active week)."""
    user_weeks = (
        union_events(views, trans)
        .groupBy("user_id", week_start("time").alias("week"))
        .agg(bool_or(~col("is_view")).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    activity = user_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        count("*").alias("active_users"), count_if("bought").alias("buyers")
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buyers",
    ).withColumn("retention", col("active_users") / col("cohort_size"))
