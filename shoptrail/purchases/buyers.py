"""Per-user purchase history across all sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, median, when

from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS
from shoptrail.scratch import materialize


def _aggregate_buyer_stats(trans: DataFrame) -> DataFrame:
    purchase_times = trans.select("user_id", to_long(TRANS.time).alias("time"))
    # The median's aggregation buffer holds one counter per distinct gap. A user's gaps sum to less
    # than 2^32, so there are fewer than 93,000 distinct values.
    return (
        Timelines.of(
            purchase_times, HotKeys.find(purchase_times, ["user_id"]), ["time"]
        )
        .with_copies(distinct=True)
        .with_next("time")
        .rows.groupBy("user_id")
        .agg(
            F.sum("copies").alias("trans_count"),
            F.min("time").alias("first_trans_time"),
            F.max("time").alias("last_trans_time"),
            median(col("next.time") - col("time")).alias("median_gap"),
        )
    )


def user_purchase_history(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return each user's time and sessions to first purchase, last purchase time and median gap.

    ``sessions_before`` counts sessions with a view strictly before the first purchase, and is null
    for users with no purchases. ``median_gap`` is computed between distinct purchase times.
    """
    buyer_stats = materialize(_aggregate_buyer_stats(trans))
    sessions = views.groupBy(*SESSION_KEY).agg(
        F.min(to_long(VIEWS.time)).alias("started")
    )
    first_purchase = col("first_trans_time")
    viewer_stats = (
        HotKeys.find(views, ["user_id"])
        .join(sessions, buyer_stats.select("user_id", first_purchase), "left")
        .groupBy("user_id")
        .agg(
            F.min("started").alias("first_view_time"),
            count_if(col("started") < first_purchase).alias("sessions_before"),
        )
    )
    return viewer_stats.join(buyer_stats, "user_id", "full").select(
        "user_id",
        zero_if_null("trans_count").alias("trans_count"),
        "first_view_time",
        "first_trans_time",
        "last_trans_time",
        (first_purchase - col("first_view_time")).alias("seconds_to_first_purchase"),
        when(first_purchase.isNotNull(), zero_if_null("sessions_before")).alias(
            "sessions_before"
        ),
        "median_gap",
    )
