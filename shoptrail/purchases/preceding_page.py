"""As-of join of each transaction to the preceding page view in its session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import repeat_rows, union_by_name
from shoptrail.operators.slices import RunningAggregate
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import SESSION_KEY, TRANS
from shoptrail.sessions.events import timed_views


def transaction_preceding_page(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Match each transaction to its session's latest view at or before it, with no lookback limit.

    Ties within a second resolve to the greatest page value. If no view matches, ``page`` and
    ``seconds_since_view`` are null. Both logs are unioned into one timeline and the latest view is
    forward-filled, which avoids a many-to-many join.
    """
    is_purchase = col("is_purchase")
    purchases = trans.select(
        *SESSION_KEY, to_long(TRANS.time).alias("time"), TRANS.detail
    )
    events = union_by_name(
        [
            timed_views(views).withColumn("is_purchase", lit(False)),
            purchases.withColumn("is_purchase", lit(True)),
        ]
    )
    timelines = (
        Timelines.of(events, HotKeys.find(events, SESSION_KEY), ["time", "is_purchase"])
        .with_copies()
        .with_running(
            view=RunningAggregate(F.max, when(~is_purchase, struct("time", "page")))
        )
    )
    return repeat_rows(timelines.rows.filter(is_purchase), col("copies")).select(
        *SESSION_KEY,
        col("time").alias(TRANS.time),
        TRANS.detail,
        col("view.page").alias("page"),
        (col("time") - col("view.time")).alias("seconds_since_view"),
    )
