"""Purchase attribution to the view closest in time to a transaction in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from shoptrail.functions.numbers import to_decimal
from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.slices import RunningAggregate
from shoptrail.operators.timeline import Timelines
from shoptrail.reports.purchases import count_pairs_per_page
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS
from shoptrail.sessions.events import hot_sessions, timed_views


def nearest_pairs(
    views: DataFrame, trans: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return each session's pairs with the smallest absolute delta, with counts in ``pairs``.

    The purchase nearest to a view is either the previous or the next one. Their timestamps are
    forward- and backward-filled along the session's timeline, so no other pairs are generated.
    """
    purchase_times = trans.groupBy(
        *SESSION_KEY, to_long(TRANS.time).alias("time")
    ).count()
    is_view = col("count").isNull()
    events = union_by_name([timed_views(views), purchase_times]).withColumn(
        "is_view", is_view
    )
    purchase = when(~is_view, struct("time", "count"))

    def build_candidate_pairs(filled: DataFrame) -> DataFrame:
        adjacent_purchase = explode(array("before", "after")).alias("purchase")
        paired = filled.filter(is_view).select(
            *SESSION_KEY, "time", "page", "copies", adjacent_purchase
        )
        return paired.filter(col("purchase").isNotNull())

    return (
        Timelines.of(events, hot or hot_sessions(views, trans), ["time", "is_view"])
        .pruned(trans)
        .with_copies()
        .with_running(
            before=RunningAggregate(F.max, purchase),
            after=RunningAggregate(F.min, purchase, backward=True),
        )
        .transform(build_candidate_pairs)
        .keep_least(F.abs(col("purchase.time") - col("time")))
        .rows.select(
            *SESSION_KEY,
            col("time").alias(VIEWS.time),
            "page",
            col("purchase.time").alias(TRANS.time),
            (to_decimal(col("copies")) * col("purchase.count")).alias("pairs"),
        )
    )


def transactions_per_nearest_page(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``page, trans_per_page``, attributing purchases to the page viewed nearest in time.

    Attribution is done once per converting session. Equally near views all count, whether they
    come before or after the purchase.
    """
    return count_pairs_per_page(nearest_pairs(views, trans))
