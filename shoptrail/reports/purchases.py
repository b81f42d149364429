"""Purchase attribution and time-to-purchase reports.

Both reports are defined on a session's view-transaction pairs, ranked by the signed time from
view to transaction. The smallest delta always pairs the latest views with the earliest
transactions, and the largest the earliest views with the latest transactions. Each log is therefore
reduced to its earliest or latest rows per session, and tie counts are multiplied to avoid
enumerating every pair.
"""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from shoptrail.functions.numbers import to_decimal, rounded_mean, sum_if
from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.ranking import get_top_ranked_with_counts
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS, EventLog
from shoptrail.sessions.events import hot_sessions


def timestamp_delta() -> Column:
    """Return the seconds from a view to a transaction; negative if the view came later."""
    return to_long(TRANS.time) - to_long(VIEWS.time)


def select_pairs_by_delta(
    views: DataFrame,
    trans: DataFrame,
    delta: Literal["smallest", "largest"],
    detail_columns: Collection[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each session's pairs with the smallest or largest delta.

    Each row has both timestamps, the requested ``detail_columns`` (``page``, ``transaction_kind``)
    and, in ``pairs``, the number of pairs with those values. Callers that build several reports
    from the same logs can detect the ``hot`` sessions once and pass them in.
    """
    hot = hot or hot_sessions(views, trans)

    def get_boundary_events(df: DataFrame, log: EventLog, latest: bool) -> DataFrame:
        projected = df.select(
            log.fields if log.detail in detail_columns else [*SESSION_KEY, log.time]
        )
        order = desc(log.time) if latest else asc(log.time)
        return get_top_ranked_with_counts(projected, hot, order).withColumnRenamed(
            "copies", log.name
        )

    return (
        get_boundary_events(views, VIEWS, latest=delta == "smallest")
        .join(get_boundary_events(trans, TRANS, latest=delta == "largest"), SESSION_KEY)
        .withColumn("pairs", to_decimal(col(VIEWS.name)) * col(TRANS.name))
        .drop(VIEWS.name, TRANS.name)
    )


def count_pairs_per_page(selected_pairs: DataFrame) -> DataFrame:
    """Return ``page, trans_per_page``: the number of selected pairs per page."""
    return selected_pairs.groupBy("page").agg(
        F.sum("pairs").cast("long").alias("trans_per_page")
    )


def total_purchase_time(selected_pairs: DataFrame) -> DataFrame:
    """Return ``user_id, seconds, pairs``: the total delta and count of selected pairs per user."""
    return selected_pairs.groupBy("user_id").agg(
        F.sum(timestamp_delta() * col("pairs")).alias("seconds"),
        F.sum("pairs").alias("pairs"),
    )


def mean_purchase_time(totals: DataFrame) -> DataFrame:
    """Compute ``user_id, purchace_time_per_user`` from the output of ``total_purchase_time``."""
    mean = rounded_mean(col("seconds"), col("pairs"))
    return totals.select("user_id", mean.alias("purchace_time_per_user"))


def transactions_per_page(
    views: DataFrame, trans: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return ``page, trans_per_page``, attributing each converting session to its last page.

    This applies even if the view came after the purchase. Tied views and tied first transactions
    all count, and pages with no attributed purchases are omitted.
    """
    return count_pairs_per_page(
        select_pairs_by_delta(views, trans, "smallest", ["page"], hot)
    )


def transactions_per_page_by_kind(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Break down ``transactions_per_page`` into ``kind_a``, ``kind_b`` and ``kind_other``."""
    selected_pairs = select_pairs_by_delta(
        views, trans, "smallest", ["page", TRANS.detail]
    )
    kind = col(TRANS.detail)
    pair_count = col("pairs").cast("long")
    return selected_pairs.groupBy("page").agg(
        sum_if(kind == "A", pair_count).alias("kind_a"),
        sum_if(kind == "B", pair_count).alias("kind_b"),
        sum_if(~kind.isin("A", "B"), pair_count).alias("kind_other"),
        F.sum(pair_count).alias("trans_per_page"),
    )


def time_to_purchase(
    views: DataFrame, trans: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return ``user_id, purchace_time_per_user``: mean seconds from first view to last transaction.

    Each session is weighted by its number of tied pairs, and the mean includes negative deltas.
    """
    return mean_purchase_time(
        total_purchase_time(select_pairs_by_delta(views, trans, "largest", hot=hot))
    )
