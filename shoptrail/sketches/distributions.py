"""Approximate heavy hitters and time-to-purchase percentiles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
)

from shoptrail import settings
from shoptrail.purchases.timing import session_time_to_purchase

# Maximum number of sketches in the final merge, which runs in a single task.
MERGE_GROUPS = 1024


def heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return ``subject, count_estimate, total_rows`` for the most frequent values of ``column``.

    A value qualifies if its fraction of all rows is at least ``min_support``. The estimation error
    is less than ``tolerance`` times the row count, and a value that misses the threshold by more
    than that is never reported. This takes one pass with a frequent-items sketch, whose size
    depends only on the tolerance.
    """
    # The sketch's error is at most 3.5 / num_counters of the rows; keep it within tolerance / 2.
    num_counters = lit(math.ceil(8 / tolerance))
    cutoff = min_support - tolerance / 2
    partial_sketches = df.groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS))).agg(
        call_function("approx_top_k_accumulate", column, num_counters).alias("sketch"),
        count("*").alias("total_rows"),
    )
    # Group by a constant so that empty input yields no rows instead of failing the merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    max_items = lit(math.ceil(1 / (min_support - tolerance)))
    top_items = call_function("approx_top_k_estimate", "sketch", max_items)
    return merged.select(
        inline(top_items).alias("subject", "count_estimate"), "total_rows"
    ).filter(col("count_estimate") >= cutoff * col("total_rows"))


def time_to_purchase_quantiles(
    views: DataFrame, trans: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the time from a session's first view to its last transaction.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the
    session count.
    """
    probabilities = [percent / 100 for percent in range(1, 100)]
    spans = session_time_to_purchase(views, trans).select("span")
    if settings.shuffle_partitions(spans.sparkSession) > MERGE_GROUPS:
        spans = spans.repartition(MERGE_GROUPS)
    summary = spans.agg(
        count("*").alias("session_count"),
        percentile_approx("span", probabilities, math.ceil(1 / rank_error)).alias(
            "spans"
        ),
    )
    return summary.select(
        "*", posexplode("spans").alias("index", "span_estimate")
    ).select((col("index") + 1).alias("percentile"), "session_count", "span_estimate")
