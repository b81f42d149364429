"""The row-level view-transaction pairs underlying the purchase reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.functions.time import to_long
from shoptrail.operators.joins import tiled_join
from shoptrail.operators.rows import repeat_rows, union_by_name
from shoptrail.reports.nearest import nearest_pairs
from shoptrail.reports.purchases import select_pairs_by_delta, timestamp_delta
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS
from shoptrail.sessions.events import hot_sessions


def _with_delta(pairs: DataFrame) -> DataFrame:
    time_columns = {name: to_long(name) for name in (VIEWS.time, TRANS.time)}
    return pairs.withColumns(time_columns | {"timestamp_delta": timestamp_delta()})


def session_join(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Join views to transactions on the session key and add the signed delta in seconds.

    A session with v views and t transactions produces v * t rows, so this is for drill-down only;
    no report is computed from it. Large sessions are distributed across many tasks.
    """
    pairs = tiled_join(
        views.select(*VIEWS.fields), trans.select(*SESSION_KEY, TRANS.time), SESSION_KEY
    )
    return _with_delta(pairs).select(
        *SESSION_KEY, VIEWS.time, TRANS.time, "page", "timestamp_delta"
    )


def session_top_pairs(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return each session's ``smallest``, ``largest`` and ``nearest`` delta pairs, with ties."""
    hot = hot_sessions(views, trans)
    pairs_by_rule = {
        "smallest": select_pairs_by_delta(views, trans, "smallest", ["page"], hot),
        "largest": select_pairs_by_delta(views, trans, "largest", ["page"], hot),
        "nearest": nearest_pairs(views, trans, hot),
    }
    selected_pairs = union_by_name(
        _with_delta(pairs).withColumn("rule_name", lit(name))
        for name, pairs in pairs_by_rule.items()
    )
    return repeat_rows(selected_pairs, col("pairs")).select(
        "rule_name", *SESSION_KEY, "page", VIEWS.time, TRANS.time, "timestamp_delta"
    )
