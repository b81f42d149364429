"""Sessions that appear in only one log and are therefore excluded from the purchase reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from shoptrail.operators.joins import lookup
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize
from shoptrail.sessions.events import union_events


def find_unmatched_sessions(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return the side, row count and time range of each session found in only one log.

    ``matches_other_user`` is true if the session id appears in the other log under a different
    user, which suggests that the visitor logged in mid-session.
    """
    sessions = materialize(
        union_events(views, trans)
        .groupBy(*SESSION_KEY)
        .agg(
            bool_or("is_view").alias("viewed"),
            bool_or(~col("is_view")).alias("bought"),
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    ids_in_both_logs = (
        sessions.groupBy("session_id")
        .agg((bool_or("viewed") & bool_or("bought")).alias("in_both"))
        .filter("in_both")
    )
    unmatched = sessions.filter(col("viewed") != col("bought"))
    return lookup(unmatched, ids_in_both_logs, ["session_id"], "left").select(
        *SESSION_KEY,
        when(col("viewed"), "views_only").otherwise("trans_only").alias("side"),
        "row_count",
        "first_time",
        "last_time",
        col("in_both").isNotNull().alias("matches_other_user"),
    )
