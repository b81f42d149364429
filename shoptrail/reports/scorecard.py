"""All page metrics, combined into one row per page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptrail.functions.numbers import zero_if_null, sum_columns
from shoptrail.operators.ranking import with_rank
from shoptrail.reports.pages import session_page_hits
from shoptrail.reports.purchases import transactions_per_page
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize
from shoptrail.sessions.events import hot_sessions


def page_scorecard(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return each page's hits, rank, sessions, distinct users, attributed purchases and conversion.

    A session converts if it has a transaction at any time. Pages with no purchases are included.
    """
    hot = hot_sessions(views, trans)
    converting_sessions = (
        trans.select(*SESSION_KEY).distinct().withColumn("bought", lit(True))
    )
    visits = hot.join(session_page_hits(views), converting_sessions, "left")
    by_user = visits.groupBy("page", "user_id").agg(
        F.sum("page_count").alias("page_count"),
        count("*").alias("session_count"),
        count("bought").alias("buying_sessions"),
    )
    by_page = by_user.groupBy("page").agg(
        *sum_columns("page_count", "session_count", "buying_sessions"),
        count("*").alias("user_count")
    )
    metrics = materialize(
        by_page.join(transactions_per_page(views, trans, hot), "page", "left")
    )
    return with_rank(metrics, "page_count").select(
        "page",
        "page_count",
        "rank",
        "session_count",
        "user_count",
        zero_if_null("trans_per_page").alias("trans_per_page"),
        "buying_sessions",
        (col("buying_sessions") / col("session_count")).alias("conversion_rate"),
    )
