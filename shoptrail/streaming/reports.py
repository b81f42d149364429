"""Reports updated incrementally from the live feeds. All valid rows count, including late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from shoptrail.functions.time import utc_date
from shoptrail.incremental.pages import VISIT, PageHits, VisitCounts
from shoptrail.incremental.purchases import PageCredits, PurchaseTimes
from shoptrail.incremental.user_classes import TrafficByUserClass
from shoptrail.operators.rows import union_by_name
from shoptrail.schema import VIEWS
from shoptrail.sessions.events import union_events
from shoptrail.sources.files import Folder
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.job import StreamJob, build_merge_job


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def page_popularity(views: Feed, folder: Folder) -> StreamJob:
    """Build a job that maintains each page's hit count and rank."""
    return build_merge_job(
        views.valid().select("page"), [views], folder, PageHits(folder)
    )


def users_per_page(views: Feed, folder: Folder) -> StreamJob:
    """Build a job that counts visits per page. State is never evicted, as sessions can resume."""
    visits = deduplicate_stream(views.valid().select(*VISIT))
    return build_merge_job(visits.select("page"), [views], folder, VisitCounts(folder))


def transactions_per_page(views: Feed, trans: Feed, folder: Folder) -> StreamJob:
    """Build a last-page attribution job. A later view or earlier purchase reattributes a session."""
    events = union_events(views.valid(), trans.valid())
    return build_merge_job(events, [views, trans], folder, PageCredits(folder))


def time_to_purchase(views: Feed, trans: Feed, folder: Folder) -> StreamJob:
    """Build a job that maintains each user's mean time to purchase, regardless of arrival order."""
    events = union_events(views.valid(), trans.valid()).drop("page")
    return build_merge_job(events, [views, trans], folder, PurchaseTimes(folder))


def new_and_returning_users(
    views: Feed, staged_views: DataFrame, staged_trans: DataFrame, folder: Folder
) -> StreamJob:
    """Build a job that counts daily views and exact distinct users, segmented by staged history."""
    user_days = views.valid().select(
        utc_date(VIEWS.time).alias("event_date"), "user_id"
    )
    traffic_df = union_by_name(
        [
            user_days.withColumn("is_view", lit(True)),
            deduplicate_stream(user_days).withColumn("is_view", lit(False)),
        ]
    )
    report = TrafficByUserClass(folder, staged_views, staged_trans)
    return build_merge_job(traffic_df, [views], folder, report)
