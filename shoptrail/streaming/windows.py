"""Event-time jobs. They process only on-time rows, so state behind the watermark can be evicted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    unix_seconds,
    when,
    window,
)

from shoptrail.functions.pages import CART
from shoptrail.functions.time import period
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.reports.purchases import timestamp_delta
from shoptrail.schema import SESSION_KEY, TRANS, VIEWS
from shoptrail.sessions.events import IDLE_SECONDS
from shoptrail.sources.files import Folder
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.job import StreamJob, build_append_job


def hourly_page_hits(views: Feed, folder: Folder) -> StreamJob:
    """Build a job that emits view counts per UTC hour and page once the watermark passes the hour."""
    hits = (
        views.timely()
        .groupBy(window("event_at", "1 hour"), "page")
        .agg(count("*").alias("page_count"))
        .select(col("window.start").alias("window_start"), "page", "page_count")
    )
    return build_append_job(hits, [views], folder)


def gap_sessions(views: Feed, folder: Folder, gap: int = IDLE_SECONDS) -> StreamJob:
    """Build a job that sessionizes each user's views, splitting on gaps over ``gap`` seconds.

    An out-of-order view merges the sessions that it connects.
    """
    # Event times are whole seconds; the extra 500 ms keeps a gap of exactly ``gap`` in one session.
    session_window = F.session_window("event_at", f"{gap} seconds 500 milliseconds")
    sessions = (
        views.timely()
        .groupBy("user_id", session_window)
        .agg(
            F.min(VIEWS.time).alias("start_time"),
            F.max(VIEWS.time).alias("end_time"),
            count("*").alias("view_count"),
        )
        .drop("session_window")
    )
    return build_append_job(sessions, [views], folder)


def _lanes(folder: Folder, typical_views: DataFrame) -> HotKeys:
    """Return the hot sessions and their salt counts, persisted once as state keys depend on them."""
    hot_keys_folder = folder / "hot_sessions"
    if not hot_keys_folder.is_complete():
        hot_keys_df = HotKeys.find(typical_views, SESSION_KEY).values
        empty_df = typical_views.select(
            *SESSION_KEY, lit(1).cast("long").alias("_lanes")
        ).limit(0)
        hot_keys_folder.replace_with(empty_df if hot_keys_df is None else hot_keys_df)
    salt_counts = folder.spark.read.parquet(hot_keys_folder.path).toArrow()
    return HotKeys(
        SESSION_KEY,
        folder.spark.createDataFrame(salt_counts) if salt_counts.num_rows else None,
    )


def session_join(
    views: Feed,
    trans: Feed,
    folder: Folder,
    lookback: int = IDLE_SECONDS,
    typical_views: DataFrame | None = None,
) -> StreamJob:
    """Build a job that joins transactions to same-session views up to ``lookback`` seconds earlier.

    The join key includes the view's time bucket, so a transaction matches only two buckets however
    long the session is. Views of hot sessions are also salted in proportion to their share of the
    traffic, and only those sessions' transactions are replicated. Hot sessions are fixed when the
    job is first built, from ``typical_views`` or else from the rows already in the feed.
    """
    hot_keys = _lanes(
        folder, views.delivered() if typical_views is None else typical_views
    )
    salted_views = hot_keys.deal(
        views.timely().select(
            *VIEWS.fields,
            col("event_at").alias("viewed_at"),
            period(VIEWS.time, lookback).alias("period"),
        )
    )
    trans_period = period(TRANS.time, lookback)
    replicated_trans = hot_keys.copy(
        trans.timely()
        .withColumnRenamed("event_at", "bought_at")
        .withColumn("period", explode(array(trans_period - 1, trans_period)))
    )
    keys_match = [
        col(f"v.{key}") == col(f"t.{key}") for key in (*hot_keys.join_keys, "period")
    ]
    upper_bound = col("viewed_at") + expr(f"INTERVAL {lookback} SECONDS")
    within_lookback = col("bought_at").between(col("viewed_at"), upper_bound)
    pairs = (
        salted_views.alias("v")
        .join(replicated_trans.alias("t"), [*keys_match, within_lookback])
        .select(
            *[f"v.{key}" for key in SESSION_KEY],
            "page",
            TRANS.detail,
            VIEWS.time,
            TRANS.time,
            timestamp_delta().alias("timestamp_delta"),
        )
    )
    return build_append_job(pairs, [views, trans], folder)


def abandoned_carts(
    views: Feed, trans: Feed, folder: Folder, patience: int = IDLE_SECONDS
) -> StreamJob:
    """Build a job that flags cart views with no same-session purchase within ``patience`` seconds.

    Uses sliding windows of ``2 * patience`` seconds instead of an outer join. Each window evaluates
    the cart views in its first half, which requires only the last purchase in that half and the
    first in the second half. State is thus bounded by ``patience`` values, even for hot sessions.
    """
    cart_views = views.timely(col("page") == CART).select(
        *SESSION_KEY, "event_at", VIEWS.time
    )
    purchases = trans.timely().select(*SESSION_KEY, "event_at", TRANS.time)

    view_ts = col(VIEWS.time)
    purchase_ts = col(TRANS.time)
    sliding_window = window(
        "event_at", f"{2 * patience} seconds", f"{patience} seconds"
    )
    midpoint = unix_seconds("window.start") + patience
    windows = (
        union_by_name([cart_views, purchases])
        .withColumn("window", sliding_window)
        .groupBy(*SESSION_KEY, "window")
        .agg(
            collect_set(when(view_ts < midpoint, view_ts)).alias("cart_times"),
            F.max(when(purchase_ts < midpoint, purchase_ts)).alias("last_early"),
            F.min(when(purchase_ts >= midpoint, purchase_ts)).alias("first_late"),
        )
    )
    is_converted = (col("last_early") >= view_ts) | (
        col("first_late") <= view_ts + patience
    )
    alerts = (
        windows.withColumn(VIEWS.time, explode("cart_times"))
        .filter(~coalesce(is_converted, lit(False)))
        .select(*SESSION_KEY, VIEWS.time)
    )
    return build_append_job(alerts, [views, trans], folder)
