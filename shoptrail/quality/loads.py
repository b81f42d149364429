"""Audit the nightly loads using the load timestamps on staged rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    unix_seconds,
    when,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.time import timestamp_to_utc_date, utc_date
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.rows import union_by_name
from shoptrail.schema import CREATED_ON_COLUMN, TRANS, VIEWS, EventLog
from shoptrail.scratch import materialize, materialize_counted


def _summarize_loads(df: DataFrame, log: EventLog) -> DataFrame:
    days_late = datediff(timestamp_to_utc_date(CREATED_ON_COLUMN), utc_date(log.time))
    return df.groupBy(CREATED_ON_COLUMN).agg(
        lit(log.name).alias("log_name"),
        count("*").alias("row_count"),
        count_if(days_late >= 2).alias("late_rows"),
        count_if(col(log.time) > unix_seconds(CREATED_ON_COLUMN)).alias("future_rows"),
    )


def reconcile_daily_loads(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return each log's load and row counts per load date, and whether both logs were loaded.

    A row is late if its event is two or more calendar days older than its load, and future-dated
    if its event time is after its load timestamp.
    """
    is_view_log = col("log_name") == VIEWS.name
    daily_loads = (
        union_by_name([_summarize_loads(views, VIEWS), _summarize_loads(trans, TRANS)])
        .groupBy(timestamp_to_utc_date(CREATED_ON_COLUMN).alias("load_date"))
        .agg(
            count_if(is_view_log).alias("view_loads"),
            count_if(~is_view_log).alias("trans_loads"),
            sum_if(is_view_log, "row_count").alias("view_rows"),
            sum_if(~is_view_log, "row_count").alias("trans_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("future_rows").alias("future_rows"),
        )
    )
    status = (
        when(col("trans_loads") == 0, "views_only")
        .when(col("view_loads") == 0, "trans_only")
        .otherwise("complete")
    )
    return daily_loads.withColumn("status", status)


def popularity_after_each_load(views: DataFrame) -> DataFrame:
    """Return the page ranking as of each load date, with each page's previous rank.

    A page has a row for every load date since it first appeared, including dates that added no
    views for it. Every window partition holds at most one row per load date.
    """
    daily_counts = materialize(
        views.groupBy(
            timestamp_to_utc_date(CREATED_ON_COLUMN).alias("load_date"), "page"
        ).agg(count("*").alias("added"))
    )
    load_dates, load_date_count = materialize_counted(
        daily_counts.select("load_date")
        .distinct()
        .withColumn("night", row_number().over(Window.orderBy("load_date")))
    )

    page_window = Window.partitionBy("page").orderBy("night")
    valid_until = lead("night", default=load_date_count + 1).over(page_window) - 1
    daily_snapshots = materialize(
        daily_counts.join(load_dates, "load_date")
        .withColumns(
            {"page_count": F.sum("added").over(page_window), "until": valid_until}
        )
        .select(
            "page",
            "page_count",
            "added",
            posexplode(sequence("night", "until")).alias("nights_since", "night"),
        )
        .join(load_dates, "night")
        .select(
            "load_date",
            "page",
            "page_count",
            when(col("nights_since") == 0, col("added"))
            .otherwise(0)
            .alias("added_views"),
        )
    )
    return with_rank(daily_snapshots, "page_count", within=["load_date"]).withColumn(
        "previous_rank",
        lag("rank").over(Window.partitionBy("page").orderBy("load_date")),
    )
