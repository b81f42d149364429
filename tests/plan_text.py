"""Helpers for inspecting shuffles in a query's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoptrail import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SORT_CONF = {
    settings.SHUFFLE_PARTITIONS: "2",
    "spark.shoptrail.sortedRowsPerTask": "2000",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with expression ids removed."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def get_shuffle_partition_counts(df: DataFrame, *keys: str) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions on exactly ``keys``."""
    pattern = rf"Exchange hashpartitioning\({', '.join(keys)}, (\d+)\)"
    return [
        int(num_partitions)
        for num_partitions in re.findall(pattern, get_physical_plan(df))
    ]


def generate_views(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate page views with ten views per session and two sessions per user."""
    return spark.range(num_rows).select(
        expr("'U' || id div 20").alias("user_id"),
        expr("'S' || id div 10").alias("session_id"),
        col("id").cast("int").alias("timestamp_page"),
        expr("'/p/' || id % 7").alias("page"),
    )
