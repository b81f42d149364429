"""Tests that skew-aware operators match native Spark and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, spark_partition_id, struct, when

from shoptrail import settings
from shoptrail.operators.joins import HotKeys, lookup, tiled_join
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.rows import repeat_rows
from shoptrail.operators.slices import RunningAggregate, neighbours
from shoptrail.operators.timeline import Timelines
from tests.comparison import to_sorted_tuples

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, num_rows):
    """Build a ``key, time, value`` DataFrame with half the rows on key 0 and some null values."""
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 0, id % 499) AS key",
        "id * 7 - 500 AS time",
        "nullif(pmod(hash(id), 5), 0) AS value",
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    with settings.overridden(df.sparkSession, FORCE_SHUFFLE_CONF):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
        )
    return partition_ids.value_counts(normalize=True).max()


def test_hot_key_detection_finds_only_skewed_keys(spark):
    df = make_skewed_df(spark, 100_000)
    assert [row.key for row in HotKeys.find(df, ["key"]).values.collect()] == [0]
    assert HotKeys.find(df, ["time"]).values is None
    assert HotKeys.find(df.limit(0), ["key"]).values is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_native_join(spark, tiny_tasks, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(-50, 200).selectExpr("abs(id) div 2 AS key", "id AS label")
    assert to_sorted_tuples(lookup(df, lookup_df, ["key"], how)) == to_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 100_000)
    lookup_df = spark.range(499).toDF("key").distinct()
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(lookup(df, lookup_df, ["key"])) < 0.3


def test_tiled_join_matches_native_join_and_balances_partitions(spark, tiny_tasks):
    left_df = make_skewed_df(spark, 400).drop("value")
    right_df = make_skewed_df(spark, 200).select("key", -col("time"))
    joined_df = tiled_join(left_df, right_df.toDF("key", "other"), ["key"])
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_timelines_match_native_window_functions(spark, tiny_tasks):
    df = make_skewed_df(spark, 1500)
    value = col("value")
    match_time = when(value == 4, col("time"))
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "earlier": RunningAggregate(F.sum, value, exclusive=True),
        "upcoming": RunningAggregate(F.min, match_time, backward=True, exclusive=True),
    }
    window_exprs = {
        name: aggregate.over(["key"], ["time"])
        for name, aggregate in aggregates.items()
    }
    expected_df = df.withColumns(
        window_exprs | neighbours(struct("time"), ["key"], ["time"])
    )

    timelines = Timelines.of(df, HotKeys.find(df, ["key"]), ["time"])
    assert timelines.long.count() > 750 > timelines.short.count() > 0
    actual_df = timelines.with_running(**aggregates).with_next("time").rows
    flatten_exprs = {"next": col("next.time")}
    assert to_sorted_tuples(actual_df.withColumns(flatten_exprs)) == to_sorted_tuples(
        expected_df.withColumns(flatten_exprs)
    )


def test_long_timeline_is_split_across_partitions(spark):
    df = make_skewed_df(spark, 100_000)
    timelines = Timelines.of(df, HotKeys.find(df, ["key"]), ["time"])
    assert (
        max_partition_fraction(timelines.with_next("time").rows.select("next.time"))
        < 0.15
    )
    assert (
        max_partition_fraction(
            timelines.with_running(n=RunningAggregate(F.sum, lit(1))).rows
        )
        < 0.15
    )


def test_with_rank_matches_native_window_rank(spark):
    counts_df = make_skewed_df(spark, 300).selectExpr(
        "time", "pmod(time, 3) AS day", "nvl(value, 0) AS n"
    )
    expected_df = counts_df.withColumn(
        "rank", rank().over(Window.partitionBy("day").orderBy(desc("n")))
    )
    assert to_sorted_tuples(
        with_rank(counts_df, "n", within=["day"])
    ) == to_sorted_tuples(expected_df)


def test_repeat_rows_numbers_copies_and_drops_zero_count_rows(spark, tiny_tasks):
    df = spark.range(0, 61, 20).union(spark.range(1, 42, 20))
    expected = [
        (num_copies, i + 1)
        for num_copies in (1, 20, 21, 40, 41, 60)
        for i in range(num_copies)
    ]
    assert to_sorted_tuples(repeat_rows(df, col("id"))) == expected
