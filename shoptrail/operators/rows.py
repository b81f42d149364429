"""Helpers for unioning DataFrames and replicating rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from shoptrail import settings


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(
    df: DataFrame, repeat_count: Column, number: str = "copy_no"
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, numbering the copies from 1 in column ``number``.

    Large repeat counts are split into chunks that are exploded in separate tasks.
    """
    spark = df.sparkSession
    chunk_size = settings.rows_per_task(spark)
    chunk_end = least(col("_first") + (chunk_size - 1), "_times")
    return (
        df.withColumn("_times", repeat_count.cast("long"))
        .filter("_times > 0")
        .withColumn("_first", explode(sequence(lit(1), "_times", lit(chunk_size))))
        .repartition(settings.shuffle_partitions(spark), *df.columns, "_first")
        .select(*df.columns, explode(sequence("_first", chunk_end)).alias(number))
    )
