"""Ranking and top-ranked row selection, preserving ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from shoptrail.functions.numbers import zero_if_null
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name


def build_rank_table(
    counts: DataFrame, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rank`` of each distinct count: 1 plus the number of rows with a higher count.

    Only distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1 distinct
    values, regardless of the number of rows: under five million for 10^13 views.
    """
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = zero_if_null(F.sum("_ties").over(preceding_window)) + 1
    tie_counts = counts.groupBy(*within, count_col).agg(count("*").alias("_ties"))
    return tie_counts.select(*within, count_col, rank.cast("int").alias("rank"))


def with_rank(
    counts: DataFrame,
    count_col: str,
    within: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Add ``rank`` by descending ``count_col``. If ``top`` is set, keep rows with ``rank <= top``.

    Adaptive query execution broadcasts the rank table if it is small, and otherwise splits the
    join partitions skewed by common counts.
    """
    ranks = build_rank_table(counts, count_col, within)
    if top is not None:
        ranks = ranks.filter(col("rank") <= top)
    return counts.join(ranks, [*within, count_col]).select(*counts.columns, "rank")


def get_top_ranked(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the rows that rank first by ``order_by`` for each key, including ties.

    Spark filters each input partition before the shuffle, so only its top-ranked rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def get_top_ranked_with_counts(
    df: DataFrame, hot_keys: HotKeys, order_by: Column
) -> DataFrame:
    """Like ``get_top_ranked``, but collapse any number of duplicates into a ``copies`` count.

    For hot keys, the top-ranked rows of each input partition are pre-aggregated before the final
    ranking. Rows of all other keys need only a single shuffle.
    """
    candidates, hot_rows = hot_keys.split(df)
    copies = count("*")
    if hot_rows is not None:
        with_partition_id = hot_rows.withColumn("_part", spark_partition_id())
        local_top = get_top_ranked(
            with_partition_id, [*hot_keys.keys, "_part"], order_by
        )
        partial_counts = [
            candidates.withColumn("count", lit(1)),
            local_top.groupBy(local_top.columns).count(),
        ]
        candidates = union_by_name(partial_counts)
        copies = F.sum("count")
    top_ranked = get_top_ranked(candidates, hot_keys.keys, order_by)
    return top_ranked.groupBy(*df.columns).agg(copies.alias("copies"))
