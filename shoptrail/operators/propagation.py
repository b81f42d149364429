"""Iterative value propagation over the weighted links of a graph."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    when,
)

from shoptrail import settings
from shoptrail.operators.joins import MAX_HOT_KEYS
from shoptrail.operators.link_blocks import link_blocks
from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize

# Limits query plan depth and the recomputation needed after an executor is lost.
STEPS_PER_CHECKPOINT = 5

# Each task emits its own partial sum per node, so use one task per core up to this many links each.
LINKS_PER_TASK = 5_000_000

# A source with this many links per task is a hub: replicating its value saves more than it costs.
HUB_LINKS_PER_TASK = 16

_SAMPLED_LINKS_PER_TASK = 200

# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _range_index(node: Column, bounds: Sequence, first: int = 0) -> Column:
    """Binary search the ascending ``bounds``; return ``first`` plus the number below ``node``."""
    if not bounds:
        return lit(first)
    mid = len(bounds) // 2
    upper_index = _range_index(node, bounds[mid + 1 :], first + mid + 1)
    return when(node > bounds[mid], upper_index).otherwise(
        _range_index(node, bounds[:mid], first)
    )


def _task_count(spark: SparkSession, link_count: int) -> int:
    cores = min(
        spark.sparkContext.defaultParallelism,
        settings.partitions_for(spark, link_count),
    )
    return max(cores, math.ceil(link_count / LINKS_PER_TASK))


@contextmanager
def _partitioned_link_join(
    links: DataFrame, link_count: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function joining links to values on ``source``, partitioned to limit partial sums.

    Links are range partitioned by source, because pages with similar URLs tend to link to each
    other. A hub's links are partitioned by target instead, and its value is replicated to all
    partitions. Hubs and ranges only affect partitioning: each link is joined to its source's value
    exactly once. Given ``None``, the function returns only the links. The result always includes
    ``_range``.
    """
    spark = links.sparkSession
    num_tasks = _task_count(spark, link_count)
    hub_degrees = (
        links.groupBy("source")
        .count()
        .filter(col("count") >= HUB_LINKS_PER_TASK * num_tasks)
    )
    top_hubs = hub_degrees.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    hubs = broadcast(materialize(top_hubs.select("source", lit(True).alias("_hub"))))

    source, is_hub = col("source"), col("_hub")
    flagged_links = links.join(hubs, "source", "left")
    partition_key = when(is_hub, col("target")).otherwise(source)
    fraction = min(1.0, _SAMPLED_LINKS_PER_TASK * num_tasks / max(link_count, 1))
    sample = (
        flagged_links.select(partition_key.alias("home"))
        .dropna()
        .sample(fraction=fraction, seed=0)
    )
    sampled_keys = sorted(row.home for row in sample.collect())
    bounds = [
        sampled_keys[len(sampled_keys) * i // num_tasks]
        for i in range(1, num_tasks)
        if sampled_keys
    ]

    # Spark partitions by hash, so give each range an ID that hashes to its own partition.
    candidate_ids = spark.range(0, 32 * num_tasks, numPartitions=1)
    id_by_task = dict(
        candidate_ids.select(pmod(F.hash("id"), lit(num_tasks)), "id").collect()
    )
    range_ids = lit(
        [id_by_task.get(task, -1 - task) for task in range(num_tasks)]
    ).cast("array<long>")
    partitioned_links = flagged_links.withColumn(
        "_range", get(range_ids, _range_index(partition_key, bounds))
    ).drop("_hub")
    partitioned_links = partitioned_links.repartition(num_tasks, "_range")
    source_ranges = when(is_hub, range_ids).otherwise(
        array(get(range_ids, _range_index(source, bounds)))
    )

    def join(values: DataFrame | None) -> DataFrame:
        if values is None:
            return partitioned_links
        replicated = values.join(hubs, "source", "left").withColumn(
            "_range", explode(source_ranges)
        )
        replicated = replicated.drop("_hub").repartition(num_tasks, "_range")
        return partitioned_links.join(
            replicated.hint("shuffle_hash"), ["_range", "source"]
        )

    # Spark would reshuffle both sides if they had fewer partitions than its shuffle setting.
    with settings.overridden(
        spark, _JOIN_IN_PLACE | {settings.SHUFFLE_PARTITIONS: str(num_tasks)}
    ):
        yield join


def propagate(
    links: DataFrame,
    weights: Mapping[str, Column],
    start: DataFrame,
    constant: DataFrame,
    steps: int,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Run ``steps`` iterations of ``x <- W x + constant`` from ``start``, for several vectors.

    ``links`` has ``source`` and ``target`` columns. It is scanned several times, so it should be
    materialized. ``weights`` maps each vector to its link weight expression, which may also use
    the columns of ``sources``, a table with one row per ``source``. ``start``, ``constant`` and the
    result have a ``node`` column and one column per vector; missing nodes are treated as 0. The
    links are partitioned and packed once, so each iteration shuffles only arrays of partial sums.
    """
    if steps < 1:
        return start
    link_count, messages = links.count(), None
    num_tasks = _task_count(links.sparkSession, link_count)
    with (
        _partitioned_link_join(links, link_count) as join_links,
        link_blocks(join_links(sources), weights, start, constant, num_tasks) as blocks,
    ):
        for step in range(1, steps):
            messages = blocks.send(messages)
            if step % STEPS_PER_CHECKPOINT == 0:
                messages = materialize(messages)
        contributions = union_by_name(
            [blocks.partial_sums(messages), constant]
        ).groupBy("node")
        return materialize(
            contributions.agg(*[F.sum(name).alias(name) for name in weights])
        )
