"""Connected components by randomized contraction (based on Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, xxhash64

from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize, materialize_counted

_ENDPOINT_COLUMNS = ("node", "neighbour")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Union ``edges`` with a copy that has ``node`` and ``neighbour`` swapped."""
    reversed_edges = edges.withColumns(
        {"node": col("neighbour"), "neighbour": col("node")}
    )
    return union_by_name([edges, reversed_edges])


def relabel(edges: DataFrame, labels: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` from a ``node, label`` table."""
    other_cols = [name for name in edges.columns if name not in _ENDPOINT_COLUMNS]
    for _ in _ENDPOINT_COLUMNS:
        edges = hot_nodes.join(edges, labels.select("node", "label")).select(
            col("neighbour").alias("node"), col("label").alias("neighbour"), *other_cols
        )
    return edges


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least(*_ENDPOINT_COLUMNS).alias("node"),
        greatest(*_ENDPOINT_COLUMNS).alias("neighbour"),
    )
    return materialize_counted(canonical_edges.filter("node != neighbour").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` with the component label of every node connected to another node.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours,
    then repeats on the contracted graph. Unlike IDs, hashes are not monotonic along a path, so even
    a long path roughly halves at each level. The edge count never increases.
    """
    edges, edge_count = _simplify_edges(edges)
    if not edge_count:
        return edges.withColumnRenamed("neighbour", "label")

    hashed_endpoints = [
        struct(xxhash64(endpoint).alias("lot"), col(endpoint).alias("label"))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    representative = F.min(least(*hashed_endpoints))["label"].alias("label")
    levels = []
    while edge_count:
        labels, node_count = materialize_counted(
            add_reverse_edges(edges).groupBy("node").agg(representative)
        )
        levels.append((labels, node_count))
        hot_nodes = HotKeys.find(add_reverse_edges(edges), ["node"], edge_count)
        edges, edge_count = _simplify_edges(relabel(edges, labels, hot_nodes))

    # Propagate the final labels from the most contracted level back to the original nodes.
    for level, node_count in reversed(levels[:-1]):
        hot_labels = HotKeys.find(level, ["label"], node_count)
        joined = hot_labels.join(level, labels.toDF("label", "final"), "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return materialize(labels)
