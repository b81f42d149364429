"""Tests that edge partitioning keeps propagation exact while shuffling few partial sums."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shoptrail import settings
from shoptrail.operators import link_blocks, propagation
from shoptrail.operators.propagation import _partitioned_link_join, propagate
from shoptrail.scratch import materialize, materialize_counted
from tests.comparison import to_sorted_tuples

NODE_COUNT = 2000
MANY_PARTITIONS_CONF = {
    settings.SHUFFLE_PARTITIONS: "200",
    settings.MIN_HOT_ROWS: "100",
}


@pytest.fixture(scope="module")
def met(spark):
    """Return a graph's edges and the ``(source, target, partition ID)`` rows of the edge join.

    Each node links to the next ten, and a hub links to every node.
    """
    nodes = [f"n{i:05}" for i in range(NODE_COUNT)]
    edges = [
        (source, target)
        for i, source in enumerate(nodes)
        for target in nodes[i + 1 : i + 11]
    ]
    edges += [("hub", node) for node in nodes]
    with settings.overridden(spark, MANY_PARTITIONS_CONF):
        edges_df, edge_count = materialize_counted(
            spark.createDataFrame(edges, ["source", "target"])
        )
        with _partitioned_link_join(edges_df, edge_count) as join_edges:
            joined_df = join_edges(edges_df.select("source").distinct())
            return edges, to_sorted_tuples(
                joined_df.select("source", "target", spark_partition_id())
            )


def test_join_emits_each_edge_once_with_few_partial_sums(met):
    edges, joined_rows = met
    assert sorted(row[:2] for row in joined_rows) == sorted(edges)
    assert len({row[1:] for row in joined_rows}) < 1.5 * NODE_COUNT


def test_join_partition_count_does_not_exceed_default_parallelism(spark, met):
    assert (
        len({partition_id for *_, partition_id in met[1]})
        <= spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("steps", [0, 1, 7])
def test_propagate_matches_dense_matrix_multiplication(spark, monkeypatch, steps):
    """Cover duplicate edges, a hub (node 0), sinks, and a vector with zero weight into node 3."""
    rng, num_nodes = np.random.default_rng(0), 300
    edges = [
        *rng.integers(0, [num_nodes - 20, num_nodes], (1500, 2)).tolist(),
        [1, 2],
        [1, 2],
    ]
    edges += [edge for node in range(num_nodes - 20) for edge in ([0, node], [node, 0])]
    weighted_edges = [(*edge, rng.random() / 9) for edge in edges]
    edges_with_nulls = [(None, 1, 0.5), (1, 4, None)]
    edges_df = spark.createDataFrame(
        weighted_edges + edges_with_nulls, "source long, target long, share double"
    )
    weight_col = col("share")
    weights = {
        "every": weight_col,
        "avoiding": when(col("target") == 3, 0.0).otherwise(weight_col),
    }
    initial_df = spark.createDataFrame(
        [(1, 1.0, 2.0), (5, 3.0, 4.0)], ["node", *weights]
    )
    constant_df = spark.createDataFrame(
        [(0, 0.5, 0.25), (num_nodes, 7.0, 8.0)], ["node", *weights]
    )

    def to_dense_vectors(df):
        vectors = np.zeros((2, num_nodes + 1))
        for node, *node_values in df.collect():
            vectors[:, node] += node_values
        return vectors

    matrices = np.zeros((2, num_nodes + 1, num_nodes + 1))
    expected = to_dense_vectors(initial_df)
    constants = to_dense_vectors(constant_df)
    for source, target, weight in weighted_edges:
        matrices[:, target, source] += [weight, weight * (target != 3)]
    for _ in range(steps):
        expected = np.einsum("vts,vs->vt", matrices, expected) + constants

    monkeypatch.setattr(link_blocks, "SLOTS_PER_ROW", 32)
    with settings.overridden(spark, {settings.MIN_HOT_ROWS: "100"}):
        actual = to_dense_vectors(
            propagate(edges_df, weights, initial_df, constant_df, steps)
        )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_propagate_shuffles_rows_per_partition_not_per_node(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    ring_df = spark.range(NODE_COUNT).selectExpr(
        "id AS source", f"(id + 1) % {NODE_COUNT} AS target"
    )
    ones_df = spark.range(NODE_COUNT).selectExpr("id AS node", "1D AS value")
    monkeypatch.setattr(propagation, "materialize", materialize_spy)
    steps = propagation.STEPS_PER_CHECKPOINT + 1
    result_df = propagate(ring_df, {"value": lit(1.0)}, ones_df, ones_df, steps)
    assert to_sorted_tuples(result_df) == [
        (node, steps + 1) for node in range(NODE_COUNT)
    ]
    assert row_counts[0] <= 4
