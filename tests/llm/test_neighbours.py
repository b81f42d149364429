"""Tests the vector index against brute force: recall, exact distances, ties and invalid vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import neighbours
from shoptrail.llm.corpus_queries import nearest_neighbours, read_table
from shoptrail.llm.neighbours import (
    IndexSettings,
    Layout,
    SearchSettings,
    Tile,
    VectorIndex,
)
from tests.comparison import to_sorted_tuples


def vectors(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.withColumns(
        dict.fromkeys(["tile", "radius", "score", "rank"], lit("extra"))
    )


def brute_force_neighbours(matrix, query_ids):
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest[:10], 1)
        ]
    return results


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def clustered(count, dimensions):
    rng = np.random.default_rng(0)
    return rng.normal(0, 3, (30, dimensions))[np.arange(count) % 30] + rng.normal(
        size=(count, dimensions)
    )


def test_clustered_vectors_with_many_duplicates_reach_recall_with_few_probes(spark):
    matrix = clustered(3000, 40)
    matrix[2000:] = matrix[7]
    df = vectors(spark, enumerate(matrix.tolist()))
    queries = df.filter("vec_id % 23 = 0")
    expected = brute_force_neighbours(matrix, range(0, 3000, 23))
    index = VectorIndex.build(df, IndexSettings(sample_rows=1000, tile_rows=100))

    tile_sizes = [len(ids) // 8 for (ids,) in index.tiles.select("ids").collect()]
    assert sum(tile_sizes) == 3000 and max(tile_sizes) < 250
    assert index.probes_for(SearchSettings()) < len(index.layout.centroids) / 4
    assert recall(to_sorted_tuples(index.search(queries)), expected) >= 0.9

    exhaustive = to_sorted_tuples(
        index.search(queries, SearchSettings(probes=64, confidence=math.inf))
    )
    assert [row[:3] for row in exhaustive] == [row[:3] for row in expected]
    assert [row[3] for row in exhaustive] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_dataset_embeddings_meet_recall_target(spark, medium_shop):
    matrix = np.array(
        [
            row[1]
            for row in read_table(spark, medium_shop, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    actual = to_sorted_tuples(nearest_neighbours(spark, medium_shop))
    assert recall(actual, brute_force_neighbours(matrix, range(0, 500, 100))) >= 0.9


def test_early_pruning_drops_distant_candidates_and_keeps_nearest():
    matrix = clustered(3000, 256)
    layout = Layout.fit(matrix[:100], 3000, IndexSettings())
    rotated = layout.rotated(matrix)
    expected = brute_force_neighbours(matrix, [0])
    tile = Tile(np.arange(3000), matrix, rotated.swapaxes(0, 1))
    thresholds = layout.test_limits(2.1) * (expected[-1][3] + 1e-6) ** 2
    (_, rows), blocks_read = tile.survivors(tile.ids[:1], rotated[:1], thresholds[None])
    assert sorted(rows) == sorted(row[2] for row in expected)
    assert blocks_read < 0.15 * 3000 * 16


@pytest.mark.parametrize("offset", [0, 1e9], ids=["near the origin", "far from it"])
@pytest.mark.parametrize("unbounded", [0, 25, 60])
def test_scan_is_exact_regardless_of_query_batching(monkeypatch, offset, unbounded):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_STEP", 100_000)
    matrix = clustered(400, 40) + offset
    matrix[300:] = matrix[7]
    layout = Layout.fit(matrix[:50], 400, IndexSettings())
    columns = {"tile": [0] * 400, "vec_id": range(400), "embedding": matrix.tolist()}
    expected = brute_force_neighbours(matrix, range(60))
    radii = np.array([row[3] for row in expected[9::10]])
    radii[:unbounded] = math.inf
    query_arrays = {"query_ids": np.arange(60), "queries": matrix[:60], "radii": radii}
    (scan_input,) = layout.pack(pa.table(columns)).to_pylist()
    scan_input |= {name: values.tobytes() for name, values in query_arrays.items()}

    results = layout.scan([pa.RecordBatch.from_pylist([scan_input])], 10, math.inf)
    query_ids, vec_ids, scores, _ = map(np.concatenate, zip(*results))
    assert list(zip(query_ids, vec_ids)) == [row[::2] for row in expected]
    assert scores == pytest.approx([row[3] for row in expected], rel=1e-12)


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (3, [-2.0, -4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert to_sorted_tuples(VectorIndex.build(df).search(df)) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 10.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 10.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(vectors(spark, []))
    assert index.search(vectors(spark, [(1, [1.0])])).collect() == []
