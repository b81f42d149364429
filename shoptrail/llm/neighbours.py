"""Nearest neighbour search with an IVF index and adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, any subset of dimensions gives a fair estimate of a distance. Inverted
lists are stored in column blocks, and a candidate is pruned as soon as the blocks read so far show,
with high confidence, that it is farther than the query's current k-th neighbour.

Inputs must have the columns ``vec_id`` and ``embedding``; others are ignored. A row is dropped if
its id is null, or its vector is null, zero, has a null or non-finite component, or does not have
the most common indexed length. Rows are deduplicated by id, keeping the greatest vector.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, row_number

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns
from shoptrail.llm.tables import bounded_sample, deduplicate_by_key
from shoptrail.scratch import materialize, materialize_counted

# Candidate pairs as parallel arrays of query indices and tile row indices.
Pairs = tuple[np.ndarray, np.ndarray]

_ROWS_PER_STEP = 1024
# Limits how many queries are compared with a tile at once, in case no candidate can be pruned.
_NUMBERS_PER_STEP = 1 << 21

# Rotated vectors are stored as float32, so radii are widened by a multiple of its epsilon.
_ROUNDING_TOLERANCE = 16 * float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Centroids are fitted on up to ``sample_rows`` vectors; every row is indexed.

    The number of inverted lists is about the square root of the row count, up to ``max_lists``. A
    long list is split into tiles of about ``tile_rows`` rows, which are scanned by separate tasks.
    """

    sample_rows: int = 50_000
    max_lists: int = 4096
    iterations: int = 8
    tile_rows: int = 2048
    block_dimensions: int = 16
    seed: int = 0


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. If ``probes`` is unset, it is tuned to reach ``recall`` on trial queries.

    A larger ``confidence`` prunes candidates later; infinity never prunes a true neighbour.
    """

    neighbours: int = 10
    probes: int | None = None
    recall: float = 0.98
    trial_queries: int = 200
    confidence: float = 2.1


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(is_finite & exists("embedding", lambda value: value != 0))
    return deduplicate_by_key(valid_df, "vec_id", "embedding")


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return blocks.flatten_list_array(column)[0].reshape(-1, dimensions)


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int = _ROWS_PER_STEP
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _serialize_array(numbers: np.ndarray, rounded: bool = False) -> bytes:
    """Serialize to bytes, using float32 if lossless, or if ``rounded`` is set and values fit."""
    if np.abs(numbers).max() <= np.finfo(np.float32).max:
        float32_values = numbers.astype(np.float32)
        if rounded or np.array_equal(float32_values, numbers):
            return float32_values.tobytes()
    return numbers.tobytes()


def _deserialize_array(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    return (
        np.frombuffer(data, f"f{len(data) // math.prod(shape)}")
        .reshape(shape)
        .astype(float)
    )


def _relative_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to all centroids, minus each vector's own squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * vectors @ centroids.T


def _squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return _relative_squared_distances(queries, vectors) + (queries * queries).sum(
        axis=1, keepdims=True
    )


def _radii_with_tolerance(queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return squared radii as a column vector, widened so that rounding cannot exclude a match."""
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(queries, axis=1) + float(
        np.finfo(np.float32).tiny
    )
    return (radii * (1 + _ROUNDING_TOLERANCE) + tolerance)[:, None] ** 2


def _k_means(
    sample: np.ndarray, k: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` distinct centroids and the fraction of the sample assigned to each."""
    centroids = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:k]]
    chunks = np.array_split(sample, math.ceil(len(sample) / _ROWS_PER_STEP))
    for _ in range(max(iterations, 1)):
        labels = np.concatenate(
            [
                _relative_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in sample.T]
        )
        centroids, sizes = sums[sizes > 0] / sizes[sizes > 0, None], sizes[sizes > 0]
    return centroids, sizes / len(sample)


@dataclass(frozen=True)
class Tile:
    """A shard of an inverted list: ids, vectors, and rotated vectors as (block, row, dimension)."""

    ids: np.ndarray
    vectors: np.ndarray
    column_blocks: np.ndarray

    @classmethod
    def unpack(cls, row: dict, layout: "Layout") -> "Tile":
        """Deserialize a tile from a row produced by ``Layout.pack``."""
        ids = np.frombuffer(row["ids"], np.int64)
        blocks_shape = (
            -(-layout.dimensions // layout.block_dimensions),
            len(ids),
            layout.block_dimensions,
        )
        vectors = _deserialize_array(row["vectors"], (len(ids), layout.dimensions))
        return cls(ids, vectors, _deserialize_array(row["column_blocks"], blocks_shape))

    def contenders(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Pairs:
        """Return the ``k`` nearest rows, including ties, for queries with no search radius yet."""
        not_self = query_ids[:, None] != self.ids
        sq_dists = np.where(
            not_self, _squared_distances(queries, self.vectors), math.inf
        )
        kth = min(k, len(self.ids)) - 1
        radii = np.sqrt(np.partition(sq_dists, kth)[:, kth].clip(0))
        return np.nonzero(
            not_self & ~(sq_dists > _radii_with_tolerance(queries, radii))
        )

    def survivors(
        self, query_ids: np.ndarray, query_blocks: np.ndarray, thresholds: np.ndarray
    ) -> tuple[Pairs, int]:
        """Prune pairs by partial squared distance; return the rest and the number of blocks read.

        ``thresholds`` is indexed by query and block. Every pair needs the first block, so it takes
        one matrix product; later blocks are read only for pairs that have not been pruned.
        """
        sq_dists = _squared_distances(query_blocks[:, 0], self.column_blocks[0])
        query_idx, row_idx = np.nonzero(
            (query_ids[:, None] != self.ids) & ~(sq_dists > thresholds[:, :1])
        )
        blocks_read = sq_dists.size
        sq_dists = sq_dists[query_idx, row_idx]
        for block_idx, block in enumerate(self.column_blocks[1:], start=1):
            differences = block[row_idx]
            differences -= query_blocks[query_idx, block_idx]
            sq_dists += np.einsum("ij,ij->i", differences, differences)
            blocks_read += len(row_idx)
            keep = ~(sq_dists > thresholds[query_idx, block_idx])
            query_idx = query_idx[keep]
            row_idx = row_idx[keep]
            sq_dists = sq_dists[keep]
        return (query_idx, row_idx), blocks_read

    def nearest(
        self, pairs: Pairs, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` as query index, id and exact distance; break ties by id."""
        query_idx, row_idx = pairs
        distances = np.sqrt(
            np.cumsum((self.vectors[row_idx] - queries[query_idx]) ** 2, axis=1)[:, -1]
        )
        order = np.lexsort((self.ids[row_idx], distances, query_idx))
        top_k = order[blocks.positions_within_runs(np.bincount(query_idx)) < k]
        return query_idx[top_k], self.ids[row_idx[top_k]], distances[top_k]


@dataclass(frozen=True)
class Layout:
    """Index metadata shared by all tasks: the rotation, centroids and each list's tile range."""

    rotation: np.ndarray
    centroids: np.ndarray
    tile_offsets: np.ndarray
    block_dimensions: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, row_count: int, settings: IndexSettings
    ) -> "Layout":
        """Generate a random rotation and cluster a sample of the ``row_count`` vectors."""
        dimensions = sample.shape[1]
        random_matrix = np.random.default_rng(settings.seed).normal(
            size=(dimensions, dimensions)
        )
        num_lists = max(1, min(math.isqrt(row_count), settings.max_lists))
        centroids, fractions = _k_means(sample, num_lists, settings.iterations)
        tile_counts = 1 + (fractions * row_count // settings.tile_rows).astype(np.int64)
        return cls(
            np.linalg.qr(random_matrix).Q,
            centroids,
            blocks.counts_to_offsets(tile_counts),
            settings.block_dimensions,
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.rotation)

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors and reshape to (row, block, dimension), zero-padding the last block."""
        pad_width = -self.dimensions % self.block_dimensions
        padded = np.pad(vectors @ self.rotation, ((0, 0), (0, pad_width)))
        return padded.reshape(len(vectors), -1, self.block_dimensions)

    def test_limits(self, confidence: float) -> np.ndarray:
        """Return the pruning threshold after each block, as a fraction of the squared radius."""
        dims_read = np.arange(
            self.block_dimensions, self.dimensions, self.block_dimensions
        )
        fractions = (
            dims_read / self.dimensions * (1 + confidence / np.sqrt(dims_read)) ** 2
        )
        return np.append(np.minimum(fractions, 1), 1)

    def assign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield ``tile, vec_id, embedding``, hashing each id to a tile of the nearest list."""
        for batch in _split_batches(batches):
            vectors = _to_matrix(batch["embedding"], self.dimensions)
            list_ids = _relative_squared_distances(vectors, self.centroids).argmin(
                axis=1
            )
            hashes = (
                blocks.splitmix64(np.asarray(batch["vec_id"])) >> np.uint64(1)
            ).astype(np.int64)
            tile_ids = (
                self.tile_offsets[list_ids]
                + hashes % np.diff(self.tile_offsets)[list_ids]
            )
            yield [tile_ids, batch["vec_id"], batch["embedding"]]

    def pack(self, rows: pa.Table) -> pa.Table:
        """Serialize the rows assigned to one tile into a single row."""
        vectors = _to_matrix(rows["embedding"], self.dimensions)
        column_blocks = _serialize_array(
            self.rotated(vectors).swapaxes(0, 1), rounded=True
        )
        ids = np.asarray(rows["vec_id"]).tobytes()
        columns = [
            rows["tile"][:1],
            [ids],
            [_serialize_array(vectors)],
            [column_blocks],
        ]
        return pa.table(columns, ["tile", "ids", "vectors", "column_blocks"])

    def route(
        self, batches: Iterable[pa.RecordBatch], first: int, stop: int, widen: bool
    ) -> Iterator[Columns]:
        """Yield ``tile, query_ids, queries, radii``: query batches for each tile of a probed list.

        A query probes the lists whose distance rank is in ``[first, stop)``. With ``widen``, a
        query that still has too few neighbours also probes all remaining lists.
        """
        for batch in _split_batches(batches):
            ids = np.asarray(batch["query_id"])
            radii = np.asarray(batch["radius"])
            vectors = _to_matrix(batch["embedding"], self.dimensions)
            # Compute row by row so that a query's list ranking does not depend on its batch.
            centroid_dists = [
                ((self.centroids - vector) ** 2).sum(axis=1) for vector in vectors
            ]
            ranks = np.argsort(centroid_dists, axis=1, kind="stable").argsort(axis=1)
            is_probed = (ranks >= first) & (
                (ranks < stop) | (widen & np.isinf(radii)[:, None])
            )
            for list_id in np.flatnonzero(is_probed.any(axis=0)):
                mask = is_probed[:, list_id]
                payload = (
                    [ids[mask].tobytes()],
                    [_serialize_array(vectors[mask])],
                    [radii[mask].tobytes()],
                )
                for tile_id in range(*self.tile_offsets[list_id : list_id + 2]):
                    yield [[tile_id], *payload]

    def scan(
        self, batches: Iterable[pa.RecordBatch], k: int, confidence: float
    ) -> Iterator[Columns]:
        """Yield ``query_id, vec_id, score, tile``: a tile's top ``k`` within each query radius."""
        threshold_fractions = self.test_limits(confidence)
        for batch in _split_batches(batches, size=1):
            (row,) = batch.to_pylist()
            tile = Tile.unpack(row, self)
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            queries = _deserialize_array(
                row["queries"], (len(query_ids), self.dimensions)
            )
            radii = np.frombuffer(row["radii"])
            chunk_size = _NUMBERS_PER_STEP // tile.vectors.size + 1
            for start in range(0, len(queries), chunk_size):
                chunk = slice(start, start + chunk_size)
                ids, vectors = query_ids[chunk], queries[chunk]
                if np.isinf(radii[chunk]).all():
                    pairs = tile.contenders(ids, vectors, k)
                else:
                    thresholds = threshold_fractions * _radii_with_tolerance(
                        vectors, radii[chunk]
                    )
                    pairs, _ = tile.survivors(ids, self.rotated(vectors), thresholds)
                query_idx, *neighbour_cols = tile.nearest(pairs, vectors, k)
                yield [
                    ids[query_idx],
                    *neighbour_cols,
                    np.full(len(query_idx), row["tile"]),
                ]


def _keep_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: its materialized tiles, their layout, and the sample it was fitted on."""

    layout: Layout
    tiles: DataFrame
    sample: pa.Table

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index every valid row. Empty input produces an index that returns no results."""
        vectors_df = _clean_vectors(vectors_df)
        lengths_df = vectors_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, row_count = lengths_df.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        vectors_df = vectors_df.filter(F.size("embedding") == dimensions)
        sample = bounded_sample(
            vectors_df, "vec_id", row_count, settings.sample_rows
        ).toArrow()
        sample_matrix = (
            _to_matrix(sample["embedding"], dimensions)
            if row_count
            else np.zeros((1, 1))
        )
        # Hold out the end of the sample: trial queries should not influence the centroids.
        layout = Layout.fit(
            sample_matrix[: math.ceil(0.9 * len(sample_matrix))], row_count, settings
        )

        assigned_df = blocks.map_batches(
            vectors_df, layout.assign, "tile long, vec_id long, embedding array<double>"
        )
        tiles_df = assigned_df.groupBy("tile").applyInArrow(
            lambda rows: layout.pack(rows),
            "tile long, ids binary, vectors binary, column_blocks binary",
        )
        return cls(layout, materialize(tiles_df), sample)

    def _prepared(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id, embedding, radius`` in full batches, with an infinite radius."""
        queries, query_count = materialize_counted(
            _clean_vectors(queries).filter(
                F.size("embedding") == self.layout.dimensions
            )
        )
        queries = queries.repartition(1 + query_count // (8 * _ROWS_PER_STEP))
        return queries.toDF("query_id", "embedding").withColumn("radius", lit(math.inf))

    def _probe(
        self,
        queries: DataFrame,
        list_ranks: range,
        settings: SearchSettings,
        widen: bool = False,
    ) -> DataFrame:
        layout = self.layout
        routed_df = blocks.map_batches(
            queries,
            lambda batches: layout.route(
                batches, list_ranks.start, list_ranks.stop, widen
            ),
            "tile long, query_ids binary, queries binary, radii binary",
        )
        return blocks.map_batches(
            routed_df.join(self.tiles.hint("merge"), "tile"),
            lambda batches: layout.scan(
                batches, settings.neighbours, settings.confidence
            ),
            "query_id long, vec_id long, score double, tile long",
        )

    def probes_for(self, settings: SearchSettings) -> int:
        """Return the minimum number of probes that reaches ``settings.recall`` on trial queries.

        The trial queries are sampled rows, and their ground-truth neighbours come from a full scan.
        """
        layout = self.layout
        trials = self.sample[-settings.trial_queries :]
        all_lists = range(len(layout.centroids))
        queries = self.tiles.sparkSession.createDataFrame(trials).toDF(
            "query_id", "embedding"
        )
        queries = queries.coalesce(1).withColumn("radius", lit(math.inf))
        ground_truth = _keep_top_k(
            self._probe(queries, all_lists, settings), settings.neighbours
        ).collect()
        if not ground_truth:
            return len(all_lists)
        centroid_dists = _relative_squared_distances(
            _to_matrix(trials["embedding"], layout.dimensions), layout.centroids
        )
        ranks = dict(
            zip(
                trials["vec_id"].to_pylist(),
                centroid_dists.argsort(axis=1).argsort(axis=1),
            )
        )
        tile_to_list = blocks.offsets_to_run_ids(layout.tile_offsets)
        probes_needed = [
            ranks[row.query_id][tile_to_list[row.tile]] + 1 for row in ground_truth
        ]
        return int(np.quantile(probes_needed, settings.recall, method="higher"))

    def search(
        self, queries: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return each query's neighbours, excluding itself, as ``query_id, rank, vec_id, score``.

        ``score`` is the exact Euclidean distance, and ties go to the smaller id. A query gets fewer
        neighbours than requested only if the index has too few rows. Its nearest lists are fully
        scanned first to establish a search radius, which is then used to prune the other lists.
        """
        probes = settings.probes or self.probes_for(settings)
        k = settings.neighbours
        initial_probes = math.ceil(probes / 8)
        queries = self._prepared(queries)
        first_pass_df = materialize(
            _keep_top_k(self._probe(queries, range(initial_probes), settings), k)
        )

        radii_df = first_pass_df.filter(col("rank") == k).select("query_id", "score")
        bounded_df = queries.join(radii_df, "query_id", "left").select(
            "query_id", "embedding", coalesce("score", "radius").alias("radius")
        )
        second_pass_df = self._probe(
            bounded_df, range(initial_probes, probes), settings, widen=True
        )
        top_k_df = _keep_top_k(first_pass_df.drop("rank").union(second_pass_df), k)
        return top_k_df.select("query_id", "rank", "vec_id", "score")
