"""Weighted links stored as a block sparse matrix, multiplied by index rather than by node name.

A block holds the links of one ``_range``. Its source and target nodes are dictionary-encoded to
block-local indices called slots. Shuffled rows hold arrays, and ``part`` gives the row type:

* ``links`` connect ``sources`` to ``targets``; ``numbers`` holds one weight per link, or one per
  link and vector.
* ``routes`` map the block's ``targets`` to the ``sources`` of block ``peer``.
* Any other part holds ``numbers`` to add to the values of ``sources``, one per vector.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize

SLOTS_PER_ROW = 1 << 16

_PARTIAL_SUMS_SCHEMA = "_range long, sources array<int>, numbers array<double>"

_OutputFormatter = Callable[[pa.Table, np.ndarray], pa.Table]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack_block(links: pa.Table) -> pa.Table:
    """Pack a block into ``links`` rows, plus a node-to-slot row per ``source`` and ``target``."""
    parts, slots = [], {}
    for endpoint in ("source", "target"):
        encoded = pc.dictionary_encode(
            links[endpoint].combine_chunks(), null_encoding="encode"
        )
        nodes, slots[f"{endpoint}s"] = encoded.dictionary, encoded.indices
        node_slots = {"node": nodes, "slot": np.arange(len(nodes), dtype=np.int32)}
        parts.append(pa.table({"part": pa.repeat(endpoint, len(nodes))} | node_slots))

    rows = pa.table(slots | {"numbers": links["numbers"]})
    widths = pc.list_value_length(rows["numbers"])
    for width in widths.unique():
        for batch in (
            rows.filter(pc.equal(widths, width))
            .combine_chunks()
            .to_batches(SLOTS_PER_ROW)
        ):
            arrays = batch["sources"], batch["targets"], batch["numbers"].flatten()
            list_arrays = [
                pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
            ]
            parts.append(
                pa.table([["links"], *list_arrays], ["part", *rows.column_names])
            )
    packed = pa.concat_tables(parts, promote_options="default")
    return packed.add_column(0, "_range", pa.repeat(links["_range"][0], len(packed)))


def _iter_numpy_arrays(
    rows: pa.Table, part: str | None, *columns: str
) -> Iterator[list[np.ndarray]]:
    """Yield zero-copy NumPy views of ``columns`` for each row, optionally filtered by ``part``."""
    for i in range(len(rows)):
        if part is None or rows["part"][i].as_py() == part:
            yield [np.asarray(rows[column][i].values) for column in columns]


def _multiply_block(
    block: pa.Table, messages: pa.Table, num_vectors: int, base_part: str
) -> np.ndarray:
    """Multiply the block by its source values, returning one row of partial sums per vector."""
    links = list(_iter_numpy_arrays(block, "links", "sources", "targets", "numbers"))
    values, sums = (
        np.zeros((num_vectors, max(row[endpoint].max() for row in links) + 1))
        for endpoint in (0, 1)
    )
    for rows, part in ((block, base_part), (messages, None)):
        for sources, numbers in _iter_numpy_arrays(rows, part, "sources", "numbers"):
            for vector, addend in zip(values, numbers.reshape(-1, num_vectors).T):
                np.add.at(vector, sources, addend)
    for sources, targets, numbers in links:
        weights = np.broadcast_to(
            numbers.reshape(len(sources), -1).T, (num_vectors, len(sources))
        )
        for vector, vector_sums, vector_weights in zip(values, sums, weights):
            np.add.at(vector_sums, targets, vector.take(sources) * vector_weights)
    return sums


def _to_double_array(columns: Sequence[Column]) -> Column:
    return F.array(*[coalesce(column.cast("double"), lit(0.0)) for column in columns])


def _collect_arrays_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Collect the non-key columns into chunked arrays for each key, sorted by ``sources``."""
    other_cols = [column for column in rows.columns if column not in (*keys, "sources")]
    return (
        rows.groupBy(*keys, floor(col("sources") / SLOTS_PER_ROW))
        .agg(sort_array(collect_list(struct("sources", *other_cols))).alias("bundle"))
        .select(*keys, *[f"bundle.{column}" for column in ("sources", *other_cols)])
    )


@dataclass(frozen=True)
class LinkBlocks:
    """Packed block ``rows`` in ``tasks`` partitions, with a mapping from target slots to nodes.

    The first iteration multiplies the ``start`` values. Later iterations multiply ``constant``
    plus the partial sums received as ``messages`` from the previous iteration.
    """

    rows: DataFrame
    targets: DataFrame
    names: Sequence[str]
    tasks: int

    def send(self, messages: DataFrame | None) -> DataFrame:
        """Run one iteration and route each partial sum to the blocks where its node is a source."""

        def route_sums(block: pa.Table, sums: np.ndarray) -> pa.Table:
            routes = block.filter(pc.equal(block["part"], "routes"))
            targets = routes["targets"].combine_chunks()
            offsets = np.append(0, np.cumsum(targets.value_lengths())) * len(sums)
            flat_sums = sums.T[np.asarray(targets.flatten())].ravel()
            sums_per_route = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), flat_sums
            )
            columns = [routes["peer"], routes["sources"], sums_per_route]
            return pa.table(columns, ["_range", "sources", "numbers"])

        return self._step(messages, route_sums, _PARTIAL_SUMS_SCHEMA)

    def partial_sums(self, messages: DataFrame | None) -> DataFrame:
        """Run one iteration and return unaggregated sums: ``node`` and one column per vector."""
        columns = [f"sum_{i}" for i in range(len(self.names))]

        def to_slot_rows(block: pa.Table, sums: np.ndarray) -> pa.Table:
            slots = np.arange(sums.shape[1], dtype=np.int32)
            range_ids = pa.repeat(block["_range"][0], len(slots))
            return pa.table([range_ids, slots, *sums], ["_range", "slot", *columns])

        schema = ", ".join(
            ["_range long, slot int", *[f"{name} double" for name in columns]]
        )
        node_sums = self._step(messages, to_slot_rows, schema).join(
            self.targets, ["_range", "slot"]
        )
        return node_sums.select("node", *columns).toDF("node", *self.names)

    def _step(
        self, messages: DataFrame | None, formatter: _OutputFormatter, schema: str
    ) -> DataFrame:
        num_vectors = len(self.names)
        base_part = "start" if messages is None else "constant"
        if messages is None:
            messages = self.rows.sparkSession.createDataFrame([], _PARTIAL_SUMS_SCHEMA)

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return formatter(
                block, _multiply_block(block, block_messages, num_vectors, base_part)
            )

        grouped_messages = messages.repartition(self.tasks, "_range").groupBy("_range")
        return (
            self.rows.groupBy("_range")
            .cogroup(grouped_messages)
            .applyInArrow(process_block, schema)
        )


@contextmanager
def link_blocks(
    links: DataFrame,
    weights: Mapping[str, Column],
    start: DataFrame,
    constant: DataFrame,
    tasks: int,
) -> Iterator[LinkBlocks]:
    """Pack ``links`` into partitioned, cached blocks. Each ``_range`` must fit in one task."""
    weight_array = _to_double_array(list(weights.values()))
    compact_weights = when(
        array_min(weight_array) == array_max(weight_array), F.array(weight_array[0])
    ).otherwise(weight_array)
    schema = (
        f"_range long, part string, node {links.schema['source'].dataType.simpleString()}, "
        "slot int, sources array<int>, targets array<int>, numbers array<double>"
    )
    weighted = links.select(
        "_range", "source", "target", compact_weights.alias("numbers")
    )
    # Slot assignment depends on input row order, so materialize it to keep the slots stable.
    packed = materialize(weighted.groupBy("_range").applyInArrow(_pack_block, schema))
    sources, targets = (
        packed.filter(col("part") == endpoint).select("_range", "slot", "node")
        for endpoint in ("source", "target")
    )

    def pack_values(values: DataFrame, part: str) -> DataFrame:
        node_values = values.select(
            "node", _to_double_array([col(name) for name in weights]).alias("numbers")
        )
        slot_values = (
            sources.toDF("_range", "sources", "node")
            .join(node_values, "node")
            .drop("node")
        )
        part_cols = {"part": lit(part), "numbers": flatten("numbers")}
        return _collect_arrays_by_key(slot_values, "_range").withColumns(part_cols)

    peers = sources.toDF("peer", "sources", "node")
    routes = targets.toDF("_range", "targets", "node").join(peers, "node").drop("node")
    routes = _collect_arrays_by_key(routes, "_range", "peer").withColumn(
        "part", lit("routes")
    )
    other_parts = union_by_name(
        [routes, pack_values(start, "start"), pack_values(constant, "constant")]
    )
    rows = union_by_name(
        [packed.filter("part = 'links'").drop("node", "slot"), materialize(other_parts)]
    )
    rows = rows.repartition(tasks, "_range").sortWithinPartitions("_range").persist()
    try:
        yield LinkBlocks(rows, targets, list(weights), tasks)
    finally:
        rows.unpersist()
