"""Batch sequences of similar length, using bucket boundaries that minimise padding."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shoptrail import settings
from shoptrail.llm import blocks, compact_ids
from shoptrail.llm.tables import deduplicate_by_key, exclusive_prefix_sums
from shoptrail.operators.joins import lookup
from shoptrail.operators.rows import repeat_rows
from shoptrail.scratch import materialize

_BATCH_SCHEMA = (
    "batch_id long, input_ids array<array<int>>, lengths array<int>, "
    "origins array<struct<doc_id: long, token_start: long, bucket: int>>"
)


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: ``max_length`` tokens per sequence and ``token_budget`` per padded batch."""

    max_length: int = 4096
    bucket_count: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bucket_count < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "There must be a bucket, and room in a batch for the longest sequence."
            )


def optimal_boundaries(histogram: dict[int, int], bucket_count: int) -> list[int]:
    """Return up to ``bucket_count`` padded lengths, in ascending order, that minimise padding.

    Uses dynamic programming: ``cost[j]`` is the minimum number of token slots for the ``j``
    shortest lengths, and each additional bucket tries every position for the last split. Ties go
    to the earliest split.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    splits_by_bucket = []
    for _ in range(min(bucket_count, len(lengths)) - 1):
        prev_cost, splits = cost.copy(), [0]
        for end, length in enumerate(lengths, start=1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            splits.append(int(candidate_costs.argmin()))
            cost[end] = candidate_costs[splits[end]]
        splits_by_bucket.append(splits)

    ends = [len(lengths)]
    for splits in reversed(splits_by_bucket):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _split_into_sequences(
    lengths_df: DataFrame, max_length: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Split documents into ``doc_id, token_start, n_tokens`` rows; ``copy`` numbers duplicates."""
    total_tokens = col("n_tokens").cast("long").alias("total")
    distinct_df = (
        lengths_df.select(col("doc_id").cast("long"), total_tokens, *carried)
        .filter("total > 0")
        .groupBy("doc_id", "total", *carried)
        .count()
    )
    copies_df = repeat_rows(distinct_df, col("count"), "copy")
    starts = sequence(lit(0).cast("long"), col("total") - 1, lit(max_length))
    return copies_df.withColumn("token_start", explode(starts)).select(
        "doc_id",
        "token_start",
        least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
        "copy",
        *carried,
    )


def plan_batches(
    lengths_df: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Assign every token of ``lengths_df`` (``doc_id, n_tokens``) to exactly one batch position.

    Returns one row per sequence: ``doc_id, token_start, n_tokens, bucket, padded_length, batch_id,
    slot``. Long documents are split into consecutive sequences. Within a bucket, sequences are
    assigned in a seeded random order that does not depend on partitioning, and all batches but the
    last are full. Buckets are split into hash ranges so that a skewed one is numbered in parallel.

    Duplicate rows and null ids are treated like any other row. Rows with a null, zero or negative
    length are dropped. Other columns are passed through only if listed in ``carried``.
    """
    sequences_df = materialize(
        _split_into_sequences(lengths_df, config.max_length, carried)
    )
    # Safe to collect: at most one row per length, up to max_length.
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, config.bucket_count) or [1])
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = config.token_budget // boundaries
    batch_counts = -(-bucket_sizes // batch_sizes)
    first_batch_ids = np.cumsum(batch_counts) - batch_counts

    key_cols = "doc_id", "token_start", "n_tokens", "copy"
    sort_hash = shiftrightunsigned(xxhash64(lit(config.seed), *key_cols), 24)
    num_partitions = settings.shuffle_partitions(lengths_df.sparkSession)
    bucketed_df = sequences_df.withColumns(
        {
            "bucket": size(
                F.filter(lit(boundaries), lambda bound: bound < col("n_tokens"))
            ),
            "lot": sort_hash,
            "lane": shiftright(sort_hash * num_partitions, 40),
        }
    )
    # Small enough to broadcast: one row per bucket and shuffle partition.
    offsets_df = broadcast(
        exclusive_prefix_sums(bucketed_df, ["bucket"], "lane", lit(1))
    )
    window = Window.partitionBy("bucket", "lane").orderBy("lot", *key_cols, *carried)
    row_number = F.row_number().over(window)
    numbered_df = bucketed_df.join(offsets_df, ["bucket", "lane"]).withColumns(
        {
            "place": col("before") + row_number - 1,
            "padded_length": get(lit(boundaries), "bucket"),
            "batch_size": get(lit(batch_sizes), "bucket"),
            "first_batch": get(lit(first_batch_ids), "bucket"),
        }
    )
    return numbered_df.selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + place div batch_size AS batch_id",
        "int(place % batch_size) AS slot",
        *carried,
    )


def _compact_token_ids(token_ids: pa.Array) -> pa.Array:
    return compact_ids.compacted(*blocks.flatten_list_array(token_ids))


def fill_batches(
    plan_df: DataFrame, encoded_df: DataFrame, pad_id: int, key: str = "doc_id"
) -> DataFrame:
    """Return ``batch_id, input_ids, lengths, origins``: a padded matrix per batch, in slot order.

    ``encoded_df`` must have the ``key`` and ``token_ids`` columns, as token files do. A sequence
    with a null or unmatched join key is all padding and has length 0. ``origins`` holds each
    sequence's ``doc_id, token_start, bucket``. Batch size is bounded by the token budget.

    Token ids are shuffled in compact form and padded afterwards. The input may already be compact.
    """
    encoded_df = deduplicate_by_key(
        encoded_df.select(key, "token_ids"), key, content="token_ids"
    )
    if isinstance(encoded_df.schema["token_ids"].dataType, ArrayType):
        compact_udf = arrow_udf(_compact_token_ids, compact_ids.COMPACT_IDS)
        encoded_df = encoded_df.withColumn(
            "token_ids", compact_udf(col("token_ids").cast("array<int>"))
        )
    start, count = (col(name).cast("int") for name in ("token_start", "n_tokens"))
    sequence_struct = struct(
        "slot",
        "ids",
        "padded_length",
        compact_ids.length(col("ids")).alias("lengths"),
        struct("doc_id", "token_start", "bucket").alias("origins"),
    )
    grouped_df = (
        lookup(plan_df, encoded_df, [key], "left")
        .withColumn("ids", compact_ids.slice_ids(col("token_ids"), start, count))
        .select("batch_id", sequence_struct.alias("row"))
        # A batch's rows are spread across all tasks, so map-side aggregation would only add a sort.
        .repartition("batch_id")
        .groupBy("batch_id")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .select(
            "batch_id", "rows.ids", "rows.padded_length", "rows.lengths", "rows.origins"
        )
    )

    def pad_batches(chunks: Iterable[pa.RecordBatch]) -> Iterator[blocks.Columns]:
        for batch in (chunk.slice(i, 1) for chunk in chunks for i in range(len(chunk))):
            padded_lengths, slot_offsets = blocks.flatten_list_array(
                batch["padded_length"]
            )
            token_offsets = blocks.counts_to_offsets(padded_lengths)
            padded_ids = compact_ids.pad_ids(
                batch["ids"].flatten(), token_offsets, pad_id
            )
            matrix = blocks.as_lists(
                blocks.as_lists(padded_ids, token_offsets), slot_offsets
            )
            yield [batch["batch_id"], matrix, batch["lengths"], batch["origins"]]

    return blocks.map_batches(grouped_df, pad_batches, _BATCH_SCHEMA)


def pack_batches(
    encoded_df: DataFrame, pad_id: int, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Plan and fill batches for all rows of ``encoded_df`` (``doc_id, n_tokens, token_ids``).

    Rows are keyed by id and content hash, so those with duplicate or null ids keep their tokens.
    """
    source_key = struct("doc_id", "n_tokens", xxhash64("token_ids").alias("digest"))
    keyed_df = encoded_df.select(
        "doc_id", "n_tokens", "token_ids", source_key.alias("source")
    )
    # Token ids have no long repeated runs, so only a codec with entropy coding compresses them.
    encoded_df = materialize(keyed_df, compression="zstd")
    plan_df = materialize(plan_batches(encoded_df, config, carried=["source"]))
    return fill_batches(plan_df, encoded_df, pad_id, key="source")


def packed_sequences(batches_df: DataFrame) -> DataFrame:
    """Explode filled batches to one row per slot: the plan columns and padded ``input_ids``."""
    slots = posexplode(arrays_zip("origins", "lengths", "input_ids")).alias(
        "slot", "row"
    )
    return batches_df.select("batch_id", slots).select(
        "row.origins.doc_id",
        "row.origins.token_start",
        col("row.lengths").cast("long").alias("n_tokens"),
        "row.origins.bucket",
        size("row.input_ids").cast("long").alias("padded_length"),
        "batch_id",
        "slot",
        "row.input_ids",
    )
