"""Document shingle sets and their prefixes, globally ordered by ascending document frequency.

Shingles are shuffled as arrays, one row per block and bucket (the ``lane`` column), so each one
costs only a few bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, expr

from shoptrail import settings
from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.scratch import materialize_with_metrics

SHINGLES_PER_BUCKET = 1_500_000

# A shingle found in this many documents of one block is a hot key candidate. The most frequent are
# handled separately to avoid bucket skew. This affects performance only, never the result.
_HOT_BLOCK_THRESHOLD = 8
_MAX_HOT_SHINGLES = 200_000

# A token is a shingle's global sort key: its document frequency, then 48 bits of its hash.
_DOC_FREQ_SHIFT = 48
_HOT_DOC_FREQ = (1 << 15) - 1

_PARITY_WORDS = 8


@dataclass(frozen=True)
class JaccardRule:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold lies between 1 and 100."
            )

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` common shingles meet the threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


def shingle_sets(block: TextBlock, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    hashes, word_offsets = block.lowered().token_hashes(blocks.WHOLE_WORDS)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short text's only shingle does not run into the next text.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    rolling_hashes = padded.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= np.uint64(0x9FB21C651E98DF25)
        rolling_hashes[:-shift] += padded[shift:]

    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    starts = word_offsets[:-1] + shingle_size * np.arange(len(block))
    shingles = blocks.splitmix64(
        rolling_hashes[np.repeat(starts, counts) + blocks.positions_within_runs(counts)]
    )
    shingles = shingles.view(np.int64)
    offsets = blocks.counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_idx = np.flatnonzero(is_new[:-1])
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one bitmap per set, in which each shingle toggles the bit selected by its hash."""
    bitmaps = np.zeros((len(offsets) - 1) * _PARITY_WORDS, np.int64)
    word_idx = (
        blocks.offsets_to_run_ids(offsets) * _PARITY_WORDS
        + (shingles >> 6) % _PARITY_WORDS
    )
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (shingles & 63))
    return blocks.as_lists(bitmaps, _PARITY_WORDS * np.arange(len(offsets)))


def min_symmetric_difference(parity: Column, other_parity: Column) -> Column:
    """Lower-bound the symmetric difference size by the bitmaps' Hamming distance (Sandes, 2017)."""
    xor_words = (parity[i].bitwiseXOR(other_parity[i]) for i in range(_PARITY_WORDS))
    return sum(map(bit_count, xor_words))


def with_shingles(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each document's ``doc_id`` and ``shingles`` array."""
    return blocks.map_documents(
        docs,
        lambda block: [blocks.as_lists(*shingle_sets(block, rule.words))],
        "shingles array<long>",
    )


@dataclass(frozen=True)
class ShingleStats:
    """Per-document ``sets`` (``doc_id, size, digest, parity``), total size and hot shingles."""

    sets: DataFrame
    shingle_count: int
    hot: np.ndarray


def compute_shingle_stats(docs: DataFrame, rule: JaccardRule) -> ShingleStats:
    """Compute per-document set statistics and detect hot shingles in one pass over the texts."""

    def compute_block_stats(
        chunks: Iterable[tuple[pa.Array, TextBlock]],
    ) -> Iterator[Columns]:
        for ids, block in chunks:
            shingles, offsets = shingle_sets(block, rule.words)
            digests = [
                xxhash.xxh3_128_digest(doc_set)
                for doc_set in np.split(shingles, offsets[1:-1])
            ]
            doc_stats = (
                ids,
                np.diff(offsets),
                digests,
                _parity_bitmaps(shingles, offsets),
            )
            yield [*doc_stats, *[pa.nulls(len(ids))] * 2]
            distinct, doc_freqs = np.unique(shingles, return_counts=True)
            is_hot = doc_freqs >= _HOT_BLOCK_THRESHOLD
            yield [*[pa.nulls(is_hot.sum())] * 4, distinct[is_hot], doc_freqs[is_hot]]

    schema = "doc_id long, size long, digest binary, parity array<long>, shingle long, holders long"
    stats_df, metrics = materialize_with_metrics(
        blocks.scan_blocks(docs, compute_block_stats, schema), shingles=F.sum("size")
    )
    hot_df = (
        stats_df.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return ShingleStats(
        sets=stats_df.where(col("size").isNotNull()).drop("shingle", "holders"),
        shingle_count=metrics["shingles"] or 0,
        hot=np.asarray(hot_df.toArrow()["shingle"])[::-1].copy(),
    )


def _group_by_bucket(
    buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> list[pa.Array]:
    """Return one row per bucket, with its document ids and values as parallel arrays."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    bucket_ids = buckets[order[starts]]
    offsets = np.append(starts, len(buckets))
    return [
        pa.array(bucket_ids),
        *(blocks.as_lists(arr[order], offsets) for arr in (doc_ids, values)),
    ]


def _assign_buckets(doc_ids: np.ndarray, bucket_count: int) -> np.ndarray:
    return (blocks.splitmix64(doc_ids) % np.uint64(bucket_count)).astype(np.int64)


def _build_postings(
    docs: DataFrame, rule: JaccardRule, hot_shingles: np.ndarray, bucket_count: int
) -> DataFrame:
    """Bucket postings by shingle hash, routing hot shingles to separate buckets by document id."""

    def emit_postings(
        chunks: Iterable[tuple[pa.Array, TextBlock]],
    ) -> Iterator[Columns]:
        hot_index = pd.Index(hot_shingles)
        for ids, block in chunks:
            shingles, offsets = shingle_sets(block, rule.words)
            doc_ids = np.repeat(np.asarray(ids), np.diff(offsets))
            buckets = (shingles >> 32) % bucket_count
            keys = shingles.astype(np.int32)
            ranks = hot_index.get_indexer(shingles)
            is_hot = ranks >= 0
            buckets[is_hot] = bucket_count + _assign_buckets(
                doc_ids[is_hot], bucket_count
            )
            keys[is_hot] = ranks[is_hot]
            yield _group_by_bucket(buckets, doc_ids, keys)

    return blocks.scan_blocks(
        docs, emit_postings, "lane long, doc_ids array<long>, keys array<int>"
    )


def compute_prefixes(
    docs: DataFrame, rule: JaccardRule, stats: ShingleStats, sets_df: DataFrame
) -> DataFrame:
    """Return the sets in ``sets_df`` that could match, with ``shared`` and ``prefix`` columns.

    ``sets_df`` is a subset of the sets in ``stats``. Prefix filtering relies on two matching sets
    sharing a shingle among the ``size - ceil(threshold * size) + 1`` rarest of each. Shingles
    unique to one document sort first and cannot match, so they are dropped: ``shared`` counts the
    remaining shingles and ``prefix`` holds the rarest of them. Most documents have no prefix left.
    A token collision between two shingles can only add a candidate.
    """
    bucket_count = max(
        math.ceil(stats.shingle_count / SHINGLES_PER_BUCKET),
        settings.partitions_for(docs.sparkSession, stats.shingle_count),
    )

    def build_shared_tokens(postings: pa.Table) -> pa.Table:
        bucket = postings["lane"][0].as_py()
        doc_ids, keys = (
            blocks.flatten_list_array(postings[name])[0] for name in ("doc_ids", "keys")
        )
        if bucket >= bucket_count:
            tokens = keys.astype(np.int64) | _HOT_DOC_FREQ << _DOC_FREQ_SHIFT
        else:
            key_codes = pd.factorize(keys)[0]
            doc_freqs = np.bincount(key_codes)[key_codes]
            doc_ids, keys, doc_freqs = (
                arr[doc_freqs > 1] for arr in (doc_ids, keys, doc_freqs)
            )
            tokens = np.minimum(doc_freqs, _HOT_DOC_FREQ - 1) << _DOC_FREQ_SHIFT
            tokens |= keys.view(np.uint32).astype(np.int64) | (bucket & 0xFFFF) << 32
        columns = _group_by_bucket(
            _assign_buckets(doc_ids, bucket_count), doc_ids, tokens
        )
        return pa.table(columns, ["lane", "doc_ids", "tokens"])

    def select_rarest_tokens(doc_tokens: pa.Table) -> pa.Table:
        doc_ids, tokens = (
            blocks.flatten_list_array(doc_tokens[name])[0]
            for name in ("doc_ids", "tokens")
        )
        tokens = tokens[np.lexsort((tokens, doc_ids))]
        doc_ids, shared_counts = np.unique(doc_ids, return_counts=True)
        max_lengths = shared_counts * (100 - rule.percent) // 100 + 1
        tokens = tokens[
            blocks.positions_within_runs(shared_counts)
            < np.repeat(max_lengths, shared_counts)
        ]
        prefixes = blocks.as_lists(tokens, blocks.counts_to_offsets(max_lengths))
        return pa.table(
            [doc_ids, shared_counts, prefixes], ["doc_id", "shared", "prefix"]
        )

    prefix_length = col("shared") - expr(f"(size * {rule.percent} + 99) div 100") + 1
    return (
        _build_postings(docs, rule, stats.hot, bucket_count)
        .groupBy("lane")
        .applyInArrow(
            build_shared_tokens, "lane long, doc_ids array<long>, tokens array<long>"
        )
        .groupBy("lane")
        .applyInArrow(
            select_rarest_tokens, "doc_id long, shared long, prefix array<long>"
        )
        .join(sets_df, "doc_id")
        .where(prefix_length > 0)
        .withColumn("prefix", F.slice("prefix", 1, prefix_length.cast("int")))
    )
