"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.tables import ARRAY_SLICES_SCHEMA, array_slices, sum_arrays


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Settings for random indexing.

    Words are hashed into ``slots`` buckets, so model size is independent of vocabulary size. Case
    is preserved and symbol runs count as words because both are strong quality signals.
    """

    slots: int = 1 << 15
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 2

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to row indices in the embedding matrix."""
        return (hashes % np.uint64(self.slots)).astype(np.int32)

    def add_contexts(self, block: TextBlock, context_sums: np.ndarray) -> None:
        """Add the index vectors of each word's neighbours in the same document to that word's row.

        An index vector is sparse, with +1 and -1 entries at positions derived from the word's hash.
        The extra last row and column of ``context_sums`` absorb the padding between documents.
        """
        hashes, offsets = block.token_hashes(blocks.WORDS_AND_SYMBOL_RUNS)
        pad_positions = np.repeat(offsets[1:], self.window)
        row_offsets = np.insert(
            self.slots_of(hashes), pad_positions, self.slots
        ) * np.intp(context_sums.shape[1])
        for entry in range(self.nonzeros):
            hashes = blocks.splitmix64(hashes)
            cols = (hashes % np.uint64(self.dimensions)).astype(np.intp)
            cols = np.insert(cols, pad_positions, self.dimensions)
            sign = context_sums.dtype.type(1 if entry % 2 else -1)
            for distance in range(1, self.window + 1):
                np.add.at(
                    context_sums.reshape(-1),
                    row_offsets[distance:] + cols[:-distance],
                    sign,
                )
                np.add.at(
                    context_sums.reshape(-1),
                    row_offsets[:-distance] + cols[distance:],
                    sign,
                )


@dataclass(frozen=True)
class WordVectors:
    """One L2-normalised vector per hash slot; slots with no observed context are zero."""

    indexing: RandomIndexingConfig
    vectors: np.ndarray

    @property
    def pooled_size(self) -> int:
        """The number of features in a pooled document vector."""
        return self.indexing.dimensions + 4

    def _pooled(self, slots: np.ndarray) -> np.ndarray:
        unique_slots, counts = np.unique(slots, return_counts=True)
        mean = (counts / len(slots)).astype(np.float32) @ self.vectors[unique_slots]
        lags = range(1, self.indexing.window + 1)
        window_repeats = sum(
            np.count_nonzero(slots[lag:] == slots[:-lag]) for lag in lags
        )
        repetition_features = np.sqrt(window_repeats / len(slots)), 1 - len(
            unique_slots
        ) / len(slots)
        return np.append(
            mean, [np.linalg.norm(mean), *repetition_features, np.log1p(len(slots))]
        )

    def pool(self, block: TextBlock) -> np.ndarray:
        """Mean-pool word vectors into one row per document; documents with no words get zeros.

        Four features are appended: the norm of the mean, repetition within the context window,
        overall repetition, and the log token count.
        """
        hashes, offsets = block.token_hashes(blocks.WORDS_AND_SYMBOL_RUNS)
        slots = self.indexing.slots_of(hashes)
        pooled = np.zeros((len(block), self.pooled_size), np.float32)
        for doc_index in np.flatnonzero(np.diff(offsets)):
            pooled[doc_index] = self._pooled(
                slots[offsets[doc_index] : offsets[doc_index + 1]]
            )
        return pooled


def learn_word_vectors(
    docs_df: DataFrame, config: RandomIndexingConfig = RandomIndexingConfig()
) -> WordVectors:
    """Build word vectors by summing contexts over the corpus. Integer sums keep the result exact."""

    def accumulate_contexts(
        chunks: Iterable[tuple[pa.Array, TextBlock]],
    ) -> Iterator[Columns]:
        context_sums = np.zeros((config.slots + 1, config.dimensions + 1), np.int32)
        for _, block in chunks:
            config.add_contexts(block, context_sums)
        if context_sums.any():
            yield array_slices(context_sums[:-1, :-1])

    slices_df = blocks.scan_blocks(docs_df, accumulate_contexts, ARRAY_SLICES_SCHEMA)
    context_sums = sum_arrays(slices_df, (config.slots, config.dimensions), np.int32)
    norms = np.maximum(np.linalg.norm(context_sums, axis=1, keepdims=True), 1)
    return WordVectors(config, (context_sums / norms).astype(np.float32))
