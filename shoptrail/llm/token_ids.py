"""Encode full texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.compact_ids import COMPACT_IDS, compacted

_MOST_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 500

# The word cache is indexed by a hash table. A word with no free slot is simply re-encoded.
_SLOTS = 1 << 22
_PROBES = 6


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Encodes blocks of texts without special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently. In that case only words
    missing from the worker's cache are encoded, which is many times faster and gives the same ids.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        phrase_ids = self._encode(" of\t\n\v\f\r ten ")
        per_word_ids = self._encode("of") + self._encode("ten")
        self.by_word = phrase_ids == per_word_ids
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))
        self.table = np.full(_SLOTS, -1, np.int32)

    def _learn(self, words: pa.Array) -> None:
        id_chunks = [self.word_ids]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            batch_text = " ".join(batch.to_numpy(zero_copy_only=False))
            encoded = self.tokenizer.encode(batch_text, add_special_tokens=False)
            word_starts = blocks.counts_to_offsets(
                np.asarray(pc.utf8_length(batch)) + 1
            )
            offsets = np.searchsorted(
                [start for start, _ in encoded.offsets], word_starts
            )
            id_chunks.append(blocks.as_lists(np.array(encoded.ids, np.int32), offsets))
        self.words = pa.concat_arrays([self.words, words])
        self.word_ids = pa.concat_arrays(id_chunks)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        word_block = TextBlock.of(words)
        hashes = word_block.hashes(word_block.offsets[:-1], word_block.offsets[1:])
        probes = [
            (blocks.splitmix64(hashes + i) % _SLOTS).astype(np.int64)
            for i in range(_PROBES)
        ]
        cache_idx = np.full(len(words), -1)
        pending = np.arange(len(words))
        for slots in probes:
            pending = pending[self.table[slots[pending]] >= 0]
            entries = self.table[slots[pending]]
            is_hit = np.asarray(pc.equal(self.words.take(entries), words.take(pending)))
            cache_idx[pending[is_hit]] = entries[is_hit]
            pending = pending[~is_hit]

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.take(misses))
        for slots in probes:
            insertable = misses[self.table[slots[misses]] < 0]
            self.table[slots[insertable]] = cache_idx[insertable]
            misses = misses[self.table[slots[misses]] != cache_idx[misses]]
        return cache_idx

    def _numbered_words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each word in the block, with per-text offsets."""
        if len(self.words) > _MOST_REMEMBERED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(block.strings())
        dict_array = word_lists.values.dictionary_encode()
        return self._places(dict_array.dictionary)[dict_array.indices], np.asarray(
            word_lists.offsets
        )

    def _id_offsets(self, numbers: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        return blocks.counts_to_offsets(np.diff(self.word_ids.offsets)[numbers])[
            word_offsets
        ]

    def ids(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        if not self.by_word:
            encoded = [self._encode(block[index]) for index in range(len(block))]
            return blocks.flatten_list_array(pa.array(encoded, pa.list_(pa.int32())))
        cache_idx, word_offsets = self._numbered_words(block)
        ids = np.asarray(self.word_ids.take(cache_idx).values)
        return ids, self._id_offsets(cache_idx, word_offsets)

    def counts(self, block: TextBlock) -> np.ndarray:
        """Return the token count of each text."""
        if not self.by_word:
            return np.diff(self.ids(block)[1])
        return np.diff(self._id_offsets(*self._numbered_words(block)))


def _broadcast_encoder(docs: DataFrame, tokenizer_path: Path) -> Callable[[], _Encoder]:
    """Return a getter that lazily creates one encoder per Python worker for this job's tasks.

    A worker deserializes a broadcast value once and keeps it until the job ends, so the encoder and
    its word cache are stored there too. Losing them affects performance only.
    """
    definition = tokenizer_path.read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> _Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def encode_documents(
    docs: DataFrame, tokenizer_path: Path, end_id: int, compact: bool = False
) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for each row in input order, with ``end_id`` appended.

    ``token_ids`` is an array, or has type ``COMPACT_IDS`` if ``compact`` is set.
    """
    get_encoder = _broadcast_encoder(docs, tokenizer_path)
    to_column, ids_type = (
        (compacted, COMPACT_IDS) if compact else (blocks.as_lists, "array<int>")
    )

    def encode_block(block: TextBlock) -> Columns:
        ids, offsets = get_encoder().ids(block)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return [np.diff(offsets), to_column(ids, offsets)]

    return blocks.map_documents(
        docs, encode_block, f"n_tokens long, token_ids {ids_type}"
    )


def count_tokens(docs: DataFrame, tokenizer_path: Path) -> DataFrame:
    """Return ``doc_id, n_tokens`` per row. Counts include the end token, so an empty text has 1."""
    get_encoder = _broadcast_encoder(docs, tokenizer_path)
    return blocks.map_documents(
        docs, lambda block: [get_encoder().counts(block) + 1], "n_tokens long"
    )
