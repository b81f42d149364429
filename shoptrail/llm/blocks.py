"""Store texts as flat byte buffers so a task can process hundreds of documents per NumPy call."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Task memory scales with the block size or the longest text, since texts never span blocks.
BLOCK_BYTES = 2 << 20

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte classes for tokenization: GAP bytes are delimiters, a run of WORD or of SYMBOLS bytes is
# one token, and each LONE byte is its own token.
GAP, WORD, SYMBOLS, LONE = range(4)


def _byte_classes(punctuation: int) -> bytes:
    special = dict.fromkeys(string.whitespace, GAP) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(special.get(chr(byte), WORD) for byte in range(256))


WHOLE_WORDS = _byte_classes(punctuation=WORD)
WORDS_AND_SYMBOL_RUNS = _byte_classes(punctuation=SYMBOLS)
WORDS_AND_SYMBOLS = _byte_classes(punctuation=LONE)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Columns = Sequence[pa.Array | np.ndarray | list]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. count - 1`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in a flat array delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), counts_to_offsets(np.asarray(lengths))


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges in a block. Text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts stored in one contiguous UTF-8 buffer."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """View an Arrow string or binary array as a block, treating nulls as empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> str:
        return (
            self.data[self.offsets[index] : self.offsets[index + 1]].tobytes().decode()
        )

    def strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array."""
        buffers = pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def lowered(self) -> "TextBlock":
        """Return a new block with ASCII letters lowercased."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def split(self, class_table: bytes) -> Tokens:
        """Tokenize every text using a byte class table such as ``WHOLE_WORDS``."""
        classes = self.translated(class_table)
        boundary = np.ones(len(classes) + 1, bool)
        boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == LONE)
        boundary[self.offsets] = True
        in_token = classes != GAP
        starts = np.flatnonzero(boundary[:-1] & in_token)
        ends = np.flatnonzero(boundary[1:] & in_token) + 1
        return Tokens(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over each full byte range, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        heads = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = splitmix64(
            heads + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        )

        long_ids = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_ids] - 1) // 8
        range_ids = np.repeat(long_ids, n_tails)
        tail_offsets = 8 * (positions_within_runs(n_tails) + 1)
        tails = uint64_view[starts[range_ids] + tail_offsets]
        tails &= _LOW_BYTES[np.minimum(lengths[range_ids] - tail_offsets, 8)]
        np.add.at(hashes, range_ids, splitmix64(tails ^ splitmix64(tail_offsets)))
        return hashes

    def token_hashes(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token hashes and each text's offset into it."""
        tokens = self.split(class_table)
        return self.hashes(tokens.starts, tokens.ends), tokens.offsets


def iter_text_blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split a text array into blocks of about ``size`` bytes, yielding (row slice, block) pairs."""
    ends = np.cumsum(
        np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64
    )
    total = ends.max(initial=0) + 1
    block_ids = ends * max(round(total / size), 1) // total
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop), TextBlock.of(texts[start:stop])


def clean_text(text: Column | str) -> Column:
    """Normalize operator input by converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the cleaned ``text``."""
    return docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already sets a limit.

    Spark's 64 MB default suits short rows. With text, each task holds several times that in memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(4 * BLOCK_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(columns, arrow_schema.types)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise hold their peak memory across later jobs.
        pa.default_memory_pool().release_unused()

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def scan_blocks(
    docs: DataFrame,
    func: Callable[[Iterable[tuple[pa.Array, TextBlock]]], Iterable[Columns]],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of (document ids, text block) pairs."""

    def iter_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, TextBlock]]:
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"], size):
                yield batch["doc_id"][row_slice], block

    return map_batches(
        select_id_and_text(docs), lambda batches: func(iter_blocks(batches)), schema
    )


def map_documents(
    docs: DataFrame,
    func: Callable[[TextBlock], Columns],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's ``doc_id`` and the columns ``func`` computes from its text."""
    return scan_blocks(
        docs,
        lambda blocks: ([ids, *func(block)] for ids, block in blocks),
        f"doc_id long, {schema}",
        size,
    )


def map_text_column(
    text: Column | str,
    func: Callable[[TextBlock], pa.Array | np.ndarray | list],
    return_type: str,
) -> Column:
    """Apply ``func`` to blocks of cleaned text as an Arrow UDF that returns ``return_type``."""
    dtype = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(block), dtype) for _, block in iter_text_blocks(texts)]
        )

    _set_default_arrow_batch_size(SparkSession.active())
    return arrow_udf(run, return_type)(clean_text(text))
