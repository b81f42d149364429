"""SentencePiece n-best encoding and decoding of whole texts.

Texts are not normalised. A space is prepended, as in SentencePiece, and out-of-vocabulary
characters use byte fallback, so every segmentation decodes to exactly the original text.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
)

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.piece_lattice import (
    UNITS_PER_NAT,
    UNREACHABLE,
    Lattice,
    PieceVocabulary,
)

EDITS_SCHEMA = "array<struct<start int, length int, piece_ids array<int>>>"
ENCODED_SCHEMA = (
    "piece_ids array<int>, score double, "
    f"alternatives array<struct<score double, edits {EDITS_SCHEMA}>>, round_trips boolean"
)

_SPACE = ord(" ")


def _decode(
    vocabulary: PieceVocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    surfaces = TextBlock.of(vocabulary.surfaces.take(ids))
    bounds = surfaces.offsets[offsets]
    starts = bounds[:-1][np.diff(bounds) > 0]
    prefix_idx = starts[surfaces.data[starts] == _SPACE]
    texts = TextBlock(
        np.delete(surfaces.data, prefix_idx),
        bounds - np.searchsorted(prefix_idx, bounds),
    )
    return texts.strings().view(pa.large_binary())


def _next_best_segmentations(
    lattice: Lattice,
    runs: np.ndarray,
    id_offsets: np.ndarray,
    best_cost: int,
    count: int,
) -> list[tuple[float, list]]:
    """Return the ``count`` next-best segmentations of a text's ``runs``, as edits to the best one.

    Only the ``count`` runs whose second-best paths add the least cost are searched: changing any
    other run costs at least as much as each of those single-run alternatives.
    """
    cost_gaps = lattice.detour[lattice.tails[runs]]
    max_gap = UNREACHABLE // 2
    if len(cost_gaps) > count:
        max_gap = min(np.partition(cost_gaps, count)[count], max_gap)
    run_idx = np.flatnonzero(cost_gaps <= max_gap)
    run_idx = sorted(
        run_idx[np.argsort(cost_gaps[run_idx], kind="stable")[:count]].tolist()
    )
    if not run_idx:
        return []
    base_offset = id_offsets.item(0)
    ranges = [
        (id_offsets.item(i) - base_offset, id_offsets.item(i + 1) - id_offsets.item(i))
        for i in run_idx
    ]
    return [
        (
            -(best_cost + extra_cost) / UNITS_PER_NAT,
            [(*ranges[i], ids) for i, ids in changes.items()],
        )
        for extra_cost, changes in itertools.islice(
            lattice.next_best(runs[run_idx]), count
        )
    ]


def encode_block(vocabulary: PieceVocabulary, block: TextBlock, n_best: int) -> Columns:
    """Encode a block into ``ENCODED_SCHEMA`` columns, segmenting each distinct run of text once."""
    starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    prefixed = TextBlock(
        np.insert(block.data, starts, _SPACE),
        block.offsets + np.searchsorted(starts, block.offsets),
    )
    run_offsets = vocabulary.cuts(prefixed)
    dict_encoded = TextBlock(prefixed.data, run_offsets).strings().dictionary_encode()
    lattice = Lattice(vocabulary, TextBlock.of(dict_encoded.dictionary))
    runs = np.asarray(dict_encoded.indices)
    bounds = np.searchsorted(run_offsets, prefixed.offsets)

    ids, id_offsets = blocks.flatten_list_array(lattice.best_ids().take(runs))
    costs = np.diff(blocks.counts_to_offsets(lattice.best[lattice.tails][runs])[bounds])
    alternatives = [
        _next_best_segmentations(
            lattice, runs[start:end], id_offsets[start : end + 1], cost, n_best - 1
        )
        for start, end, cost in zip(bounds, bounds[1:], costs.tolist())
    ]
    decoded = _decode(vocabulary, ids, id_offsets[bounds])
    round_trips = pc.equal(decoded, block.strings().view(pa.large_binary()))
    return [
        blocks.as_lists(ids, id_offsets[bounds]),
        -costs / UNITS_PER_NAT,
        alternatives,
        round_trips,
    ]


def encode_n_best(
    docs_df: DataFrame, vocabulary: PieceVocabulary, n_best: int = 4
) -> DataFrame:
    """Encode every row into ``doc_id`` plus ``ENCODED_SCHEMA``, keeping duplicate and null ids.

    ``piece_ids`` is the most probable segmentation and ``score`` its log probability. Up to
    ``n_best - 1`` ``alternatives`` follow, best first, with deterministic tie-breaking. Each is
    stored as a list of edits that replace ``length`` ids from the zero-based ``start``.
    ``round_trips`` is true if the best ids decode to the original text. A null or empty text has no
    ids, a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for.")
    return blocks.map_documents(
        docs_df, lambda block: encode_block(vocabulary, block, n_best), ENCODED_SCHEMA
    )


def expand_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Expand ``encode_n_best`` output to ``doc_id, rank, score, piece_ids`` per segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    best_path = struct("score", array().cast(EDITS_SCHEMA).alias("edits"))
    paths = posexplode(array_prepend("alternatives", best_path)).alias("place", "path")
    return encoded_df.select("doc_id", "piece_ids", paths).select(
        "doc_id",
        (col("place") + 1).alias("rank"),
        "path.score",
        aggregate(reverse("path.edits"), "piece_ids", apply_edit).alias("piece_ids"),
    )


def decode(piece_ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode a column of piece id arrays to text. Null or empty arrays give an empty string.

    Control ids are skipped, null and out-of-range ids map to the unknown piece, and invalid UTF-8
    is replaced with U+FFFD.
    """

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        ids, offsets = blocks.flatten_list_array(id_arrays)
        is_known = (ids >= 0) & (ids < len(vocabulary.surfaces))
        ids = np.where(is_known, ids, vocabulary.unknown_id).astype(np.int64)
        return _decode(vocabulary, ids, offsets).cast(pa.binary())

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(piece_ids).cast("string"))
