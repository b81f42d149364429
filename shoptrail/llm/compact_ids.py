"""Pack token ids into binary values, which Spark stores and shuffles without per-element overhead.

A compact value is a struct of ``width`` (bytes per id) and ``data`` (the little-endian ids).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

COMPACT_IDS = "struct<width: int, data: binary>"

_DTYPES_BY_WIDTH = {2: "<u2", 4: "<i4"}


def compacted(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode flattened id sequences as ``COMPACT_IDS``, using two bytes per id if all ids fit."""
    width = 2 if 0 <= ids.min(initial=0) and ids.max(initial=0) < 1 << 16 else 4
    n_rows = len(offsets) - 1
    buffers = map(
        pa.py_buffer,
        (offsets.astype(np.int64) * width, ids.astype(_DTYPES_BY_WIDTH[width])),
    )
    data = pa.Array.from_buffers(pa.large_binary(), n_rows, [None, *buffers]).cast(
        pa.binary()
    )
    return pa.StructArray.from_arrays(
        [np.full(n_rows, width, np.int32), data], ["width", "data"]
    )


def slice_ids(ids: Column, start: Column, count: Column) -> Column:
    """Return up to ``count`` compact ids from zero-based ``start``, treating null as empty."""
    width = coalesce(ids["width"], lit(2))
    data = coalesce(ids["data"].substr(start * width + 1, count * width), lit(b""))
    return struct(width.alias("width"), data.alias("data"))


def length(ids: Column) -> Column:
    """Return the number of ids in a compact value."""
    return (F.length(ids["data"]) / ids["width"]).cast("int")


def pad_ids(ids: pa.Array, offsets: np.ndarray, pad_id: int) -> np.ndarray:
    """Decode compact values into a flat array at ``offsets``, right-padded with ``pad_id``."""
    padded = np.full(offsets[-1], pad_id, np.int32)
    widths, buffers = (field.to_pylist() for field in ids.flatten())
    for start, width, data in zip(offsets.tolist(), widths, buffers):
        padded[start : start + len(data) // width] = np.frombuffer(
            data, _DTYPES_BY_WIDTH[width]
        )
    return padded
