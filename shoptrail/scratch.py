"""Working folders under ``spark.checkpoint.dir``, which every executor can reach."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail import settings
from shoptrail.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("folders_of_block")


def _get_scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not settings.is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder and return its path."""
    folder = (
        Folder(spark, _get_scratch_root(spark))
        / f"shoptrail-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def cleaned_up() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the ``with`` block.

    DataFrames backed by those folders become unreadable, so write results out within the block.
    """
    created: list[Folder] = []
    token = _scoped_folders.set(created)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created:
            folder.delete()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics and column pruning downstream. ``compression`` overrides the session's
    Parquet codec.
    """
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "table")
    rows.write.parquet(path, mode="append", compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return table, metrics["rows_written"]
