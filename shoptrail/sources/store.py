"""Table storage interfaces used by jobs."""

from collections.abc import Iterable
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schema import Table


class Store(Protocol):
    """A set of declared tables, such as a Parquet folder or a relational database."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read a table as a DataFrame that is safe to scan multiple times."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it first if necessary."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""


class StagingStore(Store, Protocol):
    """A ``Store`` that supports idempotent retries of loads."""

    def ensure(self, *tables: Table) -> None:
        """Create any missing tables as empty tables."""

    def for_load(self, load_id: str) -> Store:
        """Return a store scoped to one load, in which only one append per table takes effect."""

    def tally(self, table: Table, run_ts: datetime) -> DataFrame:
        """Return one row with the total ``row_count`` and ``run_rows`` created at ``run_ts``."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in table.schema])


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame that needs no Python workers and has a known size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_local_df(spark, schema, [])
