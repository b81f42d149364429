"""Tables stored as Parquet folders under a common root."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shoptrail import scratch
from shoptrail.functions.numbers import sum_columns
from shoptrail.functions.time import timestamp_literal
from shoptrail.operators.rows import union_by_name
from shoptrail.schema import CREATED_ON_COLUMN, Table
from shoptrail.sources.files import Folder
from shoptrail.sources.store import conform_to_schema


@dataclass(frozen=True)
class ParquetStore:
    """A ``Store`` of ``<table>.parquet`` folders on a file system shared by all executors."""

    spark: SparkSession
    root: str
    load: str | None = None
    history: "ParquetStore | None" = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "ParquetStore":
        """Return the store at ``root``, or an empty store in a new scratch folder."""
        return cls(spark, root or scratch.create_scratch_folder(spark, "store"))

    def for_load(self, load_id: str) -> "ParquetStore":
        """Return a store scoped to one load's partition. Appends overwrite earlier attempts."""
        return ParquetStore(self.spark, self.root, load_id)

    def continuing(self, history: "ParquetStore") -> "ParquetStore":
        """Return a store that also reads from ``history``, without copying or modifying it."""
        return replace(self, history=history)

    def folder(self, name: str) -> Folder:
        """Return the folder of the named table."""
        table_folder = Folder(self.spark, self.root) / f"{name}.parquet"
        return table_folder if self.load is None else table_folder / f"load={self.load}"

    def ensure(self, *tables: Table) -> None:
        """Create any missing tables as empty tables."""
        for table in tables:
            self.folder(table.name).create()

    def read(self, table: Table) -> DataFrame:
        """Read a table, including all of its subfolders."""
        folders = [self.folder(table.name)]
        if self.history and not (historical := self.history.folder(table.name)).is_same(
            folders[0]
        ):
            folders.append(historical)
        paths = [folder.path for folder in folders]
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def tally(self, table: Table, run_ts: datetime) -> DataFrame:
        """Count all rows (``row_count``) and those created at ``run_ts`` (``run_rows``).

        Only the Parquet footers are read for other loads.
        """
        df = self.read(table)
        inputs = {
            "row_count": df,
            "run_rows": df.filter(col(CREATED_ON_COLUMN) == timestamp_literal(run_ts)),
        }
        counts = (
            input_df.agg(count("*").alias(name)) for name, input_df in inputs.items()
        )
        return union_by_name(counts).agg(*sum_columns(*inputs))

    def read_for_copy(self, table: Table, target: "ParquetStore") -> DataFrame:
        """Read a table, raising if copying it to ``target`` would overwrite the source."""
        if self.folder(table.name).is_same(target.folder(table.name)):
            raise ValueError(
                f"{table.name} cannot be rewritten in place; choose another target."
            )
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        mode = "append" if self.load is None else "overwrite"
        conform_to_schema(df, table).write.parquet(
            self.folder(table.name).path, mode=mode
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``. Existing data is preserved if the write fails."""
        self.folder(table.name).swap_in(conform_to_schema(df, table).write.parquet)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table that has no declared schema and read the result back."""
        return self.folder(name).replace_with(df)
