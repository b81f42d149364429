"""Tables stored as folders of CSV files with headers, in a format that round-trips losslessly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail.schema import Table
from shoptrail.sources.files import Folder
from shoptrail.sources.store import conform_to_schema

# RFC 4180 quoting, no whitespace trimming, and ISO 8601 timestamps with milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


@dataclass(frozen=True)
class CsvStore:
    """A ``Store`` with one folder of CSV files per table, for non-Spark consumers."""

    spark: SparkSession
    root: str
    time_zone: str = "UTC"

    def read(self, table: Table) -> DataFrame:
        """Read a table, failing on files that do not match its schema."""
        reader = self.spark.read.schema(table.schema).options(**_CSV_OPTIONS)
        df = reader.csv(
            self._path(table), multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        # Declared tables contain no nulls, so any null that Spark reads was an empty string.
        return df.fillna("")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._writer(table, df).csv(self._path(table), mode="append")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``. Existing data is preserved if the write fails."""
        Folder(self.spark, self._path(table)).swap_in(self._writer(table, df).csv)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, table).write.options(
            **_CSV_OPTIONS, timeZone=self.time_zone
        )

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"
