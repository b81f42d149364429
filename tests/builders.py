"""Build test DataFrames, CSV files and data directories from hand-written rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schema import LOGS, TRANS, VIEWS, Table

LOADED_AT = datetime(2024, 3, 5, 0, 10, tzinfo=UTC)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# One session per report edge case: a repeated page, a view after the purchase, tied view
# timestamps, two purchases, no purchase, a purchase before any view, and no views.
EXAMPLE_VIEWS = [
    ("U1", "S1", 100, "Page1"),
    ("U1", "S1", 130, "Page2"),
    ("U1", "S1", 160, "Page1"),
    ("U1", "S2", 1000, "Page2"),
    ("U1", "S2", 1050, "Page3"),
    ("U1", "S2", 1200, "Page4"),
    ("U2", "S1", 200, "Page1"),
    ("U2", "S1", 200, "Page2"),
    ("U2", "S3", 300, "Page3"),
    ("U2", "S3", 341, "Page3"),
    ("U3", "S4", 500, "Page4"),
    ("U4", "S5", 900, "Page5"),
]
EXAMPLE_TRANS = [
    ("U1", "S1", 170, "A"),
    ("U1", "S2", 1060, "B"),
    ("U2", "S1", 230, "A"),
    ("U2", "S3", 310, "A"),
    ("U2", "S3", 401, "B"),
    ("U4", "S5", 850, "B"),
    ("U5", "S6", 700, "A"),
]


def at(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def _to_arrow(table: Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of ``table``; rows must include every column."""
    return spark.createDataFrame(_to_arrow(table, rows))


def views(spark: SparkSession, rows: Iterable[tuple] = EXAMPLE_VIEWS) -> DataFrame:
    """Staged views from ``(user, session, time, page)``."""
    return make_df(spark, VIEWS.staging, [(*row, LOADED_AT) for row in rows])


def trans(spark: SparkSession, rows: Iterable[tuple] = EXAMPLE_TRANS) -> DataFrame:
    """Staged transactions from ``(user, session, time, kind)``."""
    return make_df(spark, TRANS.staging, [(*row, LOADED_AT) for row in rows])


def make_staged_logs(
    spark: SparkSession,
    view_rows: Iterable[tuple] = EXAMPLE_VIEWS,
    trans_rows: Iterable[tuple] = EXAMPLE_TRANS,
) -> tuple[DataFrame, DataFrame]:
    """Create the staged ``views`` and ``trans`` DataFrames."""
    return views(spark, view_rows), trans(spark, trans_rows)


def write_csv(path: Path, rows: Sequence[tuple | str]) -> None:
    """Write a CSV file with a header; string rows are written verbatim."""
    lines = [row if isinstance(row, str) else ",".join(map(str, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(["user,session_id,timestamp,detail", *lines, ""]), encoding="utf-8"
    )


def write_data_dir(root: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per table and return the directory; omitted tables are empty."""
    for log in LOGS:
        for table in (log.staging, log.feed, log.archive):
            arrow_table = _to_arrow(table, rows_by_table.get(table.name, []))
            pq.write_table(arrow_table, root / f"{table.name}.parquet")
    return str(root)
