"""Compare Spark results with DuckDB queries over the same data directory."""

import math
from collections.abc import Sequence
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "staged_views",
    "staged_trans",
    "view_feed",
    "trans_feed",
    "view_lines",
    "trans_lines",
)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and the named ``extra_tables``."""
    # A brute-force query on too much data should fail fast instead of spilling to disk.
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def measure(sql: str, data_dir: str, result: pa.Table) -> SimpleNamespace:
    """Run a single-row metrics query against ``result`` and return the row as a namespace."""
    (row,) = run_sql(sql, data_dir, result=result).to_pylist()
    return SimpleNamespace(**row)


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted rows, comparing floats last to keep the order stable under rounding errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        cells = [
            (is_float, value is None, value)
            for is_float, value in zip(float_mask, row, strict=True)
        ]
        return sorted(cells, key=lambda cell: cell[0])

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-10)
    return actual == expected


def assert_same_table(
    result: DataFrame, expected: pa.Table, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match; values in ``ignore_columns`` may differ."""
    actual = result.toArrow()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    actual_rows = to_sorted_tuples(actual.drop_columns(list(ignore_columns)))
    expected_rows = to_sorted_tuples(expected.drop_columns(list(ignore_columns)))
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
