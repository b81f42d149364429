"""Discovery of named queries: the public functions in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries that run on a data directory, keyed by name."""
    queries = {}
    for package in sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    ):
        if package.is_dir() and package.joinpath("queries.py").is_file():
            module = importlib.import_module(f"{__package__}.{package.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def defining_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no SQL file."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package).joinpath(f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
