"""Fault injection helpers for testing job recovery from failed writes."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error, spark_partition_id, when

from shoptrail.schema import Table


class InjectedFailure(Exception):
    """An error deliberately injected by a test."""


def is_write_to(table: Table) -> Callable[..., bool]:
    """Return an ``inject_failure`` predicate that matches a store's writes to ``table``."""
    return lambda store, target_table, df: target_table.name == table.name


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    predicate: Callable[..., bool],
    times: int,
) -> list[tuple]:
    """Fail the first ``times`` calls matching ``predicate`` and return a list that records them."""
    original = getattr(target_class, method_name)
    failed_calls = []

    def flaky_method(*args):
        if len(failed_calls) < times and predicate(*args):
            failed_calls.append(args)
            raise InjectedFailure
        return original(*args)

    monkeypatch.setattr(target_class, method_name, flaky_method)
    return failed_calls


def with_task_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that one of its tasks raises an error when it is evaluated."""
    failure_expr = when(spark_partition_id() == 1, raise_error("planted outage"))
    return df.repartition(2).filter(failure_expr.isNull())
