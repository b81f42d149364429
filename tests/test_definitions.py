"""Tests that each deterministic query matches its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail import scratch, settings
from shoptrail.catalog import defining_sql, named_queries
from tests.awkward import TINY_TASK_CONF
from tests.comparison import assert_same_table, run_sql

QUERIES = named_queries()
SHOP_FIXTURES = ("awkward_shop", "small_shop", "empty_shop")

# Queries without reference SQL must at least return no rows for empty input.
CASES = [
    (name, shop)
    for name, query in QUERIES.items()
    for shop in (SHOP_FIXTURES if defining_sql(query) else ["empty_shop"])
]


def check(spark, query, data_dir, overrides):
    sql = defining_sql(query)
    with scratch.cleaned_up(), settings.overridden(spark, overrides):
        result_df = query(spark, data_dir)
        if sql is None:
            assert result_df.collect() == []
        else:
            runtime_timestamp_cols = ["created_on"] if "now()" in sql else []
            assert_same_table(result_df, run_sql(sql, data_dir), runtime_timestamp_cols)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for name, shop in (item.callspec.params["case"] for item in items):
        overrides = TINY_TASK_CONF if shop == "awkward_shop" else {}
        data_dir = request.getfixturevalue(shop)
        session = spark.newSession()
        futures[name, shop] = pool.submit(
            check, session, QUERIES[name], data_dir, overrides
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=" on ".join)
def test_query_matches_reference_sql(checks, case):
    checks[case].result()
