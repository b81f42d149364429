"""Tests for scalability regressions in the physical plans of the standard reports."""

import re

import pytest

from shoptrail import settings
from shoptrail.reports import queries

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def final_plan(spark, small_shop, capsys):
    def get_final_plan(query):
        result_df = query(spark, small_shop)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def scanned_columns(plan):
    return sorted(
        re.sub(r"#\d+", "", scan) for scan in re.findall(r"parquet \[(.*?)\]", plan)
    )


def test_page_popularity_scans_one_column_once(final_plan):
    assert scanned_columns(final_plan(queries.page_popularity)) == ["page"]


@pytest.mark.parametrize(
    "query, view_columns",
    [
        (queries.transactions_per_page, "user_id,session_id,timestamp_page,page"),
        (queries.time_to_purchase, "user_id,session_id,timestamp_page"),
    ],
)
def test_purchase_reports_prune_columns_and_rows_before_shuffle(
    final_plan, query, view_columns
):
    plan = final_plan(query)
    assert scanned_columns(plan) == [view_columns, "user_id,session_id,timestamp_trans"]
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_hot_session_adds_no_shuffle_for_other_sessions(spark, small_shop, tiny_tasks):
    def count_session_shuffles(node, shuffle_count):
        """Yield the downstream session shuffle count for each anti join excluding hot sessions."""
        node_text = node.simpleString(25)
        shuffle_count += bool(
            re.match(r"Exchange hashpartitioning\(user_id#\d+, session_id", node_text)
        )
        if "LeftAnti" in node_text:
            yield shuffle_count
        for index in range(node.children().size()):
            yield from count_session_shuffles(
                node.children().apply(index), shuffle_count
            )

    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS: "200"}):
        report_df = queries.transactions_per_page(spark, small_shop)
    plan = report_df._jdf.queryExecution().executedPlan()
    assert list(count_session_shuffles(plan.initialPlan(), 0)) == [1, 1]


@pytest.mark.parametrize(
    "query",
    [
        queries.users_per_page,
        queries.transactions_per_page,
        queries.transactions_per_nearest_page,
        queries.time_to_purchase,
        queries.session_join,
    ],
)
def test_plan_has_no_python_udf_single_partition_or_nested_loop_join(
    final_plan, tiny_tasks, query
):
    plan = final_plan(query)
    assert not [name for name in (*SLOW_OPERATORS, "SinglePartition") if name in plan]
