"""Tests for graph algorithms on synthetic graphs with known results."""

import random
from collections import Counter

import pytest

from shoptrail.graphs import communities, importance, queries
from shoptrail.graphs.communities import page_communities
from shoptrail.graphs.identity import linked_user_groups
from shoptrail.graphs.importance import click_depth
from shoptrail.graphs.markov import page_purchase_probability
from tests import builders
from tests.comparison import assert_same_table, measure, run_sql, to_sorted_tuples

TRANSITIONS_SQL = """
    SELECT page, lead(page) OVER in_order AS next_page
    FROM staged_views
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
    QUALIFY page <> next_page
"""


def make_session_views(session_id, pages):
    return [("U", session_id, timestamp, page) for timestamp, page in enumerate(pages)]


def test_long_chain_of_shared_sessions_forms_one_component(spark, tiny_tasks):
    view_rows = [(f"U{n:03}", f"S{n}", 0, "/") for n in range(200) if n != 150]
    trans_rows = [(f"U{n + 1:03}", f"S{n}", 0, "A") for n in range(200)]
    components_df = linked_user_groups(
        *builders.make_staged_logs(spark, view_rows, trans_rows)
    )
    assert Counter(row[1:] for row in to_sorted_tuples(components_df)) == {
        ("U000", 151): 151,
        ("U151", 50): 50,
    }


def test_click_depth_is_null_without_home_page(spark):
    depths_df = click_depth(
        builders.views(spark, make_session_views("S", ["/Home", "/a"]))
    )
    assert to_sorted_tuples(depths_df) == [("/Home", None, None), ("/a", None, None)]


def test_each_bfs_level_materializes_only_new_pages(spark, monkeypatch):
    """Simulate a crawler that goes 20 pages deep from the home page and then backtracks."""
    chain = ["/home", *[f"/{depth:02}" for depth in range(1, 21)]]
    row_counts = []
    original_materialize = importance.materialize_counted

    def materialize_spy(df):
        materialized_df, count = original_materialize(df)
        row_counts.extend([count] * ("depth" in df.columns))
        return materialized_df, count

    monkeypatch.setattr(importance, "materialize_counted", materialize_spy)
    view_rows = [("U", "S", *step) for step in enumerate(chain + chain[::-1])]
    depths = to_sorted_tuples(click_depth(builders.views(spark, view_rows)))
    assert depths == sorted(zip(chain, range(21), [None, *chain], strict=False))
    assert row_counts == [1] * 20 + [0]


def test_purchase_counts_as_transition(spark):
    views_df = builders.views(spark, make_session_views("S", ["/a", "/b", "/c", "/d"]))
    probabilities_df = page_purchase_probability(
        views_df, builders.trans(spark, [("U", "S", 9, "A")]), moves=3
    )
    assert [row[2] for row in to_sorted_tuples(probabilities_df)] == [0, 1, 1, 1]


def test_recovers_planted_communities_despite_shared_hub(spark, tiny_tasks):
    rng = random.Random(0)
    rows = make_session_views("alone", ["/island"])
    for session in range(120):
        community_pages = [f"/{'abc'[session % 3]}/{i}" for i in range(8)]
        rows += make_session_views(
            str(session), ["/home", *rng.choices(community_pages, k=8), "/home"]
        )

    results_by_page = {
        row[0]: row[1:]
        for row in to_sorted_tuples(page_communities(builders.views(spark, rows)))
    }
    assert results_by_page.pop("/island") == ("/island", 1, None)
    assert results_by_page.pop("/home")[2] == pytest.approx(1 / 3)
    label_pairs = {
        (page[1], community) for page, (community, _, _) in results_by_page.items()
    }
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 3


def test_community_labels_and_metrics_match_reference_sql(spark, awkward_shop):
    communities_df = queries.page_communities(spark, awkward_shop)
    expected_sql = f"""
        WITH ends AS (
            SELECT unnest([a.page, b.page]) AS page, (a.community = b.community)::INT AS inside
            FROM ({TRANSITIONS_SQL}) JOIN result AS a USING (page) JOIN result AS b ON b.page = next_page
        ), pages AS (
            SELECT page, count(*) AS hits FROM staged_views GROUP BY page
        )
        SELECT page,
               first(page) OVER (PARTITION BY result.community ORDER BY -hits, page) AS community,
               count(*) OVER (PARTITION BY result.community) AS community_size,
               (SELECT avg(inside) FROM ends WHERE ends.page = pages.page) AS inside_share
        FROM pages LEFT JOIN result USING (page)
    """
    assert_same_table(
        communities_df,
        run_sql(expected_sql, awkward_shop, result=communities_df.toArrow()),
    )


def test_communities_converge_with_high_coverage_and_modularity(
    spark, medium_shop, monkeypatch
):
    original_divide = communities._divide

    def divide_and_assert_converged(*args):
        partition, gain = original_divide(*args)
        assert partition.is_settled
        return partition, gain

    monkeypatch.setattr(communities, "_divide", divide_and_assert_converged)
    metrics = measure(
        f"""
        WITH ends AS (
            SELECT unnest([a.community, b.community]) AS area, a.community = b.community AS inside
            FROM ({TRANSITIONS_SQL}) JOIN result AS a USING (page) JOIN result AS b ON b.page = next_page
        ), shares AS (
            SELECT count(*) FILTER (inside) / sum(count(*)) OVER () AS inside,
                   count(*) / sum(count(*)) OVER () AS volume
            FROM ends GROUP BY area
        )
        SELECT sum(inside) AS moves_inside, sum(inside - volume * volume) AS modularity FROM shares
        """,
        medium_shop,
        queries.page_communities(spark, medium_shop).toArrow(),
    )
    assert metrics.moves_inside > 0.5
    assert metrics.modularity > 0.44
