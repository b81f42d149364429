"""Tests that approximate queries match brute-force results within their documented error bounds."""

import pytest

from shoptrail.sketches import queries
from shoptrail.sketches.distributions import heavy_hitters
from shoptrail.sketches.similarity import find_candidate_pairs, similar_pages
from tests import builders
from tests.comparison import measure, run_sql, to_sorted_tuples


def assert_estimates_close(comparison, estimate_col, exact_col):
    pdf = comparison.to_pandas()
    error = (pdf[estimate_col] - pdf[exact_col]).abs()
    assert (pdf[estimate_col] >= 1).all()
    assert (error <= (0.05 * pdf[exact_col]).clip(lower=1)).mean() >= 0.95
    assert (error <= (0.15 * pdf[exact_col]).clip(lower=3)).all()


def test_users_and_sessions_per_page(spark, shop):
    comparison = run_sql(
        """
        SELECT * FROM result FULL JOIN (
            SELECT page, count(*) AS page_count, count(DISTINCT user_id) AS users,
                   count(DISTINCT (user_id, session_id)) AS sessions
            FROM staged_views GROUP BY page
        ) USING (page, page_count)
        """,
        shop,
        result=queries.approx_users_per_page(spark, shop).toArrow(),
    )
    assert_estimates_close(comparison, "user_estimate", "users")
    assert_estimates_close(comparison, "session_estimate", "sessions")


def test_weekly_reach(spark, shop):
    comparison = run_sql(
        """
        WITH dated AS (
            SELECT *, DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS viewed_on
            FROM staged_views
        )
        SELECT * FROM result FULL JOIN (
            SELECT page, event_date, count(*) AS views_7d, count(DISTINCT user_id) AS users
            FROM (SELECT DISTINCT page, viewed_on AS event_date FROM dated) JOIN dated USING (page)
            WHERE viewed_on BETWEEN event_date - 6 AND event_date
            GROUP BY page, event_date
        ) USING (page, event_date, views_7d)
        """,
        shop,
        result=queries.approx_weekly_reach(spark, shop).toArrow(),
    )
    assert_estimates_close(comparison, "reach_estimate", "users")


def test_heavy_hitters(spark, shop):
    violations = measure(
        """
        WITH truth AS (
            SELECT dimension, subject, count(*) AS hits,
                   sum(count(*)) OVER (PARTITION BY dimension) AS n
            FROM staged_views UNPIVOT (subject FOR dimension IN (page, user_id))
            GROUP BY dimension, subject
        )
        SELECT count(*) FILTER (hits >= 0.005 * n AND count_estimate IS NULL) AS missed,
               count(*) FILTER (coalesce(hits, 0) < 0.004 * total_views) AS too_rare,
               count(*) FILTER (abs(count_estimate - hits) > 0.001 * n) AS too_far,
               count(*) FILTER (total_views <> n) AS miscounted
        FROM truth FULL JOIN result USING (dimension, subject)
        """,
        shop,
        queries.approx_heavy_hitters(spark, shop).toArrow(),
    )
    assert not any(vars(violations).values())


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=12).selectExpr(
        """CASE WHEN id < 5000 THEN 'clustered' WHEN id % 199 = 0 THEN 'scattered'
                WHEN id > 996000 THEN 'too rare' ELSE string(id) END AS value"""
    )
    estimates = {
        row.subject: row.count_estimate for row in heavy_hitters(df, "value").collect()
    }
    assert estimates == pytest.approx({"clustered": 5000, "scattered": 5000}, abs=1000)


def test_time_to_purchase_quantiles(spark, shop):
    result = queries.approx_time_to_purchase_quantiles(spark, shop)
    spans = run_sql(
        """
        SELECT max(timestamp_trans::BIGINT - timestamp_page) AS span
        FROM staged_views JOIN staged_trans USING (user_id, session_id)
        GROUP BY user_id, session_id
        """,
        shop,
    )["span"].to_numpy()

    percentiles, counts, estimates = zip(*to_sorted_tuples(result), strict=True)
    assert percentiles == tuple(range(1, 100))
    assert set(counts) == {len(spans)}
    assert list(estimates) == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates, strict=True):
        assert estimate in spans
        assert (spans < estimate).sum() <= (percentile / 100 + 0.002) * len(spans) + 1
        assert (spans <= estimate).sum() >= (percentile / 100 - 0.002) * len(spans) - 1


def test_similar_pages_has_exact_scores_and_high_recall(spark, shop):
    exact_pairs = run_sql(
        """
        WITH audiences AS (
            SELECT page, list(DISTINCT user_id) AS users FROM staged_views GROUP BY page
        )
        SELECT a.page, b.page, len(list_intersect(a.users, b.users)) AS shared,
               shared / (len(a.users) + len(b.users) - shared) AS similarity
        FROM audiences AS a JOIN audiences AS b ON a.page < b.page
        WHERE len(a.users) >= 5 AND len(b.users) >= 5 AND similarity >= 0.3
        """,
        shop,
    )
    actual = to_sorted_tuples(queries.approx_similar_pages(spark, shop))
    expected = set(to_sorted_tuples(exact_pairs))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


def test_similar_pages_finds_pairs_at_min_users_and_min_similarity(spark):
    """Each pair shares three of its ten users, including a guest user who views every page."""
    rows = [
        (user, "S", 0, f"/{pair}/{side}")
        for pair in range(300)
        for side, members in (("a", range(4)), ("b", range(2, 9)))
        for user in ["guest", *[f"U{pair}-{member}" for member in members]]
    ]
    actual = to_sorted_tuples(similar_pages(builders.views(spark, rows)))
    assert {row[2:] for row in actual} == {(3, 0.3)}
    assert len(actual) >= 0.9 * 300


def test_two_users_on_every_page_do_not_cause_candidate_explosion(spark):
    """Besides those two users, each page shares one with its paired page and has two exclusive users."""
    users_expr = "array(-1, -2, 3 * (id div 2), 3 * id + 1, 3 * id + 2)"
    audiences = spark.range(2000).selectExpr(
        "id AS page", f"explode({users_expr}) AS user_hash"
    )
    pairs = to_sorted_tuples(
        find_candidate_pairs(audiences, 5, 0.3).select("page_x", "page_y")
    )
    assert sum(x // 2 == y // 2 for x, y in pairs) >= 950
    assert len(pairs) < 5000


@pytest.mark.parametrize("everywhere, own", [(3, 8), (5, 6), (10, 12)])
def test_candidate_count_stays_linear_as_more_users_view_every_page(
    spark, everywhere, own
):
    """The first 20 pages form pairs with identical audiences; no other pair meets the threshold."""
    first_user_expr = f"{own} * if(id < 20, id div 2, id)"
    users_expr = f"concat(sequence(-1, -{everywhere}), sequence({first_user_expr}, {first_user_expr} + {own - 1}))"
    audiences = spark.range(4000).selectExpr(
        "id AS page", f"explode({users_expr}) AS user_hash"
    )
    pairs = to_sorted_tuples(
        find_candidate_pairs(audiences, 5, 0.3).select("page_x", "page_y")
    )
    assert {(page, page + 1) for page in range(0, 20, 2)} <= set(pairs)
    assert len(pairs) < 4000
