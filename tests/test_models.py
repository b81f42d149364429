"""Tests that models beat their baselines on held-out data and have no data leakage."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.models import queries
from shoptrail.models.churn import user_churn_prediction
from shoptrail.models.forecast import page_traffic_forecast
from shoptrail.models.next_page import next_page_prediction
from shoptrail.models.openings import session_openings, with_features
from shoptrail.models.outliers import unusual_session_scores
from shoptrail.models.purchases import purchase_propensity, time_to_purchase_model
from shoptrail.models.queries import DEFAULT_CUTOFF as CUTOFF
from shoptrail.models.segments import user_segments
from shoptrail.sources import tables
from tests import builders
from tests.comparison import assert_same_table, measure, run_sql, to_sorted_tuples

DAY = 86_400

SESSIONS_SQL = """
    SELECT user_id, session_id, min(timestamp_page)::BIGINT AS started,
           max(timestamp_trans) - started AS seconds
    FROM staged_views LEFT JOIN staged_trans USING (user_id, session_id)
    GROUP BY user_id, session_id
"""

STEPS_SQL = """
    SELECT user_id, session_id, row_number() OVER in_order AS view_no, page,
           lead(page) OVER in_order AS next_page, first(timestamp_page) OVER in_order AS started
    FROM staged_views
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
    QUALIFY next_page IS NOT NULL
"""

DAILY_HITS_SQL = """
    SELECT page, DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS event_date,
           count(*) AS hits
    FROM staged_views GROUP BY ALL
"""

UNSEEN_PRODUCTS_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT user_id, page, split_part(split_part(page, '/', 3), '?', 1) AS department
        FROM staged_views WHERE timestamp_page < {CUTOFF} AND starts_with(page, '/p/')
    ), products AS (
        SELECT page, department, count(*) AS viewers,
               count(*) / sum(count(*)) OVER (PARTITION BY department) AS of_department,
               count(*) / sum(count(*)) OVER () AS of_shop
        FROM seen GROUP BY page, department
    ), tastes AS (
        SELECT user_id, department, count(*) AS taste FROM seen GROUP BY ALL
    )
    SELECT user_id, page, viewers, greatest(taste * of_department, 2 * of_shop) AS score
    FROM (SELECT DISTINCT user_id FROM seen) CROSS JOIN products
    LEFT JOIN tastes USING (user_id, department)
    ANTI JOIN seen USING (user_id, page)
"""


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, medium_shop):
    scored_pdf = queries.purchase_propensity(spark, medium_shop).toPandas()
    num_positive = scored_pdf.purchased.sum()
    num_negative = (~scored_pdf.purchased).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.purchased].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.78
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.06
    )


def test_propensity_scores_exactly_the_holdout_sessions(
    spark, tiny_tasks, awkward_shop
):
    scored_df = queries.purchase_propensity(spark, awkward_shop)
    expected_sql = f"""
        SELECT user_id, session_id, seconds IS NOT NULL AS purchased
        FROM ({SESSIONS_SQL}) WHERE started >= {CUTOFF}
    """
    valid_df = scored_df.where(col("probability").between(0, 1)).drop("probability")
    assert_same_table(valid_df, run_sql(expected_sql, awkward_shop))


def test_time_to_purchase_beats_median_baseline(spark, medium_shop):
    errors = measure(
        f"""
        SELECT avg(abs(ln(1 + actual_seconds) - ln(1 + predicted_seconds))) AS model,
               avg(abs(ln(1 + actual_seconds) - ln(1 + usual))) AS baseline
        FROM result, (
            SELECT median(seconds) AS usual FROM ({SESSIONS_SQL})
            WHERE started < {CUTOFF} AND seconds >= 0
        )
        """,
        medium_shop,
        queries.time_to_purchase_model(spark, medium_shop).toArrow(),
    )
    assert errors.model <= 0.95 * errors.baseline


def test_time_to_purchase_scores_exactly_the_converted_holdout_sessions(
    spark, awkward_shop
):
    predictions_df = queries.time_to_purchase_model(spark, awkward_shop)
    expected_sql = f"""
        SELECT user_id, session_id, seconds AS actual_seconds
        FROM ({SESSIONS_SQL}) WHERE started >= {CUTOFF} AND seconds >= 0
    """
    valid_df = predictions_df.where(col("predicted_seconds").between(0, 1e30))
    assert_same_table(
        valid_df.drop("predicted_seconds"), run_sql(expected_sql, awkward_shop)
    )


def test_features_use_only_initial_views_and_prior_history(spark, tiny_tasks):
    past_views = [("U", "old", 100 + 30 * step, "/home") for step in range(2)]
    initial_views = [
        ("U", "now", 1000, "/home"),
        ("U", "now", 1010, "/p/a/b"),
        ("U", "now", 1020, "/a"),
    ]
    past_trans = [("U", "old", 400, "A")]
    leaky_views = [("U", "now", 1020, "/cart"), ("U", "old", 1000, "/cart")]
    leaky_views += [("U", f"next{step}", 1000 + step, "/cart") for step in range(20)]
    leaky_trans = [
        ("U", "now", 900, "A"),
        ("U", "now", 1015, "A"),
        ("U", "next0", 1000, "A"),
    ]

    def extract_features(view_rows, trans_rows):
        sessions_df = session_openings(
            *builders.make_staged_logs(spark, view_rows, trans_rows)
        )
        return (
            with_features(sessions_df)
            .where("session_id = 'now'")
            .first()
            .features.toArray()
        )

    expected = extract_features(past_views + initial_views, past_trans)
    actual = extract_features(
        past_views + initial_views + leaky_views, past_trans + leaky_trans
    )
    assert actual == pytest.approx(expected)
    assert extract_features(past_views + initial_views, []) != pytest.approx(expected)


@pytest.mark.parametrize("cutoff", [0, 150, 600])
def test_purchase_models_handle_minimal_training_data(spark, cutoff):
    logs = builders.make_staged_logs(spark)
    assert all(
        0 <= row.probability <= 1
        for row in purchase_propensity(*logs, cutoff).collect()
    )
    predictions = time_to_purchase_model(*logs, cutoff).collect()
    assert predictions and all(
        0 <= row.predicted_seconds < math.inf for row in predictions
    )


def test_next_page_beats_most_frequent_baseline(spark, medium_shop):
    transitions_pdf = run_sql(STEPS_SQL, medium_shop).to_pandas()
    most_frequent_page = transitions_pdf.next_page[
        transitions_pdf.started < CUTOFF
    ].mode()[0]
    predictions_pdf = queries.next_page_prediction(spark, medium_shop).toPandas()
    num_correct = (predictions_pdf.next_page == predictions_pdf.predicted_page).sum()
    assert num_correct >= 1.8 * (predictions_pdf.next_page == most_frequent_page).sum()


@pytest.mark.parametrize("cutoff", [CUTOFF, builders.INT_MIN])
def test_next_page_returns_all_holdout_transitions_with_view_numbers(
    spark, tiny_tasks, awkward_shop, cutoff
):
    predictions_df = queries.next_page_prediction(spark, awkward_shop, cutoff)
    expected_sql = f"""
        SELECT * EXCLUDE (started), {cutoff == CUTOFF} AS predicted_page
        FROM ({STEPS_SQL}) WHERE started >= {cutoff}
    """
    has_prediction = col("predicted_page").isNotNull()
    assert_same_table(
        predictions_df.withColumn("predicted_page", has_prediction),
        run_sql(expected_sql, awkward_shop),
    )


def test_next_page_falls_back_to_page_from_training_set(spark):
    rows = [("U", "old", 1, "/only"), ("U", "new", 10, "/a"), ("U", "new", 11, "/b")]
    assert to_sorted_tuples(
        next_page_prediction(builders.views(spark, rows), cutoff=5)
    ) == [("U", "new", 1, "/a", "/b", "/only")]


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    hits = measure(
        f"""
        WITH later AS (
            SELECT user_id, page FROM staged_views WHERE timestamp_page >= {CUTOFF}
        ), popular AS (
            SELECT * FROM ({UNSEEN_PRODUCTS_SQL})
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, page) <= 10
        )
        SELECT (SELECT count(*) FROM result SEMI JOIN later USING (user_id, page)) AS model,
               (SELECT count(*) FROM popular SEMI JOIN later USING (user_id, page)) AS baseline
        """,
        medium_shop,
        queries.page_recommendations(spark, medium_shop).toArrow(),
    )
    assert hits.model >= 1.5 * hits.baseline


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_recommendations_match_brute_force_scoring(spark, tiny_tasks, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected_sql = f"""
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC)::INT AS slot,
               score
        FROM ({UNSEEN_PRODUCTS_SQL}) QUALIFY slot <= 10
    """
    recommendations_df = queries.page_recommendations(spark, data_dir)
    assert_same_table(recommendations_df.drop("page"), run_sql(expected_sql, data_dir))

    recommended_pairs = to_sorted_tuples(recommendations_df.select("user_id", "page"))
    unseen_pairs = to_sorted_tuples(
        run_sql(f"SELECT user_id, page FROM ({UNSEEN_PRODUCTS_SQL})", data_dir)
    )
    assert len(recommended_pairs) == len(set(recommended_pairs) & set(unseen_pairs))


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    errors = measure(
        f"""
        SELECT sum(abs(forecast_views - actual_views)) AS model,
               sum(abs(coalesce(hits, 0) - actual_views))::DOUBLE AS baseline
        FROM result
        LEFT JOIN (SELECT page, event_date + 7 AS event_date, hits FROM ({DAILY_HITS_SQL}))
            USING (page, event_date)
        """,
        medium_shop,
        queries.page_traffic_forecast(spark, medium_shop).toArrow(),
    )
    assert errors.model <= 0.85 * errors.baseline


def test_forecast_covers_seven_days_per_known_page(spark, shop):
    expected_sql = f"""
        SELECT page, event_date, coalesce(hits, 0) AS actual_views
        FROM (
            SELECT DISTINCT page, DATE '2024-04-08' + unnest(range(7))::INT AS event_date
            FROM staged_views WHERE timestamp_page < {CUTOFF}
        ) LEFT JOIN ({DAILY_HITS_SQL}) USING (page, event_date)
    """
    valid_df = queries.page_traffic_forecast(spark, shop).where(
        "forecast_views BETWEEN 0 AND 1e9"
    )
    assert_same_table(valid_df.drop("forecast_views"), run_sql(expected_sql, shop))


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    hits_by_day = {day: 20 if day % 7 == 5 else 10 for day in range(-21, 0)} | {
        -14: 20,
        0: 99,
    }
    rows = [
        ("U", "S", CUTOFF + day * DAY, "/a")
        for day, n in hits_by_day.items()
        for _ in range(n)
    ]
    rows += [("U", "S", builders.INT_MIN, "/old"), ("U", "S", CUTOFF, "/new")]
    forecast = to_sorted_tuples(
        page_traffic_forecast(builders.views(spark, rows), CUTOFF)
    )
    assert [row[0] for row in forecast] == ["/a"] * 7 + ["/old"] * 7
    assert [row[3] for row in forecast] == [10, 10, 10, 10, 10, 20, 10] + [0] * 7


@pytest.mark.parametrize("quiet_days", [55, 56, 15_000])
def test_forecast_trains_on_arbitrarily_old_views(spark, quiet_days):
    days = range(quiet_days + 1, quiet_days + 30)
    views_df = builders.views(
        spark, [("U", "S", CUTOFF - day * 86_400, "/a") for day in days] * 100
    )
    assert {
        row[3] for row in to_sorted_tuples(page_traffic_forecast(views_df, CUTOFF))
    } == {100}


def test_next_page_trains_on_duplicate_rows(spark):
    train_rows = [("U", "past", 1, "/a")] * 9 + [("U", "past", 2, "/b")]
    holdout_rows = [("U", "latest", CUTOFF, "/a"), ("U", "latest", CUTOFF + 1, "/c")]
    predictions_df = next_page_prediction(
        builders.views(spark, train_rows + holdout_rows), CUTOFF
    )
    assert predictions_df.first().predicted_page == "/a"


def test_churn_meets_auc_threshold_and_beats_base_rate(spark, medium_shop):
    users_pdf = queries.user_churn_prediction(spark, medium_shop).toPandas()
    churned_probs, retained_probs = (
        users_pdf.probability[users_pdf.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(churned_probs[:, None] - retained_probs).mean() + 1) / 2 >= 0.77
    assert (
        (users_pdf.probability - users_pdf.churned) ** 2
    ).mean() <= 0.85 * users_pdf.churned.var(ddof=0)


def test_churn_scores_all_known_users_without_leakage(spark, awkward_shop):
    cutoff = CUTOFF - 10 * 86_400
    logs = tables.history(spark, awkward_shop)
    predictions_df = user_churn_prediction(*logs, cutoff, horizon_days=3)
    expected_sql = f"""
        SELECT user_id,
               max(seen) FILTER (seen < {cutoff})::BIGINT AS last_seen_time,
               count(*) FILTER (seen >= {cutoff} AND seen < {cutoff + 3 * 86_400}) = 0 AS churned
        FROM (SELECT user_id, timestamp_page AS seen FROM staged_views
              UNION ALL SELECT user_id, timestamp_trans FROM staged_trans)
        GROUP BY user_id HAVING last_seen_time IS NOT NULL
    """
    assert_same_table(
        predictions_df.drop("probability"), run_sql(expected_sql, awkward_shop)
    )

    pre_cutoff_logs = [df.where(df[2] < cutoff) for df in logs]
    pre_cutoff_predictions = to_sorted_tuples(
        user_churn_prediction(*pre_cutoff_logs, cutoff, horizon_days=3).drop("churned")
    )
    assert pre_cutoff_predictions == to_sorted_tuples(
        predictions_df.drop("churned").where("probability BETWEEN 0 AND 1")
    )


def test_segments_converge_with_low_within_cluster_variance(spark, shop):
    segments_df = queries.user_segments(spark, shop)
    features_sql = """
        SELECT user_id, count(DISTINCT session_id) AS session_count,
               count(*) / session_count AS views_per_session,
               count(DISTINCT session_id) FILTER (bought) / session_count AS buying_share
        FROM staged_views
        LEFT JOIN (SELECT DISTINCT user_id, session_id, true AS bought FROM staged_trans)
            USING (user_id, session_id)
        GROUP BY user_id
    """
    assert_same_table(segments_df.drop("segment"), run_sql(features_sql, shop))

    users_pdf = segments_df.toPandas()
    points = np.c_[
        np.log(users_pdf.session_count),
        np.log(users_pdf.views_per_session),
        users_pdf.buying_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert ((points - centroids[users_pdf.segment]) ** 2).sum() <= 0.40 * (
        points**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("kinds_of_user", [1, 2])
def test_identical_users_share_segment_with_few_distinct_profiles(spark, kinds_of_user):
    rows = [
        (f"U{n}", "S", 0, "/a") for n in range(6) for _ in range(3 + n % kinds_of_user)
    ]
    segments_df = user_segments(builders.views(spark, rows), builders.trans(spark, []))
    assert (
        segments_df.select("views_per_session", "segment").distinct().count()
        == kinds_of_user
    )
    assert segments_df.select("segment").distinct().count() == kinds_of_user


def test_anomaly_scores_match_brute_force_reference(spark, tiny_tasks, awkward_shop):
    session_features = run_sql(
        """
        WITH gaps AS (
            SELECT *, lead(timestamp_page) OVER in_order - timestamp_page::BIGINT AS gap
            FROM staged_views
            WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page)
        )
        SELECT user_id, session_id, count(page) AS view_count,
               avg(gap) FILTER (gap <= 1800) AS seconds_per_view,
               avg(starts_with(page, '/p/')::INT) AS product_share,
               1 - count(DISTINCT page) / nullif(view_count, 0) AS revisit_share,
               count(transaction_kind) AS trans_count,
               greatest(trans_count - count(*) FILTER (page = '/checkout'), 0)
                   AS trans_without_checkout,
               min(timestamp_trans)::BIGINT - min(timestamp_page) AS seconds_to_purchase
        FROM (FROM gaps UNION ALL BY NAME FROM staged_trans)
        GROUP BY user_id, session_id
        """,
        awkward_shop,
    )
    features_pdf = session_features.drop_columns(["user_id", "session_id"]).to_pandas()
    bins = np.sign(features_pdf) * np.ceil(np.log2(features_pdf.abs() + 1))
    for ratio_col in ("product_share", "revisit_share"):
        bins[ratio_col] = np.floor(features_pdf[ratio_col] * 10).where(
            features_pdf.view_count >= 5
        )
    bin_counts = bins.apply(lambda feature: feature.map(feature.value_counts()))
    expected = session_features.append_column(
        "score", [np.log2(bin_counts.max() / bin_counts).sum(axis=1)]
    )

    scored_df = queries.unusual_session_scores(spark, awkward_shop)
    assert_same_table(scored_df.drop("main_reason"), expected)


def test_injected_abusive_sessions_rank_among_top_anomalies(spark, small_shop):
    # The card-testing and scraping sessions are synthetic.
    card_testing_trans = [("tester", "S", CUTOFF + step, "A") for step in range(40)]
    scraper_views = [
        ("scraper", "S", CUTOFF + step // 4, f"/p/toys/{step}") for step in range(900)
    ]
    views_df, trans_df = tables.history(spark, small_shop)
    scored_pdf = unusual_session_scores(
        views_df.union(builders.views(spark, scraper_views)),
        trans_df.union(builders.trans(spark, card_testing_trans)),
    ).toPandas()

    sql_template = "SELECT user_id, session_id FROM staged_{}"
    existing_sessions = run_sql(
        f"{sql_template.format('views')} UNION {sql_template.format('trans')}",
        small_shop,
    )
    assert scored_pdf.score.between(0, 1000).sum() == existing_sessions.num_rows + 2
    anomalies_pdf = scored_pdf[
        scored_pdf.score > scored_pdf.score.quantile(0.97)
    ].set_index("user_id")
    assert anomalies_pdf.main_reason["tester"] in (
        "trans_count",
        "trans_without_checkout",
    )
    assert anomalies_pdf.main_reason["scraper"] in ("view_count", "seconds_per_view")
