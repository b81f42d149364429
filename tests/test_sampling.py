"""Tests that sampling keeps complete sessions, matches the target fraction and is deterministic."""

import math

from shoptrail.schema import LOGS, SESSION_KEY
from shoptrail.sessions import queries
from shoptrail.sessions.sampling import sample_sessions
from shoptrail.sources import tables
from tests.comparison import run_sql, to_sorted_tuples

SESSION_SIZES_SQL = """
    SELECT user_id, session_id, count(page), count(transaction_kind)
    FROM (FROM staged_views UNION ALL BY NAME FROM staged_trans)
    GROUP BY user_id, session_id
"""


def test_writes_ten_percent_sample_of_complete_sessions(spark, medium_shop, store):
    sampled = set(
        to_sorted_tuples(queries.sample_sessions(spark, medium_shop, store.root))
    )
    sessions = set(to_sorted_tuples(run_sql(SESSION_SIZES_SQL, medium_shop)))
    assert sampled <= sessions
    for group in (sessions, {session for session in sessions if session[3]}):
        assert (
            abs(len(sampled & group) - 0.1 * len(group))
            <= 1.2 * math.sqrt(len(group)) + 1
        )
    for log in LOGS:
        output_df = spark.read.parquet(store.folder(log.staging.name).path)
        assert output_df.dtypes == tables.read_staged(spark, medium_shop, log).dtypes


def test_sampling_depends_only_on_session_key(spark, awkward_shop):
    views = tables.views(spark, awkward_shop)
    sampled_keys = sample_sessions(views.select(*SESSION_KEY).distinct().repartition(3))
    assert (
        to_sorted_tuples(sample_sessions(views))
        == to_sorted_tuples(views.join(sampled_keys, SESSION_KEY, "semi"))
        != []
    )
