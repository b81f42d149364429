"""Tests that task count, not task size, grows with the input, regardless of the shuffle partition setting."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail import settings
from shoptrail.models import next_page
from shoptrail.models.next_page import _steps_with_context
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.timeline import Timelines
from shoptrail.scratch import materialize
from shoptrail.traffic.pages import traffic_cube
from tests import plan_text


@pytest.fixture
def views(spark):
    with settings.overridden(spark, plan_text.SMALL_SORT_CONF):
        yield plan_text.generate_views(spark, 60_000)


def test_timeline_sort_partition_sizes_are_bounded(views):
    timelines = Timelines.of(
        views, HotKeys.find(views, ["user_id"]), ["timestamp_page"]
    )
    partition_sizes = [
        size
        for _, size in timelines.rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 4000


def test_traffic_cube_user_count_scales_shuffle_partitions(views):
    assert (
        min(plan_text.get_shuffle_partition_counts(traffic_cube(views), "user_id"))
        >= 20
    )


def test_next_page_steps_scale_shuffle_partitions(views):
    assert (
        min(
            plan_text.get_shuffle_partition_counts(
                _steps_with_context(views), "user_id", "session_id"
            )
        )
        >= 20
    )


def test_transition_aggregation_and_lookup_scale_shuffle_partitions(
    spark, views, monkeypatch
):
    agg_partition_counts = []
    lookup_partition_counts = []

    def materialize_spy(df):
        agg_partition_counts.extend(
            plan_text.get_shuffle_partition_counts(
                df, "page", "kind", "department", "to"
            )
        )
        lookup_partition_counts.extend(
            plan_text.get_shuffle_partition_counts(df, "page", "department")
        )
        return materialize(df)

    monkeypatch.setattr(next_page, "materialize", materialize_spy)
    with settings.overridden(spark, plan_text.NO_BROADCAST):
        conf_before = spark.conf.getAll
        predictions_df = next_page.next_page_prediction(views, cutoff=50_000)
        assert spark.conf.getAll == conf_before
    assert min(agg_partition_counts) >= 20 and min(lookup_partition_counts) >= 20
    assert predictions_df.filter("predicted_page = next_page").count() == 9000
