"""Tests that purchase paths shuffle non-hot sessions once, regardless of purchase count."""

import pytest

from shoptrail import settings
from shoptrail.sessions.events import views_until_purchase
from tests import builders
from tests.plan_text import NO_BROADCAST, get_physical_plan


@pytest.mark.parametrize("buying_only", [True, False])
def test_hot_session_adds_no_shuffle_for_other_views(spark, tiny_tasks, buying_only):
    hot_session_rows = [("guest", "S0", second, "Page1") for second in range(200)]
    logs = builders.make_staged_logs(spark, builders.EXAMPLE_VIEWS + hot_session_rows)
    with settings.overridden(spark, NO_BROADCAST):
        plan = get_physical_plan(views_until_purchase(*logs, buying_only))
    non_hot_branch = plan.split("Scan")[0]
    assert "LeftAnti" in non_hot_branch
    assert non_hot_branch.count("Exchange hashpartitioning") == 1
