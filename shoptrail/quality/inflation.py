"""Measure how much duplicates from retried loads inflate the published metrics."""

from pyspark.sql import DataFrame

from shoptrail.plans.maintenance import find_retried_loads, drop_superseded_loads
from shoptrail.reports.pages import page_popularity
from shoptrail.reports.purchases import transactions_per_page
from shoptrail.schema import TRANS, VIEWS
from shoptrail.scratch import materialize


def _page_metrics(views: DataFrame, trans: DataFrame) -> DataFrame:
    attributed_counts = transactions_per_page(views, trans)
    return page_popularity(views).join(attributed_counts, "page", "left").fillna(0)


def retry_inflation(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Compare each page's views, rank and attributed transactions with and without duplicate loads.

    Columns prefixed with ``repaired_`` exclude superseded loads. Loading a nightly batch twice
    doubles its view counts. Attribution counts view-transaction pairs, so it quadruples if both
    logs were retried. This read-only report shows whether deduplicating staging is worthwhile.
    """
    deduplicated_logs = [
        drop_superseded_loads(df, materialize(find_retried_loads(df, log)))
        for log, df in ((VIEWS, views), (TRANS, trans))
    ]
    repaired_metrics = _page_metrics(*deduplicated_logs)
    rename_map = {
        name: f"repaired_{name}" for name in repaired_metrics.columns if name != "page"
    }
    return _page_metrics(views, trans).join(
        repaired_metrics.withColumnsRenamed(rename_map), "page"
    )
