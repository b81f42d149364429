"""Compare the credit each page receives under different attribution rules."""

from pyspark.sql import DataFrame

from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.rows import union_by_name
from shoptrail.purchases.preceding_page import transaction_preceding_page
from shoptrail.reports.nearest import transactions_per_nearest_page
from shoptrail.reports.purchases import transactions_per_page


def compare_attribution_rules(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``page, last_page, nearest_page, preceding_page`` for pages credited by any rule.

    The published rule credits a session's last page even if it was viewed after the purchase, which
    favours pages such as the order confirmation. The nearest page is also chosen once per session,
    whereas the preceding page is chosen per transaction.
    """
    preceding_pages = transaction_preceding_page(views, trans).dropna(subset="page")
    counts_by_rule = {
        "last_page": transactions_per_page(views, trans),
        "nearest_page": transactions_per_nearest_page(views, trans),
        "preceding_page": preceding_pages.groupBy("page").count(),
    }
    all_counts = union_by_name(
        counts.toDF("page", rule) for rule, counts in counts_by_rule.items()
    )
    return all_counts.groupBy("page").agg(*sum_columns(*counts_by_rule)).fillna(0)
