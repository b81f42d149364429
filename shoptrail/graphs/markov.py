"""Markov chain model of page navigation, with purchase and exit as absorbing states.

A session's path is its views up to its first transaction, or all of them if it has none. It ends
in a purchase or an exit accordingly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.propagation import propagate
from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize
from shoptrail.sessions.events import views_until_purchase

MAX_MOVES = 25


class PurchaseChain:
    """A Markov chain estimated from the paths of all sessions.

    For each page, ``pages`` holds its ``path_views``, the number of paths that begin there
    (``starts``) and the number that convert immediately after it (``purchases``).
    """

    def __init__(self, views: DataFrame, trans: DataFrame):
        steps = views_until_purchase(views, trans, buying_only=False)
        transition_counts = materialize(
            steps.groupBy("page", col("next.page").alias("next_page")).agg(
                count("*").alias("steps"),
                F.sum("copies").alias("path_views"),
                count_if("is_first").alias("starts"),
                count_if(col("next").isNull() & col("bought")).alias("purchases"),
            )
        )
        totals = sum_columns("steps", "path_views", "starts", "purchases")
        self.pages = materialize(transition_counts.groupBy("page").agg(*totals))

        page_transitions = transition_counts.filter(col("next_page").isNotNull())
        # Duplicates of a view count as transitions from its page to itself.
        self_loops = self.pages.filter("path_views > steps").withColumns(
            {"next_page": col("page"), "steps": col("path_views") - col("steps")}
        )
        # Reverse the edges: probabilities propagate backwards, from a page to its predecessor.
        self._links = union_by_name([page_transitions, self_loops]).select(
            col("next_page").alias("source"), col("page").alias("target"), "steps"
        )

    def chances(self, moves: int, scenarios: Mapping[str, str | None]) -> DataFrame:
        """Return ``pages`` with the purchase probability within ``moves`` steps for each scenario.

        ``scenarios`` maps each output column to the page treated as an immediate exit, if any.
        """

        def zero_if_removed(page_col: str, value: Column) -> dict[str, Column]:
            return {
                name: when(col(page_col) == lit(removed_page), 0.0).otherwise(value)
                for name, removed_page in scenarios.items()
            }

        # Propagate probability times views, so an edge needs only the view count of its source,
        # which is already the join key. Using the target's count would require another shuffle.
        direct_purchases = (
            self.pages.filter("purchases > 0")
            .withColumns(zero_if_removed("page", col("purchases")))
            .select(col("page").alias("node"), *scenarios)
        )
        weights = zero_if_removed("target", col("steps") / col("path_views"))
        source_views = self.pages.select(col("page").alias("source"), "path_views")
        expected_purchases = propagate(
            self._links,
            weights,
            direct_purchases,
            direct_purchases,
            moves - 1,
            source_views,
        )
        joined = self.pages.join(
            expected_purchases.withColumnRenamed("node", "page"), "page", "left"
        )
        probabilities = joined.withColumns(
            {name: col(name) / col("path_views") for name in scenarios}
        )
        return probabilities.fillna(0.0, list(scenarios))


def page_purchase_probability(
    views: DataFrame, trans: DataFrame, moves: int = MAX_MOVES
) -> DataFrame:
    """Return the probability of a purchase within ``moves`` steps of each page on a path."""
    probabilities = PurchaseChain(views, trans).chances(
        moves, {"purchase_probability": None}
    )
    return probabilities.select("page", "path_views", "purchase_probability")


def removal_effect_attribution(
    views: DataFrame, trans: DataFrame, top_n: int = 10, moves: int = MAX_MOVES
) -> DataFrame:
    """Return the share of conversions lost by removing each of the ``top_n`` most viewed pages.

    Start pages follow the observed distribution. All scenarios are computed in the same iterations.
    """
    chain = PurchaseChain(views, trans)
    top_pages = chain.pages.orderBy(desc("path_views"), "page").limit(top_n).collect()
    scenarios = {"base": None} | {
        f"without_{rank}": row.page for rank, row in enumerate(top_pages)
    }

    starts = col("starts")
    conversion_rates = chain.chances(moves, scenarios).agg(
        *[(F.sum(starts * col(name)) / F.sum(starts)).alias(name) for name in scenarios]
    )
    scenario_structs = [
        struct(
            lit(page).cast("string").alias("page"),
            col("base").alias("base_rate"),
            col(name).alias("rate_without"),
            (1 - try_divide(name, "base")).alias("removal_effect"),
        )
        for name, page in scenarios.items()
    ]
    return conversion_rates.select(inline(array(*scenario_structs))).filter(
        col("page").isNotNull()
    )
