"""Frequent itemset and sequential pattern mining over sessions, for patterns of up to three pages.

Both miners use level-wise Apriori pruning (Agrawal and Srikant, 1994 and 1995): only frequent pages
can form a frequent pair, and only a frequent pair can extend to a frequent triple. Sessions are
first filtered to frequent pages. At 1% support, the number of frequent pages is at most 100 times
the average number of pages per session, which bounds the work for a session of any length.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from shoptrail.functions.time import to_long
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import union_by_name
from shoptrail.operators.timeline import Timelines
from shoptrail.reports.pages import users_per_page
from shoptrail.schema import SESSION_KEY, VIEWS
from shoptrail.scratch import materialize

MIN_SUPPORT = Fraction(1, 100)


class _Vocabulary(NamedTuple):
    """Frequent pages, with ``item`` IDs assigned in page order, and the support threshold."""

    pages: DataFrame
    sessions: int
    min_sessions: int

    @classmethod
    def of(cls, views: DataFrame, min_support: Fraction) -> "_Vocabulary":
        total_sessions = views.select(*SESSION_KEY).distinct().count()
        min_sessions = math.ceil(min_support * total_sessions)
        frequent_pages = (
            users_per_page(views)
            .withColumnRenamed("user_per_page_count", "session_count")
            .filter(col("session_count") >= min_sessions)
            .withColumn("item", row_number().over(Window.orderBy("page")))
        )
        return cls(materialize(frequent_pages), total_sessions, min_sessions)

    def encode(self, views: DataFrame) -> DataFrame:
        """``user_id, session_id, item, time``: the views of frequent pages."""
        return views.join(self.pages, "page").select(
            *SESSION_KEY, "item", to_long(VIEWS.time).alias("time")
        )

    def frequent(self, occurrences: DataFrame, *item_cols: str) -> DataFrame:
        """Return the patterns that meet minimum support, given one row per session and pattern."""
        counts = occurrences.groupBy(*item_cols).agg(count("*").alias("session_count"))
        return counts.filter(col("session_count") >= self.min_sessions)

    def decode(self, patterns: DataFrame, *item_cols: str) -> DataFrame:
        """Map item IDs back to pages and return ``pages, session_count``."""
        for item_col in item_cols:
            page_lookup = self.pages.select("item", "page").toDF(
                item_col, f"{item_col}_page"
            )
            patterns = patterns.join(page_lookup, item_col)
        pages = array(*[f"{item_col}_page" for item_col in item_cols])
        return patterns.select(pages.alias("pages"), "session_count")


def _basket_items_after(position_col: str) -> Column:
    return F.slice("basket", col(position_col) + 2, size("basket"))


def frequent_page_sets(
    views: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return sorted frequent itemsets of up to three pages as ``pages, session_count, support``."""
    vocabulary = _Vocabulary.of(views, min_support)
    baskets = materialize(
        vocabulary.encode(views)
        .groupBy(*SESSION_KEY)
        .agg(sort_array(collect_set("item")).alias("basket"))
        .filter(size("basket") > 1)
        .select("basket")
    )
    candidate_pairs = baskets.select(
        "*", posexplode("basket").alias("a_at", "a")
    ).select("*", posexplode(_basket_items_after("a_at")).alias("skipped", "b"))
    pairs = materialize(vocabulary.frequent(candidate_pairs, "a", "b"))
    candidate_triples = (
        candidate_pairs.join(pairs, ["a", "b"], "semi")
        .withColumn("b_at", col("a_at") + col("skipped") + 1)
        .select("a", "b", explode(_basket_items_after("b_at")).alias("c"))
    )
    triples = vocabulary.frequent(candidate_triples, "a", "b", "c")
    return union_by_name(
        [
            vocabulary.pages.select(array("page").alias("pages"), "session_count"),
            vocabulary.decode(pairs, "a", "b"),
            vocabulary.decode(triples, "a", "b", "c"),
        ]
    ).withColumn("support", col("session_count") / vocabulary.sessions)


def page_association_rules(
    views: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return ``antecedent`` -> ``consequent`` association rules with their confidence and lift.

    Each page in a frequent itemset of two or three pages is the consequent of one rule.
    """
    itemsets = materialize(frequent_page_sets(views, min_support))
    rules = (
        itemsets.filter(size("pages") > 1)
        .select("pages", "session_count", explode("pages").alias("consequent"))
        .withColumn("antecedent", array_remove("pages", col("consequent")))
    )
    antecedents = itemsets.select(
        col("pages").alias("antecedent"), col("session_count").alias("antecedent_count")
    )
    consequents = itemsets.filter(size("pages") == 1).select(
        col("pages")[0].alias("consequent"), "support"
    )
    confidence = col("session_count") / col("antecedent_count")
    return (
        rules.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "session_count",
            confidence.alias("confidence"),
            (confidence / col("support")).alias("lift"),
        )
    )


def frequent_page_sequences(
    views: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return frequent sequences of two or three pages viewed at strictly increasing times.

    The views need not be consecutive, and a page may repeat. A session contains ``b, c`` if its
    first ``b`` is before its last ``c``. It contains ``a, b, c`` if its first ``a`` is before the
    latest ``b`` that precedes the last ``c``.
    """
    vocabulary = _Vocabulary.of(views, min_support)
    encoded = vocabulary.encode(views)
    spans = materialize(
        encoded.groupBy(*SESSION_KEY, "item")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .groupBy(*SESSION_KEY)
        .agg(collect_list(struct("item", "first", "last")).alias("spans"))
    )

    def explode_spans(df: DataFrame, item: str) -> DataFrame:
        return df.select(
            "*", inline("spans").alias(item, f"first_{item}", f"last_{item}")
        )

    candidate_pairs = explode_spans(explode_spans(spans, "b"), "c").filter(
        "first_b < last_c"
    )
    pairs = materialize(vocabulary.frequent(candidate_pairs, "b", "c"))

    hot_keys = HotKeys.find(views, SESSION_KEY)
    middle_views = (
        Timelines.of(
            encoded.withColumnRenamed("item", "b").join(pairs, "b", "semi"),
            hot_keys,
            ["time"],
        )
        .with_copies()
        .by("b")
        .with_next("time")
    )
    suffixes = (
        explode_spans(hot_keys.join(middle_views.rows, spans), "c")
        .filter("time < last_c AND (next IS NULL OR next.time >= last_c)")
        .join(pairs, ["b", "c"], "semi")
    )
    triples = vocabulary.frequent(
        explode_spans(suffixes, "a").filter("first_a < time"), "a", "b", "c"
    )
    sequences = union_by_name(
        [vocabulary.decode(pairs, "b", "c"), vocabulary.decode(triples, "a", "b", "c")]
    )
    return sequences.select(
        col("pages").alias("page_sequence"),
        "session_count",
        (col("session_count") / vocabulary.sessions).alias("support"),
    )
