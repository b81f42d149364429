"""Session outlier scoring, used to prioritise fraud checks.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each session feature is
binned, and rarer bins contribute more to the score. The method needs no labels, handles heavy
tails, and identifies the feature that contributes most.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    map_from_arrays,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shoptrail.functions.numbers import zero_if_null, sum_if, sum_columns
from shoptrail.functions.pages import CHECKOUT, is_product
from shoptrail.schema import SESSION_KEY, TRANS
from shoptrail.scratch import materialize
from shoptrail.sessions.events import IDLE_SECONDS, views_with_next

# Shares computed from fewer views than this are too noisy and are excluded from the score.
_MIN_VIEWS_FOR_SHARES = 5


def session_behaviour_features(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Compute timing, page and purchase features for every session in either log.

    ``seconds_per_view`` excludes idle gaps, so that one bad timestamp does not mask a fast bot.
    """
    page, hits = col("page"), col("hits")
    gap = col("next.time") - col("time")
    view_stats = (
        views_with_next(views)
        .groupBy(*SESSION_KEY, "page")
        .agg(
            F.sum("copies").alias("hits"),
            F.min("time").alias("opened"),
            sum_if(gap <= IDLE_SECONDS, gap).alias("active_seconds"),
            count_if(gap > IDLE_SECONDS).alias("breaks"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum(hits).alias("view_count"),
            count("*").alias("distinct_pages"),
            sum_if(is_product(page), hits).alias("product_views"),
            sum_if(page == CHECKOUT, hits).alias("checkouts"),
            F.min("opened").alias("opened"),
            *sum_columns("active_seconds", "breaks"),
        )
    )
    trans_stats = trans.groupBy(*SESSION_KEY).agg(
        count("*").alias("trans_count"), F.min(TRANS.time).alias("bought_at")
    )
    view_count = col("view_count")
    trans_count = zero_if_null("trans_count")
    return view_stats.join(trans_stats, SESSION_KEY, "full").select(
        *SESSION_KEY,
        zero_if_null(view_count).alias("view_count"),
        try_divide("active_seconds", view_count - 1 - col("breaks")).alias(
            "seconds_per_view"
        ),
        (col("product_views") / view_count).alias("product_share"),
        (1 - col("distinct_pages") / view_count).alias("revisit_share"),
        trans_count.alias("trans_count"),
        greatest(trans_count - zero_if_null("checkouts"), lit(0)).alias(
            "trans_without_checkout"
        ),
        (col("bought_at") - col("opened")).alias("seconds_to_purchase"),
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin expression. Each has under 130 bins, regardless of data size."""

    def log2_bin(name: str) -> Column:
        return signum(name) * ceil(log2(F.abs(name) + 1))

    def share_bin(name: str) -> Column:
        return when(col("view_count") >= _MIN_VIEWS_FOR_SHARES, floor(col(name) * 10))

    bin_functions = {
        "view_count": log2_bin,
        "seconds_per_view": log2_bin,
        "product_share": share_bin,
        "revisit_share": share_bin,
        "trans_count": log2_bin,
        "trans_without_checkout": log2_bin,
        "seconds_to_purchase": log2_bin,
    }
    return {name: to_bin(name).cast("int") for name, to_bin in bin_functions.items()}


def unusual_session_scores(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``session_behaviour_features`` with an outlier ``score`` and its ``main_reason``.

    Each feature contributes log2(modal bin count / its bin count), or 0 if it does not apply.
    ``main_reason`` is the top contributor. A fully typical session scores 0 and has a null reason.
    """
    features = materialize(session_behaviour_features(views, trans))
    bins = _feature_bins()
    max_bin_count = F.max("count").over(Window.partitionBy("trait"))
    histograms = (
        features.withColumns(bins)
        .unpivot([], list(bins), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
        .select("trait", "bin", log2(max_bin_count / col("count")).alias("rarity"))
        .collect()
    )

    def score_feature(name: str) -> Column:
        rows = [row for row in histograms if row.trait == name]
        score_by_bin = map_from_arrays(
            lit([row.bin for row in rows]).cast("array<int>"),
            lit([row.rarity for row in rows]).cast("array<double>"),
        )
        return zero_if_null(try_element_at(score_by_bin, bins[name]))

    contributions = [
        struct(score_feature(name).alias("rarity"), lit(name).alias("trait"))
        for name in bins
    ]
    score = sum(col("parts")[index]["rarity"] for index in range(len(contributions)))
    return features.withColumn("parts", array(*contributions)).select(
        *features.columns,
        score.alias("score"),
        when(score > 0, array_max("parts")["trait"]).alias("main_reason"),
    )
