"""Product recommendations based on each user's department affinity.

A user is modelled as choosing a department in proportion to their view history, then a product in
proportion to its popularity there. A small shop-wide prior covers users with little history.
Candidates therefore come from the top of a few shared category rankings, and no user is ever
scored against the whole catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shoptrail import settings
from shoptrail.functions.pages import department, is_product
from shoptrail.operators.joins import lookup
from shoptrail.operators.rows import repeat_rows, union_by_name
from shoptrail.operators.slices import RunningAggregate, with_sliced_running_aggregates
from shoptrail.schema import VIEWS
from shoptrail.scratch import materialize

# The category containing every product. Department names have no slash, so it cannot collide.
_ROOT_CATEGORY = "/"

# Weight of the shop-wide prior in a user's affinities, as a pseudocount of viewed products.
PRIOR_WEIGHT = 2.0


def _explode_categories(products: DataFrame) -> DataFrame:
    categories = array(department(col("page")), lit(_ROOT_CATEGORY))
    return products.withColumn("shelf", explode(categories))


def _rank_products_by_category(viewed_products: DataFrame) -> DataFrame:
    """Return ``shelf, position, page, share``, ranked by descending viewer share per category."""
    viewers = col("count")
    page_hash = shiftrightunsigned(xxhash64("page"), 32)
    # Break viewer count ties by hash, spreading them over one slice per shuffle partition.
    num_slices = settings.shuffle_partitions(viewed_products.sparkSession)
    slice_key = -viewers * num_slices + shiftright(page_hash * num_slices, 32)
    ranked = with_sliced_running_aggregates(
        _explode_categories(viewed_products.groupBy("page").count()).withColumns(
            {"demand": slice_key, "lot": page_hash}
        ),
        ["shelf"],
        ["demand", "lot", "page"],
        width=1,
        position=RunningAggregate(F.sum, lit(1)),
        up_to_here=RunningAggregate(F.sum, viewers),
        from_here=RunningAggregate(F.sum, viewers, backward=True),
    )
    share = viewers / (col("up_to_here") + col("from_here") - viewers)
    return ranked.select("shelf", "position", "page", share.alias("share"))


def page_recommendations(views: DataFrame, cutoff: int, slots: int = 10) -> DataFrame:
    """Return ``user_id, slot, page, score`` for the top products that each user has not viewed.

    Only views before ``cutoff`` are used. Each category's ranking is read to a depth of ``slots``
    plus the number of products the user viewed in it. That always yields enough candidates, so
    slots stay empty only when the catalogue is exhausted.
    """
    viewed_products = materialize(
        views.filter((col(VIEWS.time) < cutoff) & is_product(col("page")))
        .select("user_id", "page")
        .distinct()
    )
    affinities = materialize(
        _explode_categories(viewed_products).groupBy("user_id", "shelf").count()
    )
    candidate_ranks = repeat_rows(affinities, col("count") + slots, number="position")
    weight = when(col("shelf") == _ROOT_CATEGORY, PRIOR_WEIGHT).otherwise(col("count"))
    candidates = lookup(
        candidate_ranks,
        materialize(_rank_products_by_category(viewed_products)),
        ["shelf", "position"],
    ).select("user_id", "page", (weight * col("share")).alias("score"))

    slot = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "page")
    )
    return (
        union_by_name([candidates, viewed_products])
        .groupBy("user_id", "page")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("viewed"),
        )
        .filter(~col("viewed"))
        .select("user_id", slot.alias("slot"), "page", "score")
        .filter(col("slot") <= slots)
    )
