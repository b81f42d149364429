"""Conversion funnel and path-to-purchase analysis for sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.pages import CART, CHECKOUT, is_product
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import with_rank
from shoptrail.schema import SESSION_KEY, VIEWS
from shoptrail.scratch import materialize, materialize_counted
from shoptrail.sessions.events import VIEW_ORDER, views_until_purchase
from shoptrail.sessions.summary import session_bounds

FUNNEL_STEPS = ("product", "cart", "checkout", "purchase")


def purchase_funnel(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Count sessions reaching each of ``FUNNEL_STEPS`` in order, with step conversion rates.

    Equal timestamps count as in order, and other events may occur between steps. Evaluating the
    funnel from both ends avoids a sort: a session converts if its first cart view after a product
    view is no later than its last checkout before a purchase.
    """
    product_sessions, product_session_count = materialize_counted(
        session_bounds(views.filter(is_product(col("page"))), trans)
        .filter("view_count > 0")
        .select(
            *SESSION_KEY,
            col("first_view_time").alias("first_product_time"),
            "last_trans_time"
        )
    )

    page, time = col("page"), col(VIEWS.time)
    first_cart = F.min(when((page == CART) & (time >= col("first_product_time")), time))
    last_checkout = F.max(when(page == CHECKOUT, time))
    last_converted_checkout = F.max(
        when((page == CHECKOUT) & (time <= col("last_trans_time")), time)
    )
    step_counts = (
        lookup(
            views.select(*VIEWS.fields).filter(page.isin(CART, CHECKOUT)),
            product_sessions,
            SESSION_KEY,
        )
        .groupBy(*SESSION_KEY)
        .agg(
            first_cart.isNotNull().alias("cart"),
            (first_cart <= last_checkout).alias("checkout"),
            (first_cart <= last_converted_checkout).alias("purchase"),
        )
        .agg(*[count_if(step).alias(step) for step in FUNNEL_STEPS[1:]])
        .withColumn("product", lit(product_session_count).cast("long"))
    )

    previous_counts = [lit(0), *map(col, FUNNEL_STEPS)]
    step_structs = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(step).alias("step_name"),
            col(step).alias("session_count"),
            try_divide(step, previous_counts[index]).alias("share_of_previous"),
        )
        for index, step in enumerate(FUNNEL_STEPS)
    ]
    return step_counts.select(inline(array(*step_structs)))


def top_purchase_paths(
    views: DataFrame, trans: DataFrame, length: int = 4, top: int = 100
) -> DataFrame:
    """Return the ``top`` most common paths to purchase, including ties.

    A path is the last ``length`` pages before a session's first purchase. Consecutive views of the
    same page count as one.
    """
    path_steps = views_until_purchase(views, trans, buying_only=True)
    latest_first_window = Window.partitionBy(*SESSION_KEY).orderBy(
        *map(desc, VIEW_ORDER)
    )
    # Spark applies the row_number limit within each partition before the shuffle.
    last_pages = (
        path_steps.filter(~col("next.page").eqNullSafe(col("page")))
        .select(
            *SESSION_KEY,
            *VIEW_ORDER,
            row_number().over(latest_first_window).alias("from_end")
        )
        .filter(col("from_end") <= length)
    )
    ordered_pages = sort_array(collect_list(struct(*VIEW_ORDER)))["page"]
    path_counts = (
        last_pages.groupBy(*SESSION_KEY)
        .agg(array_join(ordered_pages, " > ").alias("page_path"))
        .groupBy("page_path")
        .agg(count("*").alias("session_count"))
    )
    return with_rank(materialize(path_counts), "session_count", top=top)
