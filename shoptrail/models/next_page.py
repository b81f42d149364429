"""Predicting the page that a visitor opens next, so that it can be prefetched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from shoptrail import settings
from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.pages import department, page_kind
from shoptrail.operators.joins import HotKeys
from shoptrail.operators.rows import repeat_rows
from shoptrail.operators.slices import RunningAggregate
from shoptrail.operators.timeline import Timelines
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize, materialize_counted
from shoptrail.sessions.events import VIEW_ORDER, timed_views

# Backoff contexts, most specific first, each with the minimum transition count required of its
# most frequent next page. The department is the last one that the session has visited.
CONTEXTS = (
    (("page", "department"), 10),
    (("kind", "department"), 10),
    (("kind",), 1),
)
_CONTEXT = ("page", "kind", "department")


def _steps_with_context(views: DataFrame) -> DataFrame:
    """Return each step with its position in the session, its current context and the next page."""
    department_visit = when(col("department") != "", struct(*VIEW_ORDER, "department"))
    timelines = (
        Timelines.of(timed_views(views), HotKeys.find(views, SESSION_KEY), VIEW_ORDER)
        .with_copies(distinct=True)
        .with_next("page")
        .transform(
            lambda steps: steps.withColumn("department", department(col("page")))
        )
        .with_running(
            views_before=RunningAggregate(F.sum, col("copies"), exclusive=True),
            started=RunningAggregate(F.min, col("time")),
            browsing=RunningAggregate(F.max, department_visit),
        )
    )
    return timelines.rows.select(
        *SESSION_KEY,
        "started",
        zero_if_null("views_before").alias("views_before"),
        "copies",
        "page",
        page_kind(col("page")).alias("kind"),
        coalesce("browsing.department", lit("")).alias("department"),
        col("next.page").alias("next_page"),
    )


def _most_frequent_next_pages(
    moves: DataFrame, context: Sequence[str], min_count: int
) -> DataFrame:
    """Return each context's most frequent next page as ``favourite``, breaking ties by page."""
    return (
        moves.groupBy(*context, "next_page")
        .agg(F.sum("count").alias("count"))
        .filter(col("next_page").isNotNull() & (col("count") >= min_count))
        .groupBy(*context)
        .agg(F.min(struct(-col("count"), "next_page"))["next_page"].alias("favourite"))
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions by context and next page."""
    transition = struct(
        col("next_page").alias("to"), lit(1).cast("long").alias("count")
    )
    self_loops = struct(col("page").alias("to"), (col("copies") - 1).alias("count"))
    return (
        steps.select(*_CONTEXT, inline(array(transition, self_loops)))
        .filter("count > 0")
        .groupBy(*_CONTEXT, col("to").alias("next_page"))
        .agg(F.sum("count").alias("count"))
    )


def _predict_pages(steps: DataFrame, moves: DataFrame) -> DataFrame:
    """Return a nullable ``predicted_page`` for each distinct page and department in ``steps``."""
    contexts, context_count = materialize_counted(steps.select(*_CONTEXT).distinct())
    predictions = contexts.withColumn("predicted_page", lit(None).cast("string"))
    for context, min_count in CONTEXTS:
        predictions = (
            HotKeys.find(contexts, context, context_count)
            .join(
                predictions,
                _most_frequent_next_pages(moves, context, min_count),
                "left",
            )
            .withColumn("predicted_page", coalesce("predicted_page", "favourite"))
            .drop("favourite")
        )
    return predictions.drop("kind")


def next_page_prediction(views: DataFrame, cutoff: int) -> DataFrame:
    """Return ``predicted_page`` for every non-final view in sessions from ``cutoff`` on.

    The model backs off through ``CONTEXTS`` and finally to the most viewed page. Duplicate rows
    are counted: each copy is one transition, and all but the last are self-transitions.
    """
    before_cutoff = col("started") < cutoff
    with settings.size_tasks_by_rows(views.sparkSession, views.count()):
        steps = materialize(_steps_with_context(views))
        transitions = materialize(_count_transitions(steps.filter(before_cutoff)))
        test_df = steps.filter(~before_cutoff)
        traffic = transitions.groupBy("page").agg(F.sum("count").alias("views"))
        most_viewed = traffic.orderBy(desc("views"), "page").first()
        hot_keys = HotKeys.find(test_df, ["page", "department"])
        # Shuffle hash join: each task hashes its predictions and streams the steps without a sort.
        predictions = hot_keys.copy(
            materialize(_predict_pages(test_df, transitions))
        ).hint("shuffle_hash")
        joined = hot_keys.deal(test_df.drop("kind", "started")).join(
            predictions, hot_keys.join_keys, "left"
        )
        predicted_steps = materialize(joined.drop("department", hot_keys.lane))

    copies = col("copies")
    copy_no = col("copy_no")
    transition_count = when(col("next_page").isNull(), copies - 1).otherwise(copies)
    return repeat_rows(predicted_steps, transition_count).select(
        *SESSION_KEY,
        (col("views_before") + copy_no).alias("view_no"),
        "page",
        when(copy_no < copies, col("page"))
        .otherwise(col("next_page"))
        .alias("next_page"),
        coalesce("predicted_page", lit(most_viewed and most_viewed.page)).alias(
            "predicted_page"
        ),
    )
