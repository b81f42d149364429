"""PageRank and click depth on the page transition graph."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr

from shoptrail.functions.pages import HOME
from shoptrail.navigation.transitions import page_links, with_shares
from shoptrail.operators.joins import lookup, repeated_lookup
from shoptrail.operators.propagation import propagate
from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize, materialize_counted

# Page node ids are prefixed so that they cannot collide with the virtual pool node.
_PAGE, _POOL = "page ", "pool"

# Prune the edges into visited pages after this many BFS levels.
LEVELS_PER_PRUNING = 8


def page_importance(
    views: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``page, importance``: PageRank weighted by transitions between distinct pages.

    Scores sum to 1. A dangling node distributes its score over all pages. To avoid an edge to each
    page, a virtual node pools the dangling scores: it receives a copy of every contribution to a
    dangling node and redistributes the total in the next iteration.
    """

    def to_node_id(page_col: str) -> Column:
        return concat(lit(_PAGE), page_col)

    pages, page_count = materialize_counted(
        views.select(to_node_id("page").alias("node")).distinct()
    )
    uniform_share = 1 / max(page_count, 1)
    transitions = with_shares(page_links(views)).select(
        to_node_id("from_page").alias("source"),
        to_node_id("to_page").alias("node"),
        "share",
    )
    dangling_nodes, dangling_count = materialize_counted(
        pages.join(
            transitions.select(col("source").alias("node")).distinct(), "node", "anti"
        )
    )

    pool_node = views.sparkSession.range(1, numPartitions=1).select(
        lit(_POOL).alias("node"), lit(dangling_count * uniform_share).alias("share")
    )
    initial_shares = union_by_name(
        [pages.withColumn("share", lit(uniform_share)), pool_node]
    )
    edges = union_by_name(
        [
            transitions,
            lookup(transitions, dangling_nodes, ["node"], "semi").withColumn(
                "node", lit(_POOL)
            ),
            initial_shares.withColumn("source", lit(_POOL)),
        ]
    )
    share = col("share")
    scores = propagate(
        materialize(edges.withColumnRenamed("node", "target")),
        weights={"importance": damping * share},
        start=initial_shares.select("node", share.alias("importance")),
        constant=initial_shares.select(
            "node", ((1 - damping) * share).alias("importance")
        ),
        steps=iterations,
    )
    page = substr("node", lit(len(_PAGE) + 1))
    return scores.filter(col("node") != _POOL).select(page.alias("page"), "importance")


def _iter_bfs_frontiers(edges: DataFrame, frontier: DataFrame) -> Iterator[DataFrame]:
    """Yield the BFS levels after ``frontier``, materializing each once, until one is empty.

    Each level is anti-joined only against recent levels, because edges into older ones are pruned.
    """
    recent_frontiers = [frontier]
    while True:
        visited = union_by_name(recent_frontiers).select("page")
        edges, edge_count = materialize_counted(
            lookup(edges, visited, ["page"], "anti")
        )
        recent_frontiers = [frontier]
        with repeated_lookup(edges, ["via_page"], edge_count) as join_edges:
            for _ in range(LEVELS_PER_PRUNING):
                frontier, page_count = materialize_counted(
                    join_edges(
                        frontier.select("page", "depth").toDF("via_page", "depth")
                    )
                    .groupBy("page")
                    .agg(
                        (F.min("depth") + 1).alias("depth"),
                        F.min("via_page").alias("via_page"),
                    )
                    .join(union_by_name(recent_frontiers), "page", "anti")
                )
                if not page_count:
                    return
                recent_frontiers.append(frontier)
                yield frontier


def click_depth(views: DataFrame, origin: str = HOME) -> DataFrame:
    """Return ``page, depth, via_page``: shortest paths from ``origin`` over observed transitions.

    ``via_page`` is the lexicographically smallest predecessor on a shortest path. It and ``depth``
    are null for unreachable pages. The breadth-first search runs until it finds no new pages.
    """
    pages = materialize(views.select("page").distinct())
    edges = materialize(
        page_links(views).select("from_page", "to_page").toDF("via_page", "page")
    )
    initial_frontier = pages.filter(col("page") == origin).withColumns(
        {"depth": lit(0), "via_page": lit(None).cast("string")}
    )
    levels = [initial_frontier, *_iter_bfs_frontiers(edges, initial_frontier)]
    # Union pairwise to keep the query plan shallow, even for a deep search.
    while len(levels) > 1:
        levels = [union_by_name(levels[i : i + 2]) for i in range(0, len(levels), 2)]
    return pages.join(levels[0], "page", "left")
