"""Community detection on the page transition graph.

Pages are clustered with the Louvain method (Blondel et al., 2008): nodes move to the neighbouring
community with the largest modularity gain, then each community is collapsed into a node and the
process repeats. Modularity discounts the transitions expected from a page's traffic alone, which
prevents hubs such as the home page from merging the whole shop into one community.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import sum_if
from shoptrail.navigation.transitions import page_links
from shoptrail.operators.components import add_reverse_edges, relabel
from shoptrail.operators.joins import HotKeys, lookup, repeated_lookup
from shoptrail.operators.rows import union_by_name
from shoptrail.reports.pages import page_hits
from shoptrail.scratch import materialize, materialize_counted, materialize_with_metrics

# Gains in modularity below this are not worth another pass over the edges.
TOLERANCE = 0.005

# Low-traffic pages barely affect modularity, so iteration also continues while at least this
# fraction of nodes has a move probability of 1.
MAX_MISPLACED = 0.05

# Nodes move simultaneously, so many marginal moves into one community can cancel out their gains.
# A node's move probability is therefore this factor times its gain over its share of edge weight.
MOVE_RATE = 3.0

_NEGLIGIBLE_NODE_FRACTION = 0.001


class _CommunityAssignment(NamedTuple):
    """A community assignment and its convergence metrics.

    ``nodes`` holds each node's current ``label``, best candidate label (``better``), modularity
    ``gain`` and move probability (``urge``).
    """

    nodes: DataFrame
    modularity: float
    promised_gain: float
    misplaced_share: float
    likely_movers: float
    keenest_node: str

    @property
    def is_settled(self) -> bool:
        return self.promised_gain < TOLERANCE and self.misplaced_share < MAX_MISPLACED


def _score_assignment(labelled_edges: DataFrame, total: int) -> _CommunityAssignment:
    """Score a community assignment from edges joined to their neighbour's community."""
    is_self_loop = col("node") == col("neighbour")
    strength = col("strength")
    candidates = labelled_edges.groupBy("node", "strength", "label", "volume").agg(
        sum_if(~is_self_loop, "weight").alias("weight"),
        sum_if(is_self_loop, "weight").alias("loop"),
        bool_or(is_self_loop).alias("is_own"),
    )
    is_own = col("is_own")
    volume_without_node = col("volume") - when(is_own, strength).otherwise(0)
    score = (col("weight") - strength / total * volume_without_node) / total
    # Only move towards heavier communities, so that a hub does not follow one of its leaf nodes.
    is_heavier = (col("volume") > strength) | (
        (col("volume") == strength) & (col("label") < col("node"))
    )
    nodes, metrics = materialize_with_metrics(
        candidates.filter(is_own | is_heavier)
        .groupBy("node", "strength")
        .agg(
            F.max(when(is_own, col("label"))).alias("label"),
            F.max(struct(score, is_own, "label"))["label"].alias("better"),
            sum_if(is_own, score + col("loop") / total - (strength / total) ** 2).alias(
                "quality"
            ),
            (2 * (F.max(score) - sum_if(is_own, score))).alias("gain"),
        )
        .withColumn(
            "urge", least(lit(1.0), MOVE_RATE * col("gain") * total / strength)
        ),
        modularity=F.sum("quality"),
        promised_gain=F.sum("gain"),
        misplaced_share=avg(floor("urge")),
        likely_movers=F.sum("urge"),
        keenest_node=F.max(struct("gain", "node"))["node"],
    )
    return _CommunityAssignment(nodes, **metrics)


def _divide(
    edges: DataFrame, edge_count: int, hubs: HotKeys
) -> tuple[_CommunityAssignment, float]:
    """Run the local-moving phase to convergence and return the assignment and modularity gain.

    If a pass fails to improve modularity, move probabilities are halved. The highest-gain node
    always moves, and moving it alone always helps, which guarantees progress every few passes.
    """
    strengths, graph_metrics = materialize_with_metrics(
        edges.groupBy("node").agg(F.sum("weight").alias("strength")),
        nodes=count("*"),
        weight=F.sum("strength"),
    )
    self_loops = strengths.withColumns({"neighbour": col("node"), "weight": lit(0)})
    weighted_edges = union_by_name([hubs.join(edges, strengths), self_loops])

    with repeated_lookup(weighted_edges, ["neighbour"], edge_count) as join_edges:

        def evaluate_labels(nodes: DataFrame) -> _CommunityAssignment:
            volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
            members = nodes.select(col("node").alias("neighbour"), "label")
            hot_labels = HotKeys.find(members, ["label"], graph_metrics["nodes"])
            return _score_assignment(
                join_edges(hot_labels.join(members, volumes)), graph_metrics["weight"]
            )

        best = initial = evaluate_labels(strengths.withColumn("label", col("node")))
        move_scale = 1.0
        for iteration in itertools.count():
            random_draw = pmod(xxhash64(lit(iteration), "node"), lit(1 << 40)) / (
                1 << 40
            )
            should_move = (random_draw < move_scale * col("urge")) | (
                col("node") == best.keenest_node
            )
            new_label = when(should_move, col("better")).otherwise(col("label"))
            candidate = evaluate_labels(best.nodes.withColumn("label", new_label))
            if candidate.modularity > best.modularity:
                best, move_scale = candidate, min(1.0, 1.5 * move_scale)
            elif move_scale * best.likely_movers < _NEGLIGIBLE_NODE_FRACTION:
                # Any remaining gain is within floating-point rounding error.
                break
            else:
                move_scale /= 2
            if best.is_settled:
                break
    return best, best.modularity - initial.modularity


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _propagate_merged_labels(labels: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Map each node's label to the community it was merged into at the next level."""
    joined = lookup(labels, merged_labels.toDF("label", "merged"), ["label"])
    return materialize(joined.select("node", col("merged").alias("label")))


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for ``node, neighbour, weight`` edges listed in both directions."""
    edge_count = edges.count()
    if not edge_count:
        return edges.select("node", col("node").alias("label"))

    labels = None
    while True:
        hubs = HotKeys.find(edges, ["node"], edge_count)
        assignment, gain = _divide(edges, edge_count, hubs)
        merged_labels = assignment.nodes.select("node", "label")
        labels = (
            merged_labels
            if labels is None
            else _propagate_merged_labels(labels, merged_labels)
        )
        if gain < TOLERANCE:
            return labels
        edges, edge_count = materialize_counted(
            _merge_parallel_edges(relabel(edges, merged_labels, hubs))
        )


def page_communities(views: DataFrame) -> DataFrame:
    """Return ``page, community, community_size, inside_share`` for every page.

    A community is named after its most viewed page. ``inside_share`` is the fraction of the page's
    inbound and outbound transitions that stay within its community. A page with no transitions
    forms a singleton community with a null share.
    """
    directed_edges = page_links(views).toDF("node", "neighbour", "weight")
    edges = materialize(_merge_parallel_edges(add_reverse_edges(directed_edges)))
    labels = find_communities(edges)
    internal_weight = sum_if(col("node") == col("neighbour"), "weight")
    shares = (
        relabel(
            edges.withColumn("page", col("node")), labels, HotKeys.find(edges, ["node"])
        )
        .groupBy("page")
        .agg((internal_weight / F.sum("weight")).alias("inside_share"))
    )
    members = materialize(
        page_hits(views)
        .join(labels.withColumnRenamed("node", "page"), "page", "left")
        .join(shares, "page", "left")
        .withColumn("label", coalesce("label", "page"))
    )
    communities = members.groupBy("label").agg(
        F.min(struct(-col("page_count"), "page"))["page"].alias("community"),
        count("*").alias("community_size"),
    )
    return lookup(members, communities, ["label"]).select(
        "page", "community", "community_size", "inside_share"
    )
