"""Exact Jaccard self-join on word shingles by grouped prefixes (Bouros, Ge and Mamoulis, 2012).

Sets with the same size and prefix pass or fail every filter together, so they are collapsed into
one group. Pairs of groups are filtered by prefix, length and position; those that remain are
expanded to their members, which are compared by bitmap and then verified on the whole sets.

For every function here: a document without words links with nothing, rows that share a ``doc_id``
are one document with the greatest of their texts, and rows without an id are left out.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    max_by,
    md5,
    posexplode,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from shoptrail.llm import shingles
from shoptrail.llm.blocks import Columns, select_id_and_text, map_batches
from shoptrail.llm.shingles import JaccardRule
from shoptrail.llm.tables import Counted, deduplicate_by_key
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import HotKeys, lookup, tiled_join
from shoptrail.scratch import materialize, materialize_counted


def _components_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    ends = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(one.columns) for one in batches)]
    )
    nodes, numbers = np.unique(ends, return_inverse=True)
    numbers = numbers.reshape(ends.shape)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[numbers])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
    yield [nodes, nodes[parent]]


def _label_components(links: Counted) -> Counted:
    """``doc_id, label`` for each linked document; the label is the least id that it reaches.

    Each task first contracts its own links to stars, which leaves fewer levels to join across them.
    """
    ends = links.rows.select("left_id", "right_id")
    stars = map_batches(ends, _components_in_task, "node long, neighbour long")
    labels = connected_components(stars)
    least = Counted.of(labels.groupBy("label").agg(F.min("node").alias("least")))
    return Counted.of(
        least.attach_to(labels).select("node", "least").toDF("doc_id", "label")
    )


def _collapse_duplicates(members: DataFrame, *keys: str) -> DataFrame:
    """One row per value of ``keys``: its least id as ``leader``, and what all members share."""
    common = [first(name).alias(name) for name in ("size", "shared", "prefix")]
    parity = when(count("*") == 1, first("parity")).alias("parity")
    return materialize(
        members.groupBy(*keys).agg(F.min("doc_id").alias("leader"), parity, *common)
    )


def _pack_into_struct(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The ``key``, and all other columns in one struct."""
    return rows.select(key, struct(*rows.drop(key).columns).alias(name))


def _explode_prefix_tokens(groups: DataFrame, *carried: str) -> DataFrame:
    """One row per prefix ``token``, with the one before it and the shingles from there on."""
    return groups.select("*", posexplode("prefix").alias("position", "token")).select(
        "token",
        "leader",
        "size",
        (col("shared") - col("position")).alias("rest"),
        get("prefix", col("position") - 1).alias("previous"),
        *carried,
    )


@dataclass(frozen=True)
class _GroupedSets:
    """The distinct shingle sets of a corpus, each under the least id that has it."""

    rule: JaccardRule
    # doc_id, size, set_id of every document.
    membership: DataFrame
    # doc_id, size, parity, shared, prefix, group of the distinct sets that have a prefix.
    members: DataFrame
    # doc_id, shingles of the members.
    contents: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, rule: JaccardRule) -> "_GroupedSets":
        docs = deduplicate_by_key(select_id_and_text(docs))
        census = shingles.compute_shingle_stats(docs, rule)
        copied = Counted.of(
            census.sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        sets = copied.attach_to(census.sets, "left")
        sets = sets.withColumn("set_id", coalesce("set_id", "doc_id"))
        distinct = sets.filter("doc_id = set_id").select("doc_id", "size", "parity")
        group = unhex(md5(to_json(struct("size", "prefix"))))
        members = shingles.compute_prefixes(docs, rule, census, distinct).withColumn(
            "group", group
        )
        members, member_count = materialize_counted(members)
        texts = Counted(members.select("doc_id"), member_count).restrict(docs)
        contents = materialize(shingles.with_shingles(texts, rule))
        return cls(rule, sets.select("doc_id", "size", "set_id"), members, contents)

    def _may_link(self, one: str, other: str) -> Column:
        """The length and position filters, for two entries of their first common token."""
        most = F.least(col(f"{one}.rest"), col(f"{other}.rest"))
        return self.rule.is_met(most, col(f"{one}.size"), col(f"{other}.size"))

    def _bitmaps_agree(self, one: str, other: str) -> Column:
        """Whether two sets may link for all that their bitmaps show, if both have one."""
        sizes = col(f"{one}.size"), col(f"{other}.size")
        apart = shingles.min_symmetric_difference(
            col(f"{one}.parity"), col(f"{other}.parity")
        )
        return self.rule.is_met((sum(sizes) - coalesce(apart, lit(0))) / 2, *sizes)

    def star_candidates(self) -> DataFrame:
        """A linear number of likely pairs: each member with its group's leader and hubs.

        The hub of a prefix token is the group with the fewest rarer shingles, which among near
        copies is the one closest to their original.
        """
        groups = _collapse_duplicates(self.members, "group")
        entries = _explode_prefix_tokens(groups, "group")
        hub = struct(
            (col("size") - col("rest")).alias("rarer"), "leader", "size", "rest"
        )
        hubs = Counted.of(
            entries.groupBy("token")
            .agg(F.min(hub).alias("hub"), count("*").alias("groups"))
            .filter("groups > 1")
            .drop("groups")
        )
        group_pairs = (
            hubs.attach_to(_pack_into_struct(entries, "token", "own"))
            .filter(self._may_link("own", "hub"))
            .select("own.group", "hub.leader")
        )
        partners = Counted.of(
            groups.select("group", "leader").union(group_pairs).distinct()
        )
        return partners.attach_to(self.members.select("group", "doc_id")).select(
            "doc_id", "leader"
        )

    def candidates_across(self, labelled: DataFrame) -> DataFrame:
        """Every pair of members under different labels that passes the filters.

        A cell is the part of a group under one label. Only cells outside a token's most common
        label look for partners, so a large class is never paired with itself.
        """
        cells = _collapse_duplicates(labelled, "group", "label")
        entries = _explode_prefix_tokens(cells, "label", "parity")
        contested = Counted.of(
            entries.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(max_by("label", "count").alias("main"), count("*").alias("labels"))
            .filter("labels > 1")
            .drop("labels")
        )
        entries = materialize(contested.attach_to(entries))
        outsiders = _pack_into_struct(entries.filter("label != main"), "token", "one")
        cell_pairs, pair_count = materialize_counted(
            tiled_join(
                outsiders, _pack_into_struct(entries, "token", "other"), ["token"]
            )
            .filter("other.label = other.main OR one.label < other.label")
            # Two cells that also share the token before have met there already.
            .filter("one.previous IS NULL OR NOT one.previous <=> other.previous")
            .filter(
                self._may_link("one", "other") & self._bitmaps_agree("one", "other")
            )
            .select(col("one.leader").alias("one"), col("other.leader").alias("other"))
            .distinct()
        )
        if not pair_count:
            return cell_pairs

        led = lookup(
            labelled, cells.select("group", "label", "leader"), ["group", "label"]
        )
        members = materialize(
            led.select("leader", struct("doc_id", "size", "parity").alias("own"))
        )
        half = materialize(tiled_join(cell_pairs, members.toDF("one", "left"), ["one"]))
        return (
            tiled_join(half, members.toDF("other", "right"), ["other"])
            .filter(self._bitmaps_agree("left", "right"))
            .select("left.doc_id", "right.doc_id")
        )

    def verified(self, candidates: DataFrame) -> Counted:
        """The pairs of ids that do link: ``left_id, right_id, n_shared, n_union``."""
        ends = "left_id", "right_id"
        ordered = (
            candidates.toDF(*ends).select(F.least(*ends), greatest(*ends)).toDF(*ends)
        )
        pairs, pair_count = materialize_counted(
            ordered.filter("left_id != right_id").distinct()
        )
        needed = Counted.of(
            pairs.select(explode(array(*ends)).alias("doc_id")).distinct()
        )
        sets = needed.restrict(self.contents)

        shared = (
            size(array_intersect("left_set", "right_set"))
            .cast("long")
            .alias("n_shared")
        )
        sizes = [
            size(f"{side}_set").cast("long").alias(side) for side in ("left", "right")
        ]
        both = pairs
        for side in ("left", "right"):
            hubs = HotKeys.find(pairs, [f"{side}_id"], pair_count)
            both = hubs.join(both, sets.toDF(f"{side}_id", f"{side}_set"))
        # As a generator, the intersection is computed once instead of again inside the filter.
        measured = both.select(*ends, inline(array(struct(shared, *sizes))))
        shared = col("n_shared")
        left = col("left")
        right = col("right")
        links = measured.filter(self.rule.is_met(shared, left, right))
        return Counted.of(
            links.select(*ends, shared, (left + right - shared).alias("n_union"))
        )


def similar_pairs(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Every link between distinct shingle sets, and which documents have which set.

    The links are ``left_id < right_id, n_shared, n_union``, where an id is the least of the
    documents with that set. The membership is ``doc_id, n_shingles, set_id``. A thousand near
    copies have half a million links; ``near_duplicate_classes`` avoids listing those.
    """
    sets = _GroupedSets.of(docs, rule)
    apart = sets.members.withColumn("label", col("doc_id"))
    links = sets.verified(sets.candidates_across(apart))
    return links.rows, sets.membership.withColumnRenamed("size", "n_shingles")


def near_duplicate_classes(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """``doc_id, n_shingles, component_id, set_id`` for every document.

    ``component_id`` is the least id that links reach, and ``set_id`` the least with the same set.
    Likely pairs are verified first, which joins most near copies at linear cost. Then every
    candidate between different classes is verified, so no link that could matter is missed.
    """
    sets = _GroupedSets.of(docs, rule)
    links = sets.verified(sets.star_candidates())
    labels = _label_components(links)

    labelled = labels.attach_to(sets.members, "left")
    labelled = labelled.withColumn("label", coalesce("label", "doc_id"))
    bridges = sets.verified(sets.candidates_across(labelled))
    if bridges.count:
        labels = _label_components(
            Counted(links.rows.union(bridges.rows), links.count + bridges.count)
        )

    return (
        labels.renamed("set_id", "label")
        .attach_to(sets.membership, "left")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("label", "set_id").alias("component_id"),
            "set_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the least id of their class."""
    docs = deduplicate_by_key(docs)
    copies = (
        near_duplicate_classes(docs, rule)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    whole = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return Counted.of(copies).restrict(whole, "anti").select("row.*")
