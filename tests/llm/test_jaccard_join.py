"""Tests that the grouped prefix-filter join matches a brute-force all-pairs comparison."""

import itertools
import random
import re

import pytest

from shoptrail import settings
from shoptrail.llm import jaccard_join, tables
from shoptrail.llm.shingles import JaccardRule
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, prose


def shingles(text, shingle_size=5):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    return frozenset(b" ".join(tokens[i : i + shingle_size]) for i in starts)


def brute_force_links(sets, threshold_percent=80):
    links = []
    for left_id, right_id in itertools.combinations(sorted(sets), 2):
        overlap = len(sets[left_id] & sets[right_id])
        union = len(sets[left_id]) + len(sets[right_id]) - overlap
        if overlap and 100 * overlap >= threshold_percent * union:
            links.append((left_id, right_id, overlap, union))
    return links


def brute_force_clusters(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    labels = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id, *_ in brute_force_links(sets):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets)


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def near_duplicate_rows():
    """Build near-duplicates around the threshold, a transitive chain, and shared passages."""
    rng, texts = random.Random(1), []
    for seed in range(6):
        words = prose(seed, 40 + 30 * seed).split()
        texts += [
            apply_random_edits(words[rng.randrange(6) :], rng, rng.randrange(4))
            for _ in range(25)
        ]
    chain_words = prose(7, 400).split()
    unique_words = [f"w{i}" for i in range(104)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]).upper(),
        " ".join(unique_words[21:]),
    ]
    texts += [f"{prose(8, 60)} {prose(100 + seed, seed)}" for seed in range(30)]
    texts += [
        "two words",
        "TWO\twords ",
        "two words more",
        "É",
        "é",
        *["again and again"] * 12,
    ]
    return [*zip(rng.sample(range(1000, 9000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "small_rows", ["500000", "0"], ids=["small tables", "large tables"]
)
def test_clusters_match_brute_force(spark, small_rows):
    rows = near_duplicate_rows()
    with settings.overridden(spark, {tables.SMALL_TABLE_ROWS: small_rows}):
        clusters = jaccard_join.near_duplicate_classes(documents(spark, rows))
        assert to_sorted_tuples(clusters.drop("set_id")) == brute_force_clusters(rows)


def test_similar_pairs_match_brute_force_on_distinct_sets_with_custom_rule(spark):
    rows = near_duplicate_rows()
    links, membership = jaccard_join.similar_pairs(
        documents(spark, rows), JaccardRule(3, 60)
    )
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows if doc_id is not None}
    min_ids = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    assert to_sorted_tuples(links) == brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in min_ids.items()}, 60
    )
    assert to_sorted_tuples(membership) == sorted(
        (doc_id, len(shingle_set), min_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    )


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    original_verify = jaccard_join._GroupedSets.verified
    counts = []

    def count_and_verify(sets, candidates):
        counts.append(candidates.count())
        return original_verify(sets, candidates)

    monkeypatch.setattr(jaccard_join._GroupedSets, "verified", count_and_verify)
    return counts


def test_large_near_duplicate_cluster_avoids_quadratic_verification(
    spark, verified_pairs
):
    """With two edits each, the near-duplicates match the original but rarely each other."""
    rng = random.Random(2)
    words = prose(3, 130).split()
    rows = [
        (doc_id, apply_random_edits(words, rng, 2 * (doc_id != 777)))
        for doc_id in range(1500)
    ]
    deduplicated = jaccard_join.drop_near_duplicates(documents(spark, rows))
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert sum(verified_pairs) < 4 * len(rows)


def test_bitmap_filter_prunes_below_threshold_pairs_when_original_is_absent(
    spark, verified_pairs
):
    rng = random.Random(2)
    words = prose(3, 150).split()
    rows = [(doc_id, apply_random_edits(words, rng, 3)) for doc_id in range(400)]
    clusters = jaccard_join.near_duplicate_classes(documents(spark, rows))
    assert to_sorted_tuples(clusters.drop("set_id")) == brute_force_clusters(rows)
    assert sum(verified_pairs) < 10 * len(rows)


def test_connected_components_merge_chain_across_partitions(spark, monkeypatch):
    find_components = jaccard_join._components_in_task

    def find_components_in_single_partition(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 10:
            raise ValueError("A task got the links of several partitions.")
        return find_components(batches)

    monkeypatch.setattr(
        jaccard_join, "_components_in_task", find_components_in_single_partition
    )
    chain = spark.range(0, 40, 1, 4).selectExpr(
        "id * 7 % 40 left_id", "id * 7 % 40 + 1 right_id"
    )
    labels = jaccard_join._label_components(tables.Counted(chain, 40))
    assert to_sorted_tuples(labels.rows) == [(doc_id, 0) for doc_id in range(41)]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.near_duplicate_classes(documents(spark, [])).collect() == []
