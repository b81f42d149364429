"""Find pages with similar audiences without an all-pairs comparison.

Pairs are filtered in three stages. MinHash LSH generates candidates that match on two sampled
users. Theta sketches prune candidates that are clearly below the threshold. Shared users are then
counted exactly for the remaining pairs, so there are no false positives and few false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from shoptrail.operators.joins import HotKeys, lookup, tiled_join
from shoptrail.operators.ranking import build_rank_table
from shoptrail.operators.rows import union_by_name
from shoptrail.scratch import materialize

# With the default thresholds, the worst-case pair (3 shared users of 10) collides in a band with
# probability 1/15, giving 96% recall over 48 bands. For large audiences recall is at least 99%.
BANDS = 48

# Pages in larger buckets are paired only if they share one of their least active users.
BUCKET_SIZE_THRESHOLD = 32

# Sketches are exact up to 2^10 users. Beyond that, the similarity estimate has a standard error
# of about 0.02, so a pair is pruned only if it is three standard errors below the threshold.
SKETCH_PRECISION = 10
SKETCH_MARGIN = 0.06


def _band_hash(band: Column) -> Column:
    return xxhash64("user_hash", band)


def _build_lsh_buckets(hashed_df: DataFrame, min_users: int, bands: int) -> DataFrame:
    """Return the pages that share an LSH ``bucket``, with the bucket size as ``pages``.

    In each band, the bucket key is the page's minimum (``low``) and maximum (``high``) user hash,
    which always come from two different users. With standard MinHash, the guest account, which has
    viewed nearly every page, could determine a band's key and put all those pages in one bucket.
    """
    hashes = [_band_hash(lit(band)) for band in range(bands)]
    keys = array(
        *[struct(F.min(h).alias("low"), F.max(h).alias("high")) for h in hashes]
    )
    signatures = materialize(
        hashed_df.groupBy("page")
        .agg(count("*").alias("users"), keys.alias("keys"))
        .filter(col("users") >= min_users)
    )
    members = signatures.select(
        "page", "users", posexplode("keys").alias("band", "key")
    )
    members = members.withColumn("bucket", xxhash64("key"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("pages")).filter("pages > 1")
    )
    return materialize(lookup(members, shared_buckets, ["bucket"]))


def _split_oversized_buckets(
    buckets: DataFrame, hashed_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Split oversized buckets by their pages' least active users (prefix filtering).

    Very active accounts fill a bucket with otherwise unrelated pages. Each page's users are sorted
    by the number of pages they have viewed, and ``rest`` is the fraction of the audience in the
    suffix starting at a given user. The overlap of two pages lies within the suffix of their least
    active common user, so users whose suffix is too short can be dropped without losing a pair.
    """
    is_oversized = col("pages") > BUCKET_SIZE_THRESHOLD
    small_buckets = buckets.filter(~is_oversized).withColumn("rest", lit(1.0))
    oversized = buckets.filter(is_oversized)
    if oversized.isEmpty():
        return small_buckets
    audiences = materialize(
        lookup(hashed_df, oversized.select("page").distinct(), ["page"], "semi")
    )
    user_rarity = audiences.groupBy("user_hash").agg((-count("*")).alias("rarity"))
    audiences = materialize(lookup(audiences, user_rarity, ["user_hash"]))
    ranks = lookup(build_rank_table(audiences, "rarity", ["page"]), oversized, ["page"])
    suffix_ratio = (col("users") - col("rank") + 1) / col("users")
    prefix_ranks = ranks.withColumn("rest", suffix_ratio).filter(
        suffix_ratio >= min_similarity
    )
    sub_buckets = lookup(audiences, prefix_ranks, ["page", "rarity"]).select(
        xxhash64("bucket", "user_hash").alias("bucket"), "page", "users", "rest"
    )
    return union_by_name([small_buckets, materialize(sub_buckets)])


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def find_candidate_pairs(
    hashed_df: DataFrame, min_users: int, min_similarity: float, bands: int = BANDS
) -> DataFrame:
    """Return page pairs that share an LSH bucket and have similar audience sizes.

    Expects distinct ``page, user_hash`` rows. ``page_x`` is the page with the smaller audience.
    """
    buckets = _split_oversized_buckets(
        _build_lsh_buckets(hashed_df, min_users, bands), hashed_df, min_similarity
    )
    # The smaller audience needs a higher overlap ratio. The epsilon allows for rounding error.
    smaller_side = buckets.filter(
        col("rest") >= 2 * min_similarity / (1 + min_similarity) - 1e-12
    )
    x_df, y_df = (
        _add_column_suffix(
            df.select("bucket", "page", "users"), suffix, "page", "users"
        )
        for suffix, df in (("x", smaller_side), ("y", buckets))
    )
    return (
        tiled_join(x_df, y_df, ["bucket"])
        .filter("users_x < users_y OR (users_x = users_y AND page_x < page_y)")
        .filter(col("users_x") / col("users_y") >= min_similarity)
        .drop("bucket")
        .distinct()
    )


def _filter_by_estimated_similarity(
    pairs: DataFrame, hashed_df: DataFrame, min_similarity: float
) -> DataFrame:
    sketch = theta_sketch_agg("user_hash", SKETCH_PRECISION)
    sketches = materialize(hashed_df.groupBy("page").agg(sketch.alias("sketch")))
    joined_df = pairs
    for suffix in "xy":
        hot_keys = HotKeys.find(pairs, [f"page_{suffix}"])
        joined_df = hot_keys.join(
            joined_df, _add_column_suffix(sketches, suffix, "page", "sketch")
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_x", "sketch_y")
    )
    union_size = col("users_x") + col("users_y") - intersection_size
    meets_threshold = intersection_size >= (min_similarity - SKETCH_MARGIN) * union_size
    return joined_df.filter(meets_threshold).select(*pairs.columns)


def similar_pages(
    views: DataFrame,
    min_users: int = 5,
    min_similarity: float = 0.3,
    bands: int = BANDS,
) -> DataFrame:
    """Return ``page_a, page_b, shared_users, similarity`` for pages with overlapping audiences.

    Similarity is the Jaccard index of the two user sets, and each page needs at least ``min_users``
    users. Lower thresholds require more ``bands`` and must imply at least two shared users.
    """
    audiences = materialize(views.select("page", "user_id").distinct())
    hashed_df = audiences.select("page", xxhash64("user_id").alias("user_hash"))
    candidates = materialize(
        find_candidate_pairs(hashed_df, min_users, min_similarity, bands)
    )
    pairs = materialize(
        _filter_by_estimated_similarity(candidates, hashed_df, min_similarity)
    )

    overlap = col("shared_users")
    return (
        tiled_join(pairs, _add_column_suffix(audiences, "x", "page"), ["page_x"])
        .join(_add_column_suffix(audiences, "y", "page"), ["page_y", "user_id"])
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared_users"))
        .select(
            least("page_x", "page_y").alias("page_a"),
            greatest("page_x", "page_y").alias("page_b"),
            overlap,
            (overlap / (col("users_x") + col("users_y") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )
