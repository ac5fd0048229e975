"""Set similarity self-joins that avoid comparing all pairs.

`approx_similar_sets` uses MinHash LSH banding (Broder, 1997), so dissimilar sets rarely become
candidates, however few distinct members there are. It misses a few pairs near the threshold.
A band determined only by frequent members puts a fixed fraction of all sets in one bucket. Sets in
such a hot bucket are paired only if they also share a rare member, as all similar sets do.

`similar_sets` is exact, but slows down when even the rarest members have many owners.
It uses prefix filtering: with each set sorted by ascending member frequency, two sets with enough
overlap must share members in their prefixes. Only those rare members are used as join keys, so
very frequent members do not generate candidates. This is the filter of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008), extended to require several shared members as
in Wang et al. (2012). It has no false negatives, and every candidate is verified on the full sets.

Each row holds at most a bounded chunk of a set, so sets of any size are handled without truncation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from playmart.functions.keys import set_fingerprint
from playmart.operators.joins import skew_join, with_group_aggregates
from playmart.operators.serial import with_group_row_number
from playmart.operators.sizing import estimate_task_count
from playmart.scratch import checkpoint_rows, checkpoint_with_metrics

# Prefix overlap required of a candidate pair, as a fraction of the smaller set's size.
# A higher value would prune more pairs, but would also join on more frequent members.
_PREFIX_OVERLAP_FRACTION = 0.1
# Tolerance that keeps floating-point error from rounding up an integer bound.
_EPSILON = 1e-6
HASHES_PER_BAND = 4
# Buckets up to this size generate all pairs. The limit affects the query plan, never the result.
ORDINARY_BUCKET = 16
_MEMBERS_PER_PIECE = 4096
_HASH_BYTES = 8


def approx_similar_sets(
    rows: DataFrame, threshold: float, min_size: int = 1, recall: float = 0.98
) -> DataFrame:
    """Approximate `similar_sets` using MinHash LSH.

    A pair at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. There are no false positives, and the returned overlap and similarity are exact.
    """
    members = rows.select("owner", "member").distinct()
    members_with_size = with_group_aggregates(
        members, ["owner"], count("*").alias("size")
    )
    set_members = checkpoint_rows(members_with_size.filter(col("size") >= min_size))
    candidates = find_lsh_candidates(set_members, threshold, recall).distinct()
    return _verify_candidates(candidates, set_members, threshold)


def find_lsh_candidates(
    set_members: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) that share an LSH bucket, with their set sizes.

    The result may contain duplicate pairs.
    """
    band_miss_prob = max(1 - threshold**HASHES_PER_BAND, _EPSILON)
    bucketed = checkpoint_rows(
        _lsh_buckets(set_members, math.ceil(math.log(1 - recall, band_miss_prob)))
    )
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(count("*").alias("sets")).filter("sets > 1")
    )
    collisions, metrics = checkpoint_with_metrics(
        skew_join(bucketed, bucket_sizes, ["bucket"]), most=F.max("sets")
    )
    is_hot_bucket = col("sets") > ORDINARY_BUCKET
    smaller = larger = collisions.filter(~is_hot_bucket).select(*bucketed.columns)
    if (metrics["most"] or 0) > ORDINARY_BUCKET:
        sub_buckets = _split_hot_buckets(
            collisions.filter(is_hot_bucket), set_members, threshold
        )
        short_prefixes = sub_buckets.filter(
            _is_in_prefix(2 * threshold / (1 + threshold))
        )
        smaller = smaller.union(short_prefixes.drop("position"))
        larger = larger.union(sub_buckets.drop("position"))
    join_sides = smaller.toDF("a", "size_a", "bucket"), larger.toDF(
        "b", "size_b", "bucket"
    )
    pairs = skew_join(*join_sides, ["bucket"]).filter("(size_a, a) < (size_b, b)")
    return pairs.filter(col("size_a") + _EPSILON >= threshold * col("size_b")).drop(
        "bucket"
    )


def _lsh_buckets(set_members: DataFrame, num_bands: int) -> DataFrame:
    """Return (`owner`, `size`, `bucket`) per set and band, where `bucket` hashes the band's MinHashes.

    Members are collected into chunks first, so only multi-chunk sets shuffle partial MinHashes.
    """
    chunk_id = pmod("digest", ceil(col("size") / _MEMBERS_PER_PIECE))
    num_partitions = estimate_task_count(
        set_members.sparkSession, set_members.count() * num_bands * _HASH_BYTES
    )
    chunks = checkpoint_rows(
        set_members.select("owner", "size", xxhash64("member").alias("digest"))
        .withColumn("piece", chunk_id)
        .repartition(num_partitions, "owner", "piece")
        .groupBy("owner", "size", "piece")
        .agg(collect_list("digest").alias("digests"))
    )

    def compute_minhash(hash_index: int) -> Column:
        return array_min(
            transform(
                "digests", lambda digest: xxhash64(digest, "band", lit(hash_index))
            )
        )

    minhash_cols = {
        f"least_{hash_index}": compute_minhash(hash_index)
        for hash_index in range(HASHES_PER_BAND)
    }
    banded = chunks.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    hashed = banded.withColumns(minhash_cols)
    is_single_chunk = col("size") <= _MEMBERS_PER_PIECE
    merged = (
        hashed.filter(~is_single_chunk)
        .groupBy("owner", "size", "band")
        .agg(*(F.min(name).alias(name) for name in minhash_cols))
    )
    single_chunk = hashed.filter(is_single_chunk).select(*merged.columns)
    return single_chunk.union(merged).select(
        "owner", "size", xxhash64(*minhash_cols).alias("bucket")
    )


def _is_in_prefix(min_overlap_fraction: float) -> Column:
    """Check whether a member is in the prefix that must contain the first shared member.

    Assumes the set shares at least `min_overlap_fraction` of its members.
    """
    return col("position") <= col("size") * (1 - min_overlap_fraction) + 1 + _EPSILON


def _split_hot_buckets(
    crowded: DataFrame, set_members: DataFrame, threshold: float
) -> DataFrame:
    """Replace each set's hot `bucket` with one sub-bucket per member of its prefix.

    Similar sets share at least a `threshold` fraction of either set's members, so they still
    collide. Buckets containing exactly the same sets, as duplicate sets produce, are deduplicated.
    """
    fingerprints = crowded.groupBy("bucket").agg(
        set_fingerprint("owner").alias("content")
    )
    distinct_buckets = fingerprints.groupBy("content").agg(
        F.min("bucket").alias("bucket")
    )
    owner_buckets = checkpoint_rows(
        skew_join(crowded, distinct_buckets, ["bucket"]).select("owner", "bucket")
    )
    members = skew_join(
        set_members, owner_buckets.select("owner").distinct(), ["owner"]
    )
    members_with_freq = checkpoint_rows(
        with_group_aggregates(members, ["member"], count("*").alias("owners"))
    )
    prefixes = with_group_row_number(
        members_with_freq, "owner", ["owners", "member"]
    ).filter(_is_in_prefix(threshold))
    sub_bucket_key = xxhash64("bucket", "member").alias("bucket")
    sub_buckets = skew_join(prefixes, owner_buckets, ["owner"]).select(
        "owner", "size", sub_bucket_key, "position"
    )
    return checkpoint_rows(sub_buckets)


def similar_sets(rows: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return pairs of owners whose member sets have a Jaccard similarity of at least `threshold`.

    Takes (`owner`, `member`) rows and returns (`owner_a`, `owner_b`, `shared`, `similarity`),
    with `owner_a` < `owner_b`. Sets with fewer than `min_size` members are excluded.
    """
    members = rows.select("owner", "member").distinct()
    members_with_freq = checkpoint_rows(
        with_group_aggregates(members, ["member"], count("*").alias("owners"))
    )
    set_members = checkpoint_rows(
        with_group_row_number(members_with_freq, "owner", ["owners", "member"])
        .select("owner", "member", "position", col("group_size").alias("size"))
        .filter(col("size") >= min_size)
    )
    return _verify_candidates(
        _prefix_filter_candidates(set_members, threshold), set_members, threshold
    )


def _verify_candidates(
    candidates: DataFrame, set_members: DataFrame, threshold: float
) -> DataFrame:
    probes = skew_join(
        candidates, set_members.select(col("owner").alias("a"), "member"), ["a"]
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        skew_join(
            probes,
            set_members.select(col("owner").alias("b"), "member"),
            ["b", "member"],
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .select(
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _is_in_extended_prefix(
    side: str, overlap: Column, prefix_overlap: Column
) -> Column:
    """Check whether a member can be among the first `prefix_overlap` of `overlap` shared members."""
    return (
        col(f"position_{side}")
        <= col(f"size_{side}") - overlap + prefix_overlap + _EPSILON
    )


def _prefix_filter_candidates(set_members: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs (`a`, `b`) with enough prefix overlap, where `a` is the smaller set."""
    size_a, size_b = col("size_a"), col("size_b")
    min_overlap = (size_a + size_b) * (threshold / (1 + threshold))
    prefix_overlap = ceil(size_a * _PREFIX_OVERLAP_FRACTION)
    smaller = set_members.toDF("a", "member", "position_a", "size_a")
    larger = set_members.toDF("b", "member", "position_b", "size_b")
    # The other set's size is unknown before the join, so each side keeps its longest possible
    # prefix by assuming the minimum total overlap and the maximum required prefix overlap.
    smaller = smaller.filter(
        _is_in_extended_prefix(
            "a", size_a * (2 * threshold / (1 + threshold)), prefix_overlap
        )
    )
    larger = larger.filter(
        _is_in_extended_prefix(
            "b", size_b * threshold, ceil(size_b * _PREFIX_OVERLAP_FRACTION)
        )
    )
    return (
        skew_join(smaller, larger, ["member"])
        .filter("(size_a, a) < (size_b, b)")
        .filter(size_a + _EPSILON >= min_overlap)
        .filter(
            _is_in_extended_prefix("a", min_overlap, prefix_overlap)
            & _is_in_extended_prefix("b", min_overlap, prefix_overlap)
        )
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .filter(col("count") + _EPSILON >= least(min_overlap, prefix_overlap))
        .drop("count")
    )
