"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, one segment
differs in at most one bit. Such segments become equal when that bit is replaced by a wildcard, so
an equi-join on single-wildcard variants finds every match (Zhang et al., "HmSearch", 2013).
For even k, the last segment is equal whenever all others differ in two or more bits. It then needs
no variants, and some of its bits are reassigned to the other segments to reduce false positives.

Exact duplicates share a fingerprint and are searched once. Variants are generated per distinct
segment value, so each matches at most one other. Posting lists of skewed values are split into
blocks, block pairs can be verified in any task, and tasks emit only spanning forests of the edges.

Texts that are null or have no words get fingerprint 0 and are matched like any other. Long texts
are not truncated. Empty input returns an empty result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import (
    from_lists,
    parent_indices,
    slices_by_size,
    concat_ranges,
)
from playmart.llm.classes import with_class_ids, with_component_roots
from playmart.llm.rows import (
    fetch_rows_by_digest,
    row_digest,
    materialize_to_parquet,
    unpack_row,
)
from playmart.llm.texts import split_on_whitespace, make_text_udf
from playmart.operators.joins import skew_join, with_group_aggregates
from playmart.scratch import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512

_BITS = 64
_SEED = 42
_PAIRS_PER_BATCH = 2**19
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are n-grams of `shingle_words` ASCII-lowercased words, including duplicates. A text
    with fewer words forms a single shingle.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    `component_id` is the smallest id in the row's connected component, where edges connect
    fingerprints within Hamming distance `max_distance`. Rows with null ids are also clustered, and
    `component_id` is null only if every id in the component is null.
    """
    members = written(
        documents.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    grouped = with_class_ids(members, near_duplicate_links(members, max_distance))
    return grouped.select("doc_id", "node", "class_id").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row digest,
    so the result is deterministic.
    """
    rank = struct(
        col("doc_id").isNull(), "doc_id", row_digest(documents).alias("digest")
    )
    members = documents.select(
        simhash("text", shingle_words).alias("node"), rank.alias("rank")
    )
    nodes = written(members.groupBy("node").agg(F.min("rank").alias("rank")))
    groups = with_component_roots(
        nodes, near_duplicate_links(nodes, max_distance)
    ).groupBy("root")
    return unpack_row(
        fetch_rows_by_digest(
            documents, groups.agg(F.min("rank")["digest"].alias("digest"))
        )
    )


def near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (`source`, `target`) edges connecting all `node` values within `max_distance` bits."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, not {max_distance}"
        )
    bounds, num_variant_segments = segment_layout(max_distance)
    postings = materialize_to_parquet(
        _postings(fingerprints.select("node").distinct(), bounds, block_size)
    )
    values = postings.select("segment", "value", "size", "blocks").distinct()
    pairs = _candidate_value_pairs(values, bounds, num_variant_segments)
    # For equal values, pair each block only with itself and later blocks.
    right_start = when(col("left_value") == col("right_value"), col("left_block"))
    for side, start in (("left", lit(0)), ("right", zeroifnull(right_start))):
        keys = ["segment", f"{side}_value", f"{side}_block"]
        blocks = postings.select("segment", "value", "block", "nodes").toDF(*keys, side)
        block_ids = explode(sequence(start, col(f"{side}_blocks") - 1))
        pairs = skew_join(pairs.withColumn(f"{side}_block", block_ids), blocks, keys)
    verify = partial(_verify_links, max_distance=max_distance)
    return materialize_to_parquet(
        pairs.select("left", "right").mapInArrow(verify, "source long, target long")
    )


def segment_layout(max_distance: int) -> tuple[list[int], int]:
    """Return the segments' bit boundaries and the number of leading segments that need variants."""
    num_segments = max_distance // 2 + 1
    num_variant_segments = (max_distance + 1) // 2
    # With variants, a w-bit segment matches w + 1 values, as if it were log2(w + 1) bits shorter.
    extra_bits = (_BITS // num_segments).bit_length() * (
        num_segments - num_variant_segments
    )
    return [(_BITS + extra_bits) * i // num_segments for i in range(num_segments)] + [
        _BITS
    ], num_variant_segments


def _postings(nodes: DataFrame, bounds: list[int], block_size: int) -> DataFrame:
    """Build posting lists of `nodes` per (`segment`, `value`), in blocks of about `block_size`."""
    masks = np.array([2**high - 2**low for low, high in pairwise(bounds)], np.uint64)
    segments = array(
        *(col("node").bitwiseAND(mask) for mask in masks.view(np.int64).tolist())
    )
    entries = with_group_aggregates(
        nodes.select("node", posexplode(segments).alias("segment", "value")),
        ["segment", "value"],
        count("*").alias("size"),
        ceil(count("*") / block_size).cast("int").alias("blocks"),
    )
    block = pmod(F.hash("node"), col("blocks")).alias("block")
    return entries.groupBy("segment", "value", "size", "blocks", block).agg(
        collect_list("node").alias("nodes")
    )


def _candidate_value_pairs(
    values: DataFrame, bounds: list[int], num_variant_segments: int
) -> DataFrame:
    """Pair segment values that are equal or, in segments with variants, differ by one bit."""
    bounds_col = lit(bounds)
    bits = sequence(bounds_col[col("segment")], bounds_col[col("segment") + 1] - 1)
    variants = (
        values.filter(col("segment") < num_variant_segments)
        .withColumn("wildcard", explode(bits))
        .withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    )
    keys = ["segment", "wildcard", "variant"]
    zeros = variants.filter("value = variant").select(
        *keys, col("blocks").alias("left_blocks")
    )
    ones = variants.filter("value <> variant").select(
        *keys, col("blocks").alias("right_blocks")
    )
    neighbours = zeros.join(ones.hint("merge"), keys).select(
        "segment",
        col("variant").alias("left_value"),
        "left_blocks",
        expr("variant | shiftleft(1L, wildcard)").alias("right_value"),
        "right_blocks",
    )
    exact_matches = values.filter("size > 1").select(
        "segment", "value", "blocks", "value", "blocks"
    )
    return neighbours.union(exact_matches)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_on_whitespace(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(shingle_lengths, shingle_counts) - 1
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    hashes = np.array([hash_fn(data[start:end], _SEED) for start, end in spans], "<u8")

    # Counting byte values per text takes 8 passes, whereas counting bits would take 64.
    bins = parent_indices(shingle_counts) * 256
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(bins + byte, minlength=256 * len(texts)).reshape(-1, 256)
        majority_bits.append(
            np.packbits(2 * counts @ _BYTE_BITS > shingle_counts[:, None], axis=1)
        )
    return pa.array(np.hstack(majority_bits).view("<i8").ravel())


def _verify_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_sizes), (right, right_sizes) = map(from_lists, batch.columns)
        candidate_counts = np.repeat(right_sizes, left_sizes)
        candidate_starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
        for chunk in slices_by_size(candidate_counts, _PAIRS_PER_BATCH):
            source = np.repeat(left[chunk], candidate_counts[chunk])
            target = right[
                concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
            ]
            is_match = (
                np.bitwise_count((source ^ target).view(np.uint64)) <= max_distance
            )
            forest = _spanning_forest(source[is_match], target[is_match])
            yield pa.record_batch(list(forest), names=["source", "target"])


def _spanning_forest(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(
        np.concatenate([source, target]), return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
