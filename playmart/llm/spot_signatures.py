"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a common word, the anchor, with the chain of content words that follows it. Anchors
are frequent in prose and rare in menus and ads, so the signature set captures a page's main
content rather than its boilerplate. Sets are compared by Jaccard similarity, and only within the
same or adjacent length bands, since sets of very different sizes cannot be similar.

Long spans without an anchor, as in lists or other languages, use about one in eight words, sampled
by hash, as fallback anchors. A text without any chain gets one signature, the hash of the full
text. A null or empty text has none, and only matches other such texts. Texts are never truncated.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    to_list_array,
)
from playmart.llm.classes import with_class_ids, with_component_roots
from playmart.llm.rows import (
    clean_text,
    literal_column,
    pack_row,
    salted_lookup,
    materialize_to_parquet,
    unpack_row,
)
from playmart.llm.texts import (
    extract_lowercase_words,
    hash_spans,
    to_space_terminated_bytes,
    make_text_udf,
)
from playmart.operators.joins import skew_join, with_group_aggregates
from playmart.scratch import written

# Articles and common forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem ein eine einer ist sind war hat
    le la les un une est sont ont
    el los las una es son ha
""".split()
# Other function words of those languages. Chains skip both these and anchors.
STOPWORDS = """
    and as at by for from in it not of on or that this to with
    auf des für im mit nicht sich und von zu
    au avec dans de du en et ne pas pour que qui sur
    al con del no para por se su y
""".split()
CHAIN_LENGTH = 4
THRESHOLD = 0.8

_LONG_STRETCH = 32
_STAND_IN_ODDS = 8
_SETS_PER_SALT = 256
_ROUNDING_TOLERANCE = 1e-9
_BUCKET_KEYS = ["signature", "band"]


def spot_signatures(
    text: ColumnOrName,
    anchors: Sequence[str] = ANCHORS,
    stopwords: Sequence[str] = STOPWORDS,
    chain_length: int = CHAIN_LENGTH,
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation."""
    compute = partial(
        _compute_signatures,
        anchors=extract_lowercase_words(pa.array([" ".join(anchors)])).hashes(),
        stopwords=extract_lowercase_words(pa.array([" ".join(stopwords)])).hashes(),
        chain_length=chain_length,
    )
    return make_text_udf(compute, "array<bigint>")(clean_text(text))


def as_hex(signatures: ColumnOrName) -> Column:
    """Encode a signature set as one string, with 16 lowercase hex digits per signature."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_band(size: ColumnOrName, threshold: float = THRESHOLD) -> Column:
    """Return the band for a set size; sets that match at `threshold` are at most one band apart."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return floor(log(greatest(size, lit(1))) / math.log(1.001 / threshold)).cast("int")


def jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if it is below `threshold`.

    Pairs are pruned by band and size before they are compared. Two empty sets have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    is_candidate = least(*sizes) >= threshold * greatest(*sizes) - _ROUNDING_TOLERANCE
    if threshold:
        bands = [length_band(size, threshold) for size in sizes]
        is_candidate = (F.abs(bands[0] - bands[1]) <= 1) & is_candidate

    def similarity_or_null(union_size: Column) -> Column:
        similarity = coalesce(
            try_divide(sizes[0] + sizes[1] - union_size, union_size), lit(1.0)
        )
        return when(similarity >= threshold, similarity)

    return when(
        is_candidate,
        transform(array(F.size(array_union(left, right))), similarity_or_null)[0],
    )


def compare_texts(
    df: DataFrame, other_columns: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Fingerprint each row's `text` and compare it with the texts in `other_columns`.

    Adds the text's `fingerprint` and `length_band`. For each other column x it adds
    `x_fingerprint`, the similarity `near_x`, and `matches_x` for whether that meets `threshold`.
    """
    signature_cols = {
        f"set{index}": spot_signatures(literal_column(name))
        for index, name in enumerate(other_columns)
    }
    new_cols = {
        "fingerprint": as_hex("own"),
        "length_band": length_band(F.size("own"), threshold),
    }
    for name, set_col in zip(map(str.lower, other_columns), signature_cols):
        new_cols[f"{name}_fingerprint"] = as_hex(set_col)
        new_cols[f"near_{name}"] = jaccard_similarity("own", set_col)
        new_cols[f"matches_{name}"] = jaccard_similarity(
            "own", set_col, threshold
        ).isNotNull()
    return unpack_row(
        pack_row(df, own=spot_signatures("text"), **signature_cols).withColumns(
            new_cols
        ),
        *new_cols,
    )


def find_duplicate_clusters(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    There are no false negatives. Signature sets are deduplicated, then matched through an inverted
    index of their rarest signatures per length band. Members of a posting list are compared with
    its first member, then only with members of other clusters, so a large group of near-duplicates
    is never expanded into all pairs. Duplicate rows and rows with a null id are clustered like any
    other; an empty table returns no rows.
    """
    doc_signatures = written(
        documents.select("doc_id", spot_signatures("text").alias("signatures"))
    )
    doc_signatures = doc_signatures.withColumn(
        "digest", unhex(md5(col("signatures").cast("string")))
    )
    distinct_sets = doc_signatures.drop("doc_id").dropDuplicates(["digest"])
    signature_sets = materialize_to_parquet(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )
    postings = materialize_to_parquet(_build_inverted_index(signature_sets, threshold))

    with_first_node = with_group_aggregates(
        postings, _BUCKET_KEYS, F.min("node").alias("first")
    )
    initial_edges = _verify_candidates(
        with_first_node.filter("node <> first").select("node", "first"),
        signature_sets,
        threshold,
    )
    with_roots = materialize_to_parquet(with_component_roots(postings, initial_edges))
    edges = initial_edges.union(
        _verify_candidates(
            _cross_cluster_candidates(with_roots, threshold), signature_sets, threshold
        )
    )
    doc_nodes = salted_lookup(
        doc_signatures.select("doc_id", "digest"),
        signature_sets.select("digest", "node"),
        "digest",
        "doc_id",
    )
    return with_class_ids(written(doc_nodes.drop("digest")), edges).select(
        "doc_id", "class_id"
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures (prefix filtering).

    The prefix is long enough that any similar set must share one of them. Each set is indexed in
    its own band and the next. Signatures that occur in only one set are dropped.
    """
    size = col("size")
    postings = signature_sets.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = materialize_to_parquet(
        postings.groupBy("signature").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    band = length_band(size, threshold)
    return (
        skew_join(postings, shared_signatures, ["signature"])
        .withColumn("remaining", row_number().over(frequency_window))
        .filter(col("remaining") >= threshold * size - _ROUNDING_TOLERANCE)
        .withColumn("band", explode(array(band, band + 1)))
        .drop("count")
    )


def _cross_cluster_candidates(postings: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs in a posting list that have different roots and pass the positional filter.

    Each such pair has a member outside the list's largest cluster, so only those members are on
    the probe side of the salted join.
    """
    bucket_stats = (
        postings.groupBy(*_BUCKET_KEYS, "root")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            max_by("root", struct("count", "root")).alias("largest"),
            ceil(F.sum("count") / _SETS_PER_SALT).alias("lanes"),
            F.count("*").alias("classes"),
        )
    )
    multi_cluster_postings = skew_join(
        postings, bucket_stats.filter("classes > 1"), _BUCKET_KEYS
    )
    posting = struct("node", "root", "size", "remaining")
    salt = pmod(xxhash64("node"), col("lanes")).alias("lane")
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    index_side = multi_cluster_postings.select(
        *_BUCKET_KEYS, salt, posting.alias("one")
    )
    probe_side = multi_cluster_postings.filter("root <> largest").select(
        *_BUCKET_KEYS, all_salts, posting.alias("other")
    )
    min_overlap = (
        threshold / (1 + threshold) * (col("one.size") + col("other.size"))
        - _ROUNDING_TOLERANCE
    )
    return (
        index_side.join(probe_side, [*_BUCKET_KEYS, "lane"])
        .filter("one.root <> other.root")
        .filter(least("one.remaining", "other.remaining") >= min_overlap)
        .select(greatest("one.node", "other.node"), least("one.node", "other.node"))
    )


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.toDF("source", "target").distinct()
    for side in ("source", "target"):
        pairs = skew_join(
            pairs,
            signature_sets.select("node", "signatures").toDF(side, f"{side}_set"),
            [side],
        )
    similar_pairs = pairs.filter(
        jaccard_similarity("source_set", "target_set", threshold).isNotNull()
    )
    return materialize_to_parquet(similar_pairs.select("source", "target"))


def _compute_signatures(
    texts: pa.Array, anchors: np.ndarray, stopwords: np.ndarray, chain_length: int
) -> pa.Array:
    words = extract_lowercase_words(texts)
    hashes = words.hashes()
    text_indices = parent_indices(words.counts)
    is_anchor = np.isin(hashes, anchors)
    content_positions = np.flatnonzero(~is_anchor & ~np.isin(hashes, stopwords))
    span_lengths = np.diff(run_offsets(np.cumsum(is_anchor) + text_indices))
    is_fallback_anchor = np.repeat(span_lengths > _LONG_STRETCH, span_lengths) & (
        hashes % _STAND_IN_ODDS == 0
    )

    anchor_positions = np.flatnonzero(is_anchor | is_fallback_anchor)
    chain_starts = np.searchsorted(content_positions, anchor_positions, "right")
    max_lengths = (
        np.searchsorted(content_positions, words.offsets[1:])[
            text_indices[anchor_positions]
        ]
        - chain_starts
    )
    chains = hashes[anchor_positions]
    for step in range(chain_length):
        has_next = max_lengths > step
        chains[has_next] = (
            splitmix64(chains[has_next])
            + hashes[content_positions[chain_starts[has_next] + step]]
        )
    chains = chains[max_lengths > 0]
    chain_text_indices = text_indices[anchor_positions][max_lengths > 0]

    data, offsets = to_space_terminated_bytes(texts)
    no_chain_indices = np.setdiff1d(
        np.flatnonzero(np.diff(offsets) > 1), chain_text_indices
    )
    signatures = np.concatenate(
        [
            chains,
            hash_spans(data, offsets[no_chain_indices], offsets[no_chain_indices + 1]),
        ]
    )
    return _to_sorted_sets(
        signatures.view(np.int64),
        np.concatenate([chain_text_indices, no_chain_indices]),
        len(texts),
    )


def _to_sorted_sets(
    values: np.ndarray, text_indices: np.ndarray, count: int
) -> pa.Array:
    order = np.lexsort((values, text_indices))
    values = values[order]
    text_indices = text_indices[order]
    run_starts = np.union1d(run_offsets(values), run_offsets(text_indices))[:-1]
    return to_list_array(
        values[run_starts],
        sizes_to_offsets(np.bincount(text_indices[run_starts], minlength=count)),
    )
