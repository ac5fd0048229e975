"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from playmart.llm.queries import simhash_components
from playmart.llm.simhash import (
    near_duplicate_links,
    drop_near_duplicates,
    segment_layout,
    simhash_groups,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    prose,
    min_id_per_component,
    with_conflicting_columns,
)


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def find_connected_components(
    ids: list, fingerprints: list[int], max_distance: int = 4
) -> list:
    pairs = combinations(enumerate(fingerprints), 2)
    links = ((i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance)
    return min_id_per_component(ids, links)


def test_query_matches_brute_force(spark, corpus_dir, given_documents):
    ids = list(given_documents)
    fingerprints = [
        compute_fingerprint(row["text"]) for row in given_documents.values()
    ]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        find_connected_components(ids, fingerprints),
    )
    assert_same_rows(collect_sorted(simhash_components(spark, corpus_dir)), expected)


def test_edge_case_rows_are_fingerprinted_and_grouped(spark):
    long_text = prose(1, 60_000) + " " + "x" * 2_000_000
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b c",
                "A\tB\r\nC",
                long_text,
                replace_random_words(long_text, 1),
            ]
        )
    ]
    rows += [
        (None, "One"),
        (None, prose(2)),
        (-5, prose(3)),
        (-5, prose(3)),
        (-5, prose(4)),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [compute_fingerprint(row[1]) for row in rows]
    actual = collect_sorted(
        simhash_groups(with_conflicting_columns(corpus(spark, rows)))
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert_same_rows(
        actual_unsigned,
        zip(ids, fingerprints, find_connected_components(ids, fingerprints)),
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_components_match_brute_force_with_skewed_segments(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 0x0123456789ABCDEF}
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance + 1, distance + 2])
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_values = [value - (value >> 63 << 64) for value in fingerprints]
    links_df = near_duplicate_links(
        spark.createDataFrame(pa.table({"node": signed_values})), distance, block_size=8
    )
    index_pairs = [
        tuple(map(signed_values.index, link)) for link in collect_sorted(links_df)
    ]
    assert min_id_per_component(
        signed_values, index_pairs
    ) == find_connected_components(signed_values, list(fingerprints), distance)


@pytest.mark.parametrize("distance", [2, 4])
def test_finds_links_for_any_distribution_of_bit_flips_across_segments(spark, distance):
    rng, pairs = random.Random(distance), []
    segments = [range(*bounds) for bounds in pairwise(segment_layout(distance)[0])]
    distributions = product(range(distance + 1), repeat=len(segments))
    for flip_counts in [
        counts for counts in distributions if 0 < sum(counts) <= distance
    ] * 30:
        flipped_bits = [
            bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        ]
        fingerprint = rng.getrandbits(64)
        pairs.append(
            sorted(
                [
                    fingerprint - 2**63,
                    (fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
                ]
            )
        )
    nodes_df = spark.createDataFrame(
        pa.table({"node": [node for pair in pairs for node in pair]})
    )
    assert set(
        collect_sorted(near_duplicate_links(nodes_df, distance), "target", "source")
    ) == set(map(tuple, pairs))


def test_dense_group_is_not_expanded_into_all_pairs(spark):
    links_df = near_duplicate_links(spark.range(2048).toDF("node"), max_distance=4)
    assert 2047 <= links_df.count() < 20 * 2048


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(doc_id, prose(1)) for doc_id in (None, 7, 3, 3, 3)] + [
        (None, prose(2))
    ] * 2
    rows += [
        (3, prose(3)),
        (8, prose(4), "en"),
        (8, prose(4), "de"),
        (9, None),
        (10, ""),
    ]
    documents_df = with_conflicting_columns(corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        (3, prose(1)),
        (None, prose(2)),
        (3, prose(3)),
        (8, prose(4)),
        (9, None),
    ]
    assert_same_rows(collect_sorted(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(corpus(spark, [])).isEmpty()
    assert drop_near_duplicates(corpus(spark, [(1, "a")]).filter(lit(False))).isEmpty()
