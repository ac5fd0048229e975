"""Test bounded-load consistent hashing against a sequential reference implementation."""

import math
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from playmart.llm.hash_ring import assign_shards, write_shards
from playmart.llm.queries import document_shards
from tests.compare import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    uses_python_workers,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(assigned, num_shards: int, num_rows: int) -> None:
    expected = sorted((i % num_shards, i // num_shards) for i in range(num_rows))
    assert collect_sorted(assigned, "shard", "slot") == expected


def test_manifest_covers_all_documents_with_balanced_shards(
    spark, corpus_dir, given_documents
):
    manifest = document_shards(spark, corpus_dir)
    texts = {
        doc_id: row["text"].encode() for doc_id, row in sorted(given_documents.items())
    }
    expected = [
        (key, len(text) + 8, zlib.crc32(text), "rows", None)
        for key, text in texts.items()
    ]
    assert collect_sorted(manifest.drop("shard", "slot")) == expected
    assert_balanced_and_contiguous(manifest, 24, len(texts))
    assert not uses_python_workers(manifest)


@pytest.mark.parametrize("slack", [0.0, 0.1, 10.0])
def test_keys_overflow_clockwise_to_next_shard_with_capacity(spark, slack):
    num_shards, replicas, num_keys = 5, 3, 503
    nodes = spark.range(num_shards * replicas).selectExpr(
        f"id div {replicas} a", f"id % {replicas} b"
    )
    ring = collect_sorted(nodes.select(xxhash64(lit("node"), "a", "b"), "a"))
    capacities = Counter(
        i % num_shards for i in range(math.ceil(num_keys * (1 + slack)))
    )
    loads, expected = Counter(), []
    for position, key in collect_sorted(
        spark.range(num_keys).select(xxhash64("id"), "id")
    ):
        start = bisect_left(ring, (position,))
        shard = next(
            candidate
            for _, candidate in ring[start:] + ring
            if loads[candidate] < capacities[candidate]
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assigned = assign_shards(spark.range(num_keys), num_shards, "id", slack, replicas)
    assert collect_sorted(assigned) == sorted(expected)


def test_adding_shards_or_rows_reassigns_few_keys(spark):
    def get_assignments(num_keys: int, num_shards: int) -> dict:
        return dict(
            collect_sorted(
                assign_shards(spark.range(num_keys), num_shards, "id"), "id", "shard"
            )
        )

    before = get_assignments(20_000, 24)
    for after in get_assignments(20_000, 25), get_assignments(21_000, 24):
        assert sum(after[key] != shard for key, shard in before.items()) < 0.12 * len(
            before
        )


def test_null_and_duplicate_keys_overflow_evenly(spark):
    rows = (
        [(None, "same")] * 40
        + [(1, "same")] * 40
        + [*enumerate([*EDGE_CASE_TEXTS, "x" * 3_000_000])]
    )
    documents = with_conflicting_columns(corpus(spark, rows))
    assigned = assign_shards(documents, 7)
    assert_balanced_and_contiguous(assigned, 7, len(rows))
    passthrough_columns = "doc_id", "text", "turn"
    assert collect_sorted(assigned, *passthrough_columns) == collect_sorted(
        documents, *passthrough_columns
    )
    reassigned = assign_shards(documents.repartition(5), 7)
    assert collect_sorted(reassigned, "shard", "slot", "text") == collect_sorted(
        assigned, "shard", "slot", "text"
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    assert_balanced_and_contiguous(
        assign_shards(spark.range(count), 24, "id"), 24, count
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), 4, "id"), str(tmp_path / "shards"))
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert collect_sorted(shard_df, "slot") == [(slot,) for slot in range(25)]
