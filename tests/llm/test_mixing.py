"""Test weighted fair queueing against a reference simulation."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from playmart.llm.mixing import cycled_weights, fair_mix
from playmart.llm.queries import source_mix, training_mix
from playmart.llm.texts import WHITESPACE_WORD_PATTERN
from playmart.session import session_settings
from tests.compare import NO_BROADCASTS, assert_same_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    uses_python_workers,
    with_conflicting_columns,
)

NO_COALESCE_SETTINGS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def count_words(text: str | None) -> int:
    return len(re.findall(WHITESPACE_WORD_PATTERN, text or ""))


def compute_target_sizes(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * source_sizes.total() - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * source_sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        capped_targets |= {name: 2.0 * source_sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def simulate_usage(spark, documents: dict[int, tuple[int, str | None]]) -> list[tuple]:
    """Compute the expected `usage` rows from a mapping of document id to (size, source)."""
    source_sizes = Counter()
    queued_words = Counter()
    finish_times = []
    for size, source in documents.values():
        source_sizes[source] += size
    targets = compute_target_sizes(source_sizes)
    copies = spark.range(len(documents)).withColumn("epoch", explode(lit([1, 2])))
    for *_, doc_id in collect_sorted(
        copies.select("epoch", xxhash64(lit(0), "epoch", "id"), "id")
    ):
        size, source = documents[doc_id]
        queued_words[source] += size
        if size:
            finish_times.append(
                (queued_words[source] / targets[source], source or "", doc_id, size)
            )
    selected_words, cumulative_words = Counter(), 0
    for *_, doc_id, size in sorted(finish_times):
        cumulative_words += size
        selected_words[doc_id] += size * (
            cumulative_words <= 1.5 * source_sizes.total()
        )
    return [
        (doc_id, size, source_sizes[source], targets[source], selected_words[doc_id])
        for doc_id, (size, source) in documents.items()
    ]


def test_source_mix_matches_simulation(spark, corpus_dir, given_documents):
    doc_stats = {
        key: (count_words(row["text"]), row["source"])
        for key, row in given_documents.items()
    }
    usage = source_mix(spark, corpus_dir)
    assert_same_rows(
        collect_sorted(usage.drop("copies", "source")), simulate_usage(spark, doc_stats)
    )
    assert not uses_python_workers(usage)


def test_handles_source_skew_edge_cases_and_ties_across_partitions(spark):
    sources = ["hot"] * 4 + [None, "", "Z", "\uffff", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 20_000,
        *(prose(seed, 40) for seed in range(1500)),
    ]
    rows = [(key, text, None, sources[key % 9]) for key, text in enumerate(texts)]
    rows.append((len(rows), "", None, "wordless"))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        usage = training_mix(with_conflicting_columns(corpus(spark, rows))).usage()
        actual = collect_sorted(usage.drop("copies", "source"))
    doc_stats = {key: (count_words(text), source) for key, text, _, source in rows}
    assert_same_rows(actual, simulate_usage(spark, doc_stats))


def test_every_prefix_of_mix_matches_target_proportions(spark):
    rows = [(key, prose(key, 200), None, "abc"[key % 3]) for key in range(1200)]
    documents = corpus(spark, rows)
    weights = cycled_weights(documents.filter("source <> 'c'"), [3, 1])
    with session_settings(spark, NO_COALESCE_SETTINGS):
        mixed = fair_mix(documents, weights, volume=1.0, max_epochs=3).documents()
        source_order = mixed.toArrow()["source"].to_pylist()
    assert Counter(source_order) == {"a": 900, "b": 300}
    assert all(
        abs(source_order[:end].count("b") - end / 4) <= 1
        for end in range(len(source_order))
    )


def test_duplicate_rows_and_null_ids_count_as_separate_documents(spark):
    rows = (
        [(None, "a b", None, "x")] * 30
        + [(1, "c d", None, "y")] * 30
        + [(1, "e f", None, "y")]
    )
    documents = with_conflicting_columns(corpus(spark, rows))
    mix = training_mix(documents)
    assert mix.usage().count() == len(rows)
    assert mix.documents().dtypes == documents.dtypes
    assert collect_sorted(mix.documents().groupBy("source").count()) == [
        ("x", 60),
        ("y", 31),
    ]
    assert collect_sorted(
        training_mix(documents.repartition(4)).usage()
    ) == collect_sorted(mix.usage())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = training_mix(corpus(spark, rows))
    assert collect_sorted(mix.usage()) == [(1, 0, 0, 0.0, 0, 0, None)] * len(rows)
    assert mix.documents().isEmpty()
