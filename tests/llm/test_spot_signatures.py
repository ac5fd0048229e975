"""Tests for spot signatures and duplicate matching against an all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, sequence

from playmart.llm.queries import spot_signature_classes
from playmart.llm.spot_signatures import (
    compare_texts,
    find_duplicate_clusters,
    jaccard_similarity,
    spot_signatures,
)
from playmart.llm.tables import read_table
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    prose,
    min_id_per_component,
    with_conflicting_columns,
)


def cluster_by_brute_force(documents_df, threshold: float = 0.8) -> list[tuple]:
    ids, signatures = zip(
        *collect_sorted(documents_df.select("doc_id", spot_signatures("text")))
    )
    pairs = combinations(enumerate(map(set, signatures)), 2)
    links = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a == b or len(a & b) / len(a | b) >= threshold
    ]
    return list(zip(ids, min_id_per_component(ids, links)))


def test_query_matches_brute_force(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    expected = cluster_by_brute_force(read_table(spark, input_dir, "documents"))
    assert_same_rows(collect_sorted(spot_signature_classes(spark, input_dir)), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force_near_threshold(spark, threshold):
    texts = [
        replace_random_words(prose(seed % 3, 120), seed, 1 + seed % 17)
        for seed in range(330)
    ]
    texts += [prose(7, num_words) for num_words in (50, 58, 70, 100, 124, 200, 400)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, texts[0]),
        (None, prose(9)),
        (8, texts[0]),
    ]
    documents_df = corpus(spark, rows)
    expected = cluster_by_brute_force(documents_df, threshold)
    assert 10 < len({cluster_id for _, cluster_id in expected}) < 300
    actual_df = find_duplicate_clusters(
        with_conflicting_columns(documents_df), threshold
    )
    assert_same_rows(collect_sorted(actual_df), expected)


def test_text_similarity_is_based_on_spot_signatures(spark):
    long_text = prose(1, 300_000)
    expected_scores = {
        (
            "The cat sat on soft red mats",
            "menu login THE cat, of sat soft red rugs",
        ): 1.0,
        ("the one two three four a five", "the one two three four an five"): 1 / 3,
        ("the one two three four", "the one two three five"): 0.0,
        (None, ""): 1.0,
        ("", "?"): 0.0,
        ("no anchor", "no anchor"): 1.0,
        ("no anchor", "other words"): 0.0,
    }
    rows = [
        (doc_id, *pair)
        for doc_id, pair in enumerate(
            [*expected_scores, (long_text, long_text + " the end")]
        )
    ]
    pairs_df = with_conflicting_columns(
        corpus(spark, rows).withColumnRenamed("lang", "twin")
    )
    same_fingerprint_col = col("fingerprint") == col("twin_fingerprint")
    compared_df = compare_texts(pairs_df, ["twin"]).select(
        "doc_id", "near_twin", "matches_twin", same_fingerprint_col
    )
    *short_text_rows, (_, similarity, is_match, has_same_fingerprint) = collect_sorted(
        compared_df
    )
    assert [row[1:] for row in short_text_rows] == [
        (score, score == 1, score == 1) for score in expected_scores.values()
    ]
    assert 0.999 < similarity < 1 and is_match and not has_same_fingerprint


def test_lists_without_stopwords_still_have_signatures(spark):
    text = " | ".join(f"item{number}" for number in range(400))
    pairs_df = corpus(
        spark, [(1, text, replace_random_words(text, 1, 4))]
    ).withColumnRenamed("lang", "twin")
    assert 0.8 < compare_texts(pairs_df, ["twin"]).first()["near_twin"] <= 1


def test_pruning_keeps_pairs_exactly_at_threshold(spark):
    def make_sequence(factor: int, extra: int = 0):
        return sequence(lit(1), col("id") * factor + extra)

    similarities = [
        jaccard_similarity(make_sequence(4), make_sequence(5, extra), 0.8)
        for extra in (0, 1)
    ]
    assert set(collect_sorted(spark.range(1, 200).select(*similarities))) == {
        (0.8, None)
    }


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(corpus(spark, [])).isEmpty()
    assert compare_texts(corpus(spark, []), ["source"]).isEmpty()
