"""Tests for sharded Kneser-Ney against a reference model, and the quality filter on held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.arrays import KeyIndex
from playmart.llm.kneser_ney import UNSEEN_WORDS, train_trigrams
from playmart.llm.perplexity import with_perplexity
from playmart.llm.quality import score_quality, trusted_texts
from playmart.llm.queries import document_quality
from playmart.llm.tables import read_table
from playmart.llm.texts import WHITESPACE_WORD_PATTERN
from playmart.llm.trigrams import CONTEXT, ENDING, most_frequent_keys
from tests.compare import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns

TRUSTED_TEXTS = [prose(seed % 70, 30 + seed) for seed in range(100)] + [None, "", "one"]


@pytest.fixture(scope="module")
def model(spark):
    return train_trigrams(corpus(spark, enumerate(TRUSTED_TEXTS)), shard_bytes=10_000)


def extract_trigrams(text: str | None) -> list[tuple]:
    words = ["", "", *re.findall(WHITESPACE_WORD_PATTERN, text or ""), ""]
    return list(zip(words, words[1:], words[2:])) if len(words) > 3 else []


class ReferenceNgramModel:
    """Reference Kneser-Ney model that recursively interpolates with the next lower order."""

    def __init__(self, counts: Counter, order: int = 3):
        self.counts = counts
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.lower = (
            ReferenceNgramModel(continuation_counts, order - 1) if order > 1 else None
        )
        count_of_counts = Counter(counts.values())
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        self.discounts = [
            0,
            *(
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ),
        ]
        self.followers = defaultdict(list)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]].append(count)
        self.spare = {
            context: sum(map(self.discount, ngram_counts))
            for context, ngram_counts in self.followers.items()
        }

    def discount(self, count: int) -> float:
        return self.discounts[min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        uniform_prob = 1 / (len(self.counts) + UNSEEN_WORDS)
        backoff_prob = self.lower.probability(ngram[1:]) if self.lower else uniform_prob
        if ngram[:-1] not in self.spare:
            return backoff_prob
        discounted_count = self.counts[ngram] - self.discount(self.counts[ngram])
        return (discounted_count + self.spare[ngram[:-1]] * backoff_prob) / sum(
            self.followers[ngram[:-1]]
        )

    def perplexity(self, text: str | None) -> float | None:
        ngram_counts = Counter(extract_trigrams(text))
        total_bits = sum(
            -count * math.log2(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return 2 ** (total_bits / ngram_counts.total()) if ngram_counts else None


@pytest.mark.parametrize("passes, lookups_per_task", [(1, 10**9), (3, 40_000)])
def test_perplexity_matches_reference_model(spark, model, passes, lookups_per_task):
    reference = ReferenceNgramModel(
        Counter(ngram for text in TRUSTED_TEXTS for ngram in extract_trigrams(text))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *(prose(seed) for seed in range(60, 90)),
        "of the " * 200_000,
    ]
    rows = [
        (None, texts[9]),
        (None, texts[9]),
        *enumerate(texts),
        (len(texts) - 1, "zzz"),
    ]
    documents_df = with_conflicting_columns(corpus(spark, rows))
    scored_df = with_perplexity(documents_df, model, passes, lookups_per_task)
    actual = collect_sorted(scored_df, "doc_id", "text", "perplexity")
    assert [row[:2] for row in actual] == rows
    expected = (reference.perplexity(text) for _, text in rows)
    assert [row[2] for row in actual] == [
        value and pytest.approx(value, rel=1e-5) for value in expected
    ]
    assert actual[0][2] == actual[11][2]


@pytest.mark.parametrize("common_words, crowded_pairs", [(0, 0), (40, 5)])
def test_broadcast_limits_do_not_change_perplexity(spark, common_words, crowded_pairs):
    reference = ReferenceNgramModel(
        Counter(ngram for text in TRUSTED_TEXTS for ngram in extract_trigrams(text))
    )
    limited_model = train_trigrams(
        corpus(spark, enumerate(TRUSTED_TEXTS)), 10_000, common_words, crowded_pairs
    )
    assert len(limited_model.summary.common) <= common_words + 1
    assert len(limited_model.sharding.crowded) <= crowded_pairs
    documents_df = corpus(spark, [(seed, prose(seed)) for seed in range(60, 90)])
    for text, actual in collect_sorted(
        with_perplexity(documents_df, limited_model, 2), "text", "perplexity"
    ):
        assert actual == pytest.approx(reference.perplexity(text), rel=1e-5)


def test_large_vocabulary_avoids_word_collisions_and_shard_skew(spark):
    def make_listing(start: int) -> str:
        return " ".join(f"item number n{start + offset}" for offset in range(1000))

    listings_df = corpus(
        spark, [(start, make_listing(start)) for start in range(0, 300_000, 1000)]
    )
    large_model = train_trigrams(listings_df, shard_bytes=600_000)
    unseen_df = corpus(
        spark, [(doc_id, f"item number m{doc_id}") for doc_id in range(500)]
    )
    assert (
        len(
            set(
                collect_sorted(with_perplexity(unseen_df, large_model, 1), "perplexity")
            )
        )
        == 1
    )
    trigrams, _ = large_model.vocabulary().trigrams(pa.array([make_listing(0)]))
    for pair in (CONTEXT, ENDING):
        shard_sizes = np.bincount(large_model.sharding.by_pair(trigrams, pair))
        assert shard_sizes.max() < 1.5 * len(trigrams) / large_model.sharding.shards


def test_pass_looks_up_only_words_in_selected_trigrams(model, monkeypatch):
    vocabulary = model.vocabulary()
    texts = pa.array([*EDGE_CASE_TEXTS, *map(prose, range(60, 90))])
    assert model.vocabulary() is vocabulary
    trigrams, sizes = vocabulary.trigrams(texts)

    def select_indices(first_tags: np.ndarray, second_tags: np.ndarray) -> np.ndarray:
        return np.flatnonzero((first_tags + second_tags) % 5 == 1)

    indices = select_indices(*map(vocabulary.tags, trigrams[:, ENDING].T))
    lookup_keys, original_find = [], KeyIndex.find
    monkeypatch.setattr(
        KeyIndex,
        "find",
        lambda *args: lookup_keys.extend(args[1]) or original_find(*args),
    )
    selected, selected_sizes = vocabulary.some_trigrams(texts, select_indices)
    text_indices = np.arange(len(texts))
    assert (
        selected.tolist() == trigrams[indices].tolist()
        and len(lookup_keys) == selected.size > 0
    )
    assert (
        text_indices.repeat(selected_sizes).tolist()
        == text_indices.repeat(sizes)[indices].tolist()
    )


def test_most_frequent_keys_respects_limit(spark):
    values = "(7L, 5), (8L, 4), (8L, 5), (9L, 2), (6L, 2), (5L, 1)"
    counts_df = spark.sql(f"VALUES {values} AS rows(key, count)")
    assert most_frequent_keys(counts_df, 3).keys.tolist() == [8, 7]
    assert most_frequent_keys(counts_df, 9).keys.tolist() == [8, 7, 6, 9]


def test_quality_threshold_is_per_language_and_keeps_ties(spark, model):
    rows = [
        (doc_id, prose(-doc_id, doc_id, lang), lang)
        for lang in ("en", "de")
        for doc_id in range(10, 30)
    ]
    rows += [(doc_id, "all alike") for doc_id in range(5)] + [(1, None, "xx")]
    scored_rows = score_quality(
        with_conflicting_columns(corpus(spark, rows)), model, 0.75
    ).collect()
    assert Counter(row.lang for row in scored_rows if row.keep) == {
        "en": 15,
        "de": 15,
        None: 5,
    }
    assert len(scored_rows) == len(rows)
    assert all(
        row.keep == (row.perplexity <= row.threshold)
        for row in scored_rows
        if row.perplexity
    )


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    labeled_df = document_quality(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted(labeled_df.filter("held_out"), "quality", "keep")
    )
    assert confusion[1, False] < 0.02 * confusion[1, True]
    assert confusion[0, False] > confusion[0, True]


def test_trusted_texts_excludes_conflicting_and_null_labels(spark):
    values = "(1, 1), (1, 1), (2, 1), (2, 0), (3, NULL), (NULL, 1)"
    labels_df = spark.sql(f"VALUES {values} AS rows(doc_id, quality)")
    documents_df = corpus(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert collect_sorted(trusted_texts(documents_df, labels_df)) == [("a",)]


def test_handles_empty_input(spark):
    untrained_model = train_trigrams(corpus(spark, []))
    assert score_quality(corpus(spark, []), untrained_model).isEmpty()
    scored_df = with_perplexity(corpus(spark, [(1, "any words")]), untrained_model)
    assert scored_df.first()["perplexity"] == pytest.approx(UNSEEN_WORDS)
