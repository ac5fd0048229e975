"""Test the word tokenization, sampling and packet helpers."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, when

from playmart.llm.arrays import KeyIndex
from playmart.llm.packets import to_packets, read_packets, sum_records_by_key
from playmart.llm.rows import salted_lookup
from playmart.llm.sampling import bounded_sample
from playmart.llm.texts import (
    WHITESPACE_WORD_PATTERN,
    Words,
    extract_lowercase_words,
    hash_whitespace_words,
    split_on_whitespace,
)
from tests.compare import collect_sorted

TEXTS = st.lists(st.none() | st.text() | st.text("aB ä\n\x0b,"), min_size=1, max_size=5)
KEYS = st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1))


def to_word_lists(words: Words) -> list[list[str]]:
    data = words.data.tobytes()
    tokens = [data[start:end].decode() for start, end in zip(words.starts, words.ends)]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    assert to_word_lists(split_on_whitespace(column)) == [
        re.findall(WHITESPACE_WORD_PATTERN, text or "") for text in texts
    ]
    lowercased = pc.utf8_lower(column).fill_null("").to_pylist()
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in lowercased]
    assert to_word_lists(extract_lowercase_words(column)) == expected


def test_word_hashes_use_every_byte_and_ignore_context():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    hashes = split_on_whitespace(
        pa.array([" ".join(words), "\n".join(reversed(words))])
    ).hashes()
    assert len(set(hashes)) == len(words)
    assert (hashes == hashes[::-1]).all()


def test_packet_round_trip_preserves_sums_by_key():
    keys = np.arange(1_500_000) % 1000
    packets = to_packets({"key": keys, "count": np.ones_like(keys)}, keys % 7)
    assert packets["address"].to_pylist() == list(range(7))
    (sums,) = sum_records_by_key(read_packets([packets]))
    assert sums["key"].tolist() == list(range(1000)) and set(sums["count"]) == {1500}


def test_bounded_sample_respects_budget_and_retains_small_strata(spark):
    df = spark.range(5000).withColumn("kind", when(col("id") >= 10, "large"))

    def collect_sample(input_df):
        return collect_sorted(
            bounded_sample(input_df, col("kind"), col("id"), 300, lit(3))
        )

    sampled = collect_sample(df)
    assert [stratum for _, stratum in sampled] == [None] * 10 + ["large"] * 100
    assert collect_sample(df.union(df.filter("id < 500")).repartition(5)) == sampled


def test_salted_lookup_matches_plain_join(spark):
    df = spark.range(900).withColumn("key", least(col("id"), lit(600)))
    lookup = spark.range(700).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = salted_lookup(df, lookup, "key", spread_by="id")
    assert collect_sorted(joined, "id", "value") == [
        (i, -min(i, 600)) for i in range(900)
    ]


@settings(deadline=None)
@given(KEYS, KEYS)
def test_key_index_returns_first_occurrence(keys, extra_keys):
    positions = KeyIndex(np.array(keys, np.int64)).find(
        np.array(keys + extra_keys, np.int64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + extra_keys
    ]


@settings(deadline=None)
@given(TEXTS)
def test_direct_word_hashing_matches_split_then_hash(texts):
    column = pa.array(texts, pa.string())
    words, (hashes, counts) = split_on_whitespace(column), hash_whitespace_words(column)
    assert (hashes.tolist(), counts.tolist()) == (
        words.hashes().tolist(),
        words.counts.tolist(),
    )
