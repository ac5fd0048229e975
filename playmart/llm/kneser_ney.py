"""Distributed training of an interpolated modified Kneser-Ney trigram model.

The model follows Chen and Goodman (1998) and is trained on all trusted text, with no pruning or
vocabulary limit. With T(u, v) the `total` count of a context and M(u, v) the backoff mass (`spare`)
that discounting removes from it,

    P(w | u, v) = M(u, v) / T(u, v) * (discounted count(u, v, w) / M(u, v) + P(w | v)).

Counts are sharded by (u, v), so T and M can be computed within a shard. Only hot bigrams are spread
across all shards. Only their aggregates and the statistics of the common words are collected and
broadcast, and both are capped in size. All other words stay in a DataFrame.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length

from playmart.functions.columns import total
from playmart.llm.arrays import run_offsets
from playmart.llm.packets import (
    RECORDS_PER_BATCH,
    Records,
    to_packets,
    sum_records_by_key,
    take_records,
)
from playmart.llm.rows import materialize_to_parquet, broadcast_compressed
from playmart.llm.texts import slice_batches, hash_whitespace_words
from playmart.llm.trigrams import (
    CONTEXT,
    ENDING,
    MAX_RANK,
    PACKED_SCHEMA,
    Sharding,
    Vocabulary,
    pad_bigrams,
    most_frequent_keys,
    encode_ngram_keys,
    unpack_trigrams,
    packed,
    has_prediction_target,
)

SHARD_BYTES = 3 * 2**20
MAX_COMMON_WORDS = 2**20
MAX_HOT_BIGRAMS = 2**16
# The lowest-order distribution is uniform over the training vocabulary plus this many unseen words.
UNSEEN_WORDS = 2**21
# Per-word statistics: the unigram probability, and T and M for the word as a context.
WORD_STATISTICS = ["unigram", "total", "spare"]

# Minimum count within a slice of text for a bigram to be a hot-bigram candidate.
_HOT_BIGRAM_SLICE_THRESHOLD = 4
_TRIGRAMS_PER_ROW = 1024
_KEY_COUNTS_SCHEMA = "key long, count long"
_PACKED_COUNTS_SCHEMA = f"{PACKED_SCHEMA}, count array<long>"
_WORD_COUNTS_SCHEMA = (
    "key long, total long, n1 long, n2 long, n3 long, n4 long, n5 long, before long"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Discounts:
    """Discounts for counts of 0, 1, 2, and 3 or more."""

    amounts: tuple[float, float, float, float]

    @classmethod
    def estimate(
        cls, df: DataFrame, ngrams_with_count: Callable[[int], Column]
    ) -> "Discounts":
        """Estimate discounts from counts of counts 1 to 4, using count / 2 if data is sparse."""
        counts = np.arange(1, 4)
        histogram = np.array(
            df.agg(*(total(ngrams_with_count(count)) for count in range(1, 5))).first()
        )
        with np.errstate(all="ignore"):
            scale = histogram[0] / (histogram[0] + 2 * histogram[1])
            amounts = counts - (counts + 1) * scale * histogram[1:] / histogram[:-1]
        is_valid = ((amounts > 0) & (amounts < counts)).all()
        return cls((0.0, *(amounts if is_valid else counts / 2).tolist()))

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count."""
        return np.array(self.amounts)[np.minimum(counts, 3)]


@dataclass(frozen=True)
class WordSummary:
    """`WORD_STATISTICS` for the `common` words, indexed by rank, and defaults for `unseen` words.

    `discounts` holds the bigram discounts.
    """

    common: np.ndarray
    unseen: np.ndarray
    discounts: Discounts


@dataclass(frozen=True)
class TrigramModel:
    """Trigram `counts`, packed by context, and the statistics derived from them.

    `crowded` provides the `total`, `spare` and `continuations` of the hot bigrams, sorted by `key`.
    `rare_words` holds the `WORD_STATISTICS` of each `word` that is not in `summary`.
    """

    vocabulary: Callable[[], Vocabulary]
    sharding: Sharding
    counts: DataFrame
    discounts: Discounts
    crowded: Callable[[], Records]
    summary: WordSummary
    rare_words: DataFrame


def train_trigrams(
    trusted_df: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    max_common_words: int = MAX_COMMON_WORDS,
    max_hot_bigrams: int = MAX_HOT_BIGRAMS,
) -> TrigramModel:
    """Train on every `text`, including duplicates, using one shard per `shard_bytes` of text.

    `max_common_words` and `max_hot_bigrams` cap the broadcast size and do not affect probabilities.
    Texts with no words are ignored, and an empty corpus gives a uniform distribution.
    """
    if max_common_words > MAX_RANK:
        raise ValueError(
            f"at most {MAX_RANK} words can be common, not {max_common_words}"
        )
    spark = trusted_df.sparkSession
    texts_df = trusted_df.select("text")
    common_words = most_frequent_keys(
        texts_df.mapInArrow(_count_words, _KEY_COUNTS_SCHEMA), max_common_words
    )
    vocabulary = broadcast_compressed(spark, Vocabulary(common_words))
    bigrams_df = texts_df.mapInArrow(
        partial(_find_frequent_bigrams, vocabulary=vocabulary), _KEY_COUNTS_SCHEMA
    )
    num_shards = texts_df.agg(total(octet_length("text"))).first()[0] // shard_bytes + 1
    sharding = Sharding(num_shards, most_frequent_keys(bigrams_df, max_hot_bigrams))

    count_trigrams = partial(_count_trigrams, vocabulary=vocabulary, sharding=sharding)
    counts_df = materialize_to_parquet(
        texts_df.mapInArrow(count_trigrams, f"address long, {_PACKED_COUNTS_SCHEMA}")
        .groupBy("address")
        .applyInArrow(
            _pack_trigram_rows, f"{_PACKED_COUNTS_SCHEMA}, having array<long>"
        )
    )
    discounts = Discounts.estimate(counts_df, lambda count: col("having")[count])
    hot_bigrams = broadcast_compressed(
        spark, _aggregate_hot_bigrams(counts_df, sharding, discounts)
    )
    summary, rare_words_df = _word_statistics(
        _word_bigram_counts(counts_df, sharding), len(common_words)
    )
    return TrigramModel(
        vocabulary, sharding, counts_df, discounts, hot_bigrams, summary, rare_words_df
    )


def _sum_by_key(df: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        df.groupBy("key").agg(*(F.sum(name).alias(name) for name in df.columns[1:]))
    )


def _aggregate_hot_bigrams(
    counts_df: DataFrame, sharding: Sharding, discounts: Discounts
) -> Records:
    """Sum hot-bigram statistics across shards. Those of other bigrams are local to one shard."""

    def extract_hot_bigram_stats(batches: Batches) -> Iterator[Records]:
        for trigrams in unpack_trigrams(batches):
            for bigram_columns, is_context in ((CONTEXT, 1), (ENDING, 0)):
                keys = encode_ngram_keys(trigrams["words"][:, bigram_columns])
                is_hot = sharding.is_crowded(keys)
                hot_counts = trigrams["count"][is_hot]
                yield {
                    "key": keys[is_hot],
                    "total": hot_counts * is_context,
                    "spare": discounts.of(hot_counts) * is_context,
                    "continuations": np.full_like(hot_counts, 1 - is_context),
                }

    partial_sums_df = counts_df.drop("having").mapInArrow(
        lambda batches: map(
            pa.record_batch, sum_records_by_key(extract_hot_bigram_stats(batches))
        ),
        "key long, total long, spare double, continuations long",
    )
    sums = _sum_by_key(partial_sums_df).toArrow().sort_by("key")
    return {name: sums[name].to_numpy() for name in sums.column_names}


def _word_bigram_counts(counts_df: DataFrame, sharding: Sharding) -> DataFrame:
    """Aggregate bigram continuation counts by word.

    A bigram's continuation count is the number of distinct words that precede it. For the bigrams
    starting with a word, `total` sums these counts and `n1` to `n5` are their histogram (1 to 5+).
    `before` is the number of distinct words that precede the word itself.
    """
    suffixes_df = counts_df.select("key", "rare").mapInArrow(
        partial(_count_suffix_bigrams, sharding=sharding),
        f"address long, {_PACKED_COUNTS_SCHEMA}",
    )
    return _sum_by_key(
        suffixes_df.groupBy("address").applyInArrow(
            _aggregate_bigrams_by_word, _WORD_COUNTS_SCHEMA
        )
    )


def _word_statistics(
    words_df: DataFrame, num_common_words: int
) -> tuple[WordSummary, DataFrame]:
    """Return a summary of the common words and a DataFrame of statistics for the rare words."""
    bigram_discounts = Discounts.estimate(words_df, lambda count: col(f"n{count}"))
    backoff_mass = sum(
        col(f"n{count}") * bigram_discounts.amounts[min(count, 3)]
        for count in range(1, 6)
    )
    continuation_count = col("before")
    unigram_discounts = Discounts.estimate(
        words_df, lambda count: (continuation_count == count).cast("int")
    )
    discount = lit(list(unigram_discounts.amounts))[
        least(continuation_count, lit(3)).cast("int")
    ]
    vocab_size, num_bigrams, total_discount = words_df.agg(
        F.count("*"), total(continuation_count), total(discount)
    ).first()
    unseen_prob = (total_discount / num_bigrams if num_bigrams else 1) / (
        vocab_size + UNSEEN_WORDS
    )
    unigram_prob = (continuation_count - discount) / max(num_bigrams, 1) + unseen_prob
    float_columns = [
        column.cast("float") for column in (unigram_prob, col("total"), backoff_mass)
    ]
    stats_df = words_df.select("key", *float_columns).toDF("word", *WORD_STATISTICS)

    unseen_stats = np.array([unseen_prob, 1, 1], np.float32)
    common_stats = np.tile(unseen_stats, (num_common_words + 1, 1))
    word_ids, *columns = stats_df.where("word >= 0").toArrow().columns
    common_stats[word_ids.to_numpy()] = np.stack(
        [column.to_numpy() for column in columns], axis=1
    )
    return WordSummary(common_stats, unseen_stats, bigram_discounts), stats_df.where(
        "word < 0"
    )


def _count_by_key(chunks: Iterator[Records]) -> Iterator[Records]:
    unit_counts = ({**chunk, "count": np.ones_like(chunk["key"])} for chunk in chunks)
    return sum_records_by_key(unit_counts, limit=RECORDS_PER_BATCH)


def _to_keyed_records(trigrams: np.ndarray) -> Records:
    return {"key": encode_ngram_keys(trigrams), "words": trigrams}


def _count_words(batches: Batches) -> Batches:
    hashes = (
        hash_whitespace_words(batch["text"])[0] for batch in slice_batches(batches)
    )
    return map(
        pa.record_batch,
        _count_by_key({"key": chunk.view(np.int64)} for chunk in hashes),
    )


def _find_frequent_bigrams(
    batches: Batches, vocabulary: Callable[[], Vocabulary]
) -> Batches:
    extract_trigrams = vocabulary().trigrams
    for batch in slice_batches(batches):
        keys, counts = np.unique(
            encode_ngram_keys(extract_trigrams(batch["text"])[0][:, ENDING]),
            return_counts=True,
        )
        yield pa.record_batch({"key": keys, "count": counts}).filter(
            counts >= _HOT_BIGRAM_SLICE_THRESHOLD
        )


def _count_trigrams(
    batches: Batches, vocabulary: Callable[[], Vocabulary], sharding: Sharding
) -> Batches:
    extract_trigrams = vocabulary().trigrams
    windows = (extract_trigrams(batch["text"])[0] for batch in slice_batches(batches))
    for counts in _count_by_key(
        _to_keyed_records(chunk.compress(has_prediction_target(chunk), axis=0))
        for chunk in windows
    ):
        yield to_packets(counts, sharding.by_pair(counts["words"], CONTEXT), packed)


def _pack_trigram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a shard's trigram counts into rows without splitting a context across rows.

    `having` holds each row's counts of counts for 0 to 4.
    """
    for counts in sum_records_by_key(unpack_trigrams(batches)):
        keys = encode_ngram_keys(counts["words"][:, CONTEXT])
        sort_order = np.argsort(keys, kind="stable")
        counts = take_records(counts, sort_order)
        context_offsets = run_offsets(keys[sort_order])
        first_context_indices = run_offsets(context_offsets // _TRIGRAMS_PER_ROW)[:-1]
        offsets = np.union1d(
            context_offsets[first_context_indices], context_offsets[-1]
        )
        histograms = np.add.reduceat(
            counts["count"][:, None] == np.arange(5), offsets[:-1], dtype=int
        )
        yield pa.record_batch({**packed(counts, offsets), "having": list(histograms)})


def _count_suffix_bigrams(batches: Batches, sharding: Sharding) -> Batches:
    suffixes = (
        pad_bigrams(chunk["words"][:, ENDING]) for chunk in unpack_trigrams(batches)
    )
    for counts in _count_by_key(map(_to_keyed_records, suffixes)):
        yield to_packets(counts, sharding.of_keys(counts["key"]), packed)


def _aggregate_bigrams_by_word(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bigrams in sum_records_by_key(unpack_trigrams(batches)):
        word_indices, words = pd.factorize(bigrams["words"][:, ENDING].ravel())
        first_words, second_words, counts = (
            word_indices[::2],
            word_indices[1::2],
            bigrams["count"],
        )
        count_by_word = partial(np.bincount, minlength=len(words))
        histograms = {
            f"n{n}": count_by_word(first_words[np.minimum(counts, 5) == n])
            for n in range(1, 6)
        }
        totals = count_by_word(first_words, counts).astype(np.int64)
        yield pa.record_batch(
            {
                "key": words,
                "total": totals,
                **histograms,
                "before": count_by_word(second_words),
            }
        )
