"""Compute document perplexity under a sharded Kneser-Ney model by joining counts with text.

A trigram (u, v, w) is looked up in the shard for (v, w), which holds the model's trigrams with that
suffix and can therefore compute P(w | v). The same shard supplies the next word's backoff factor,
M(v, w) / T(v, w), where M is the discount mass and T the total count. Each word thus needs only one
lookup, and a document's code length in bits is a simple sum over shards. Rare-word statistics are
joined in advance to the shards that need them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    size,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from playmart.functions.columns import total
from playmart.llm.arrays import KeyIndex, from_lists, lookup_sorted, run_offsets
from playmart.llm.kneser_ney import (
    WORD_STATISTICS,
    Batches,
    Discounts,
    TrigramModel,
    WordSummary,
)
from playmart.llm.packets import (
    Records,
    to_packets,
    as_lists,
    read_packets,
    sum_adjacent_by_key,
    sum_records_by_key,
    take_records,
)
from playmart.llm.rows import (
    salted_cogroup,
    pack_row,
    materialize_to_parquet,
    broadcast_compressed,
    unpack_row,
)
from playmart.llm.texts import SMALL_BATCH_CONF, slice_batches
from playmart.llm.trigrams import (
    CONTEXT,
    ENDING,
    PACKED_SCHEMA,
    Sharding,
    Vocabulary,
    pad_bigrams,
    encode_ngram_keys,
    unpack_trigrams,
    packed,
    has_prediction_target,
    unpacked,
)
from playmart.operators.joins import skew_join
from playmart.scratch import spooled
from playmart.session import session_settings

LOOKUPS_PER_TASK = 2**22
PASSES = 5

# Bits are summed as integer multiples of this unit, so totals do not depend on summation order.
_BIT_UNIT = 2.0**-24
# Must be odd so that the multiplication preserves all bits of a tag.
_TAG_FACTOR = np.uint8(157)
_DEMAND_SCHEMA = "address long, key array<long>, asker array<long>, lookups long"
_WORDS_SCHEMA = "address long, word array<long>, " + ", ".join(
    f"{name} array<float>" for name in WORD_STATISTICS
)
_LOOKUPS_SCHEMA = f"address long, {PACKED_SCHEMA}, document array<long>"
_WEIGHTS_SCHEMA = (
    f"address long, {PACKED_SCHEMA}, weight array<float>, is_context array<boolean>"
)
_SCORES_SCHEMA = "address long, key array<long>, bits array<long>, scored array<long>"
_SUMS_SCHEMA = "key long, bits long, scored long"


def with_perplexity(
    documents: DataFrame,
    model: TrigramModel,
    num_passes: int = PASSES,
    lookups_per_task: int = LOOKUPS_PER_TASK,
) -> DataFrame:
    """Add each text's per-word `perplexity`, including its end token; null if it has no words.

    Shards are joined in `num_passes` passes. Each pass rereads the texts and frees its shuffle
    files, so more passes use less disk. A shard with more than `lookups_per_task` lookups is
    replicated across tasks. Identical texts get identical results. Scores are joined back on a
    64-bit hash of ID and text, so rows with a hash collision would get their combined perplexity.
    """
    document_key = xxhash64("doc_id", "text")
    texts_df = documents.select(document_key.alias("document"), "text")
    num_passes = min(num_passes, model.sharding.shards)
    pass_sharding = replace(
        model.sharding, shards=math.ceil(model.sharding.shards / num_passes)
    )
    routes = _ShardRouter(model.vocabulary, pass_sharding, num_passes)
    with session_settings(documents.sparkSession, SMALL_BATCH_CONF):
        demand_df, rare_words_df = _compute_shard_demand(
            texts_df, model, routes, lookups_per_task
        )
    skewed_shards_df = _find_skewed_shards(demand_df, "lookups", lookups_per_task)
    num_reducers = (
        math.ceil(demand_df.agg(total("lookups")).first()[0] / lookups_per_task) + 1
    )
    get_summary = broadcast_compressed(documents.sparkSession, model.summary)
    get_hot_bigrams = model.crowded

    def score_shard(asked: pa.Table, known: pa.Table) -> pa.Table:
        return _score_lookups(
            asked, _ModelShard(known, get_summary(), get_hot_bigrams()), num_reducers
        )

    shards_by_pass = (_PassShards(routes, pass_id) for pass_id in range(num_passes))
    with session_settings(documents.sparkSession, SMALL_BATCH_CONF):
        pass_results = [
            materialize_to_parquet(
                _bits(
                    texts_df,
                    _model_packets_for_pass(model, rare_words_df, shards),
                    skewed_shards_df,
                    shards,
                    score_shard,
                )
            )
            for shards in shards_by_pass
        ]
    bits_per_word = try_divide(F.sum("bits") * _BIT_UNIT, F.sum("scored"))
    perplexity = F.pow(2.0, bits_per_word).alias("perplexity")
    scores_df = reduce(DataFrame.union, pass_results).groupBy("key").agg(perplexity)
    return unpack_row(
        skew_join(pack_row(documents, key=document_key), scores_df, ["key"], "left"),
        "perplexity",
    )


@dataclass(frozen=True)
class _ShardRouter:
    """Maps a trigram's suffix to a pass and a shard; `sharding` partitions within a single pass.

    The pass is derived from a one-byte tag of each suffix word, so each pass can filter out the
    trigrams of other passes before doing any expensive work.
    """

    vocabulary: Callable[[], Vocabulary]
    sharding: Sharding
    passes: int

    def ending_tags(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Return the tags of the last two columns of `words`."""
        return map(self.vocabulary().tags, words.T[-2:])

    def parts(self, first_tags: np.ndarray, second_tags: np.ndarray) -> np.ndarray:
        """Return the pass ID for each pair of suffix tags."""
        return (first_tags * _TAG_FACTOR + second_tags).astype(
            np.uint32
        ) * self.passes >> 8

    def addresses(self, trigrams: np.ndarray, pass_ids: np.ndarray | int) -> np.ndarray:
        """Return the shard address of each trigram, given its pass ID."""
        return self.sharding.by_pair(trigrams, ENDING) * self.passes + pass_ids


@dataclass(frozen=True)
class _PassShards:
    """The subset of shards joined in a single pass."""

    routes: _ShardRouter
    part: int

    def choose(self, first_tags: np.ndarray, second_tags: np.ndarray) -> np.ndarray:
        """Return the indices of the suffix tag pairs that belong to this pass."""
        return np.flatnonzero(self.routes.parts(first_tags, second_tags) == self.part)

    def own(self, records: Records) -> Records:
        """Filter to the records whose last two `words` belong to this pass."""
        return take_records(
            records, self.choose(*self.routes.ending_tags(records["words"]))
        )

    def send(self, records: Records) -> pa.RecordBatch:
        """Group records into packets by shard. All records must belong to this pass."""
        return to_packets(
            records, self.routes.addresses(records["words"], self.part), packed
        )


class _LookupTable:
    """A key-value lookup returning `default` for unknown keys and the first of any duplicates."""

    def __init__(self, default: float, *chunks: tuple[np.ndarray, np.ndarray]):
        keys, values = map(np.concatenate, zip(*chunks))
        self._keys = KeyIndex(keys)
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.find(keys)]


class _ModelShard:
    """The subset of the model needed to score the lookups for one shard address."""

    def __init__(self, known: pa.Table, summary: WordSummary, crowded: Records):
        list_columns = ("key", "rare", "weight", "is_context")
        records = unpacked({name: from_lists(known[name])[0] for name in list_columns})
        trigrams = take_records(
            records, np.flatnonzero(np.logical_not(records["is_context"]))
        )
        contexts = take_records(records, np.flatnonzero(records["is_context"]))
        suffix_counts = np.unique(
            encode_ngram_keys(trigrams["words"][:, ENDING]), return_counts=True
        )
        # A bigram that only occurs at the end of a text is not a context.
        hot_contexts = take_records(crowded, np.flatnonzero(crowded["total"]))
        hot_backoffs = (
            hot_contexts["key"],
            hot_contexts["spare"] / hot_contexts["total"],
        )
        self._weights = _LookupTable(0.0, (trigrams["key"], trigrams["weight"]))
        self._backoffs = _LookupTable(
            1.0, hot_backoffs, (contexts["key"], contexts["weight"])
        )
        self._continuations = _LookupTable(
            0, (crowded["key"], crowded["continuations"]), suffix_counts
        )
        self._discounts = summary.discounts

        words, *statistics = (
            from_lists(known[name])[0] for name in ["word", *WORD_STATISTICS]
        )
        self._rare_places = _LookupTable(
            -1, (words, len(summary.common) + np.arange(len(words)))
        )
        rows = [summary.common, np.stack(statistics, axis=1), summary.unseen]
        self._unigram, self._total, self._spare = np.vstack(rows).T

    def bits(self, lookups: Records) -> np.ndarray:
        """Return each trigram's contribution to the code length of its text, in bits.

        A text's final trigram ends in two boundary tokens and contributes the backoff factor of
        the text's first word.
        """
        suffixes = lookups["words"][:, ENDING]
        bigram_keys, (context_idx, word_idx) = encode_ngram_keys(suffixes), map(
            self._places, suffixes.T
        )
        continuation_counts = self._continuations[bigram_keys]
        discounted_counts = continuation_counts - self._discounts.of(
            continuation_counts
        )
        bigram_probs = (
            discounted_counts + self._spare[context_idx] * self._unigram[word_idx]
        ) / self._total[context_idx]
        factor = np.where(
            has_prediction_target(lookups["words"]),
            self._weights[lookups["key"]] + bigram_probs,
            1.0,
        )
        return -np.log2(factor * self._backoffs[bigram_keys])

    def _places(self, codes: np.ndarray) -> np.ndarray:
        indices = codes.copy()
        rare_positions = np.flatnonzero(codes < 0)
        indices[rare_positions] = self._rare_places[codes[rare_positions]]
        return indices


def _compute_shard_demand(
    texts_df: DataFrame,
    model: TrigramModel,
    routes: _ShardRouter,
    requests_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the number of `lookups` per `address` and the rare-word packets they require."""
    count_demand = partial(_demand_packets, routes=routes, sharding=model.sharding)
    words_df = model.rare_words.mapInArrow(
        partial(_word_packets, sharding=model.sharding), _WORDS_SCHEMA
    )
    with spooled(
        texts_df.select("text").mapInArrow(count_demand, _DEMAND_SCHEMA)
    ) as packets_df:
        aggregations = F.sum("lookups").alias("lookups"), F.sum(size("key")).alias(
            "requests"
        )
        demand_df = materialize_to_parquet(
            packets_df.groupBy("address").agg(*aggregations)
        )
        skewed_shards_df = _find_skewed_shards(demand_df, "requests", requests_per_task)
        requests_df = packets_df.filter("lookups = 0").withColumn(
            "origin", spark_partition_id()
        )
        responses_df = salted_cogroup(
            requests_df,
            words_df,
            skewed_shards_df,
            col("origin"),
            _resolve_word_requests,
            _WORDS_SCHEMA,
        )
        return demand_df, materialize_to_parquet(responses_df)


def _find_skewed_shards(
    demand_df: DataFrame, load_column: str, load_per_task: int
) -> DataFrame:
    salt_counts_df = demand_df.select(
        "address", ceil(col(load_column) / load_per_task).alias("lanes")
    )
    return materialize_to_parquet(salt_counts_df.filter("lanes > 1"))


def _model_packets_for_pass(
    model: TrigramModel, rare_words_df: DataFrame, share: _PassShards
) -> DataFrame:
    """Return the weight and rare-word packets for the shards of one pass."""
    compute_weights = partial(
        _weights, share=share, discounts=model.discounts, crowded=model.crowded
    )
    words_df = rare_words_df.filter(col("address") % share.routes.passes == share.part)
    weights_df = model.counts.drop("having").mapInArrow(
        compute_weights, _WEIGHTS_SCHEMA
    )
    packets_df = weights_df.unionByName(words_df, allowMissingColumns=True)
    # Spark converts long runs of null lists to Arrow much more slowly than empty lists.
    list_columns = (
        coalesce(name, array()).alias(name) for name in packets_df.columns[1:]
    )
    return packets_df.select("address", *list_columns)


def _bits(
    texts_df: DataFrame,
    known: DataFrame,
    skewed_shards_df: DataFrame,
    share: _PassShards,
    score_shard: Callable,
) -> DataFrame:
    """Compute the `bits` and the number of `scored` words per document `key` for one pass."""
    build_lookups = partial(_lookup_packets, share=share)
    # A retried task may split its packets differently, but each lookup keeps the same salt.
    lookups_df = texts_df.mapInArrow(build_lookups, _LOOKUPS_SCHEMA).withColumn(
        "origin", spark_partition_id()
    )
    scores_df = salted_cogroup(
        lookups_df, known, skewed_shards_df, col("origin"), score_shard, _SCORES_SCHEMA
    )
    return scores_df.groupBy("address").applyInArrow(_sum_by_document, _SUMS_SCHEMA)


def _demand_packets(
    batches: Batches, routes: _ShardRouter, sharding: Sharding
) -> Batches:
    extract_trigrams = routes.vocabulary().trigrams
    for batch in slice_batches(batches):
        trigrams, _ = extract_trigrams(batch["text"])
        suffixes = trigrams[:, ENDING]
        addresses = routes.addresses(
            trigrams, routes.parts(*routes.ending_tags(suffixes))
        )
        rare_rows, rare_columns = np.nonzero(suffixes < 0)
        rare_words = {
            "key": suffixes[rare_rows, rare_columns],
            "asker": addresses[rare_rows].astype(np.int64),
        }
        requests = to_packets(rare_words, sharding.of_keys(rare_words["key"]))
        yield requests.append_column("lookups", pa.repeat(0, len(requests)))
        unique_addresses, lookup_counts = np.unique(addresses, return_counts=True)
        empty_lists = as_lists(
            rare_words, np.zeros(len(unique_addresses) + 1, np.int64)
        )
        yield pa.record_batch(
            {
                "address": unique_addresses.astype(np.int64),
                **empty_lists,
                "lookups": lookup_counts,
            }
        )


def _word_packets(batches: Batches, sharding: Sharding) -> Batches:
    for batch in batches:
        words = {name: batch[name].to_numpy() for name in batch.column_names}
        yield to_packets(words, sharding.of_keys(words["word"]))


def _resolve_word_requests(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Join requests (`asked`) to word statistics (`known`), deduplicated per requesting shard."""
    words = {name: from_lists(known[name])[0] for name in ["word", *WORD_STATISTICS]}
    requested_keys, requesters = (
        from_lists(asked[name])[0] for name in ("key", "asker")
    )
    indices = KeyIndex(words["word"]).find(requested_keys)
    stride = len(words["word"]) + 1
    matches = np.sort((requesters * stride + indices)[indices >= 0])
    requesters, indices = np.divmod(matches[run_offsets(matches)[:-1]], stride)
    return pa.table(to_packets(take_records(words, indices), requesters))


def _lookup_packets(batches: Batches, share: _PassShards) -> Batches:
    extract_trigrams = share.routes.vocabulary().some_trigrams
    for batch in slice_batches(batches):
        words, sizes = extract_trigrams(batch["text"], share.choose)
        yield share.send(
            {"words": words, "document": batch["document"].to_numpy().repeat(sizes)}
        )


def _weights(
    batches: Batches,
    share: _PassShards,
    discounts: Discounts,
    crowded: Callable[[], Records],
) -> Batches:
    """Yield trigram weights (discounted count / M) and backoffs (M / T) for non-hot contexts."""

    def pack_weights(
        words: np.ndarray, weights: np.ndarray, is_context: bool
    ) -> pa.RecordBatch:
        context_flags = np.full(len(words), is_context)
        return share.send(
            {
                "words": words,
                "weight": weights.astype("f4"),
                "is_context": context_flags,
            }
        )

    hot_bigrams = crowded()
    for trigrams in unpack_trigrams(batches):
        words, counts = trigrams["words"], trigrams["count"]
        keys = encode_ngram_keys(words[:, CONTEXT])
        discount_mass = discounts.of(counts)
        offsets = run_offsets(keys)
        local_mass = np.add.reduceat(discount_mass, offsets[:-1]).repeat(
            np.diff(offsets)
        )
        pass_records = share.own(
            {
                "words": words,
                "key": keys,
                "kept": counts - discount_mass,
                "spare": local_mass,
            }
        )
        global_mass = lookup_sorted(
            hot_bigrams["key"],
            hot_bigrams["spare"],
            pass_records["key"],
            pass_records["spare"],
        )
        yield pack_weights(
            pass_records["words"], pass_records["kept"] / global_mass, False
        )
        bigrams = {
            "key": keys,
            "words": words[:, CONTEXT],
            "total": counts,
            "spare": discount_mass,
        }
        contexts = sum_adjacent_by_key(share.own(bigrams))
        is_hot = share.routes.sharding.is_crowded(contexts["key"])
        unsplit_contexts = take_records(contexts, np.flatnonzero(~is_hot))
        yield pack_weights(
            pad_bigrams(unsplit_contexts["words"]),
            unsplit_contexts["spare"] / unsplit_contexts["total"],
            True,
        )


def _score_lookups(asked: pa.Table, shard: _ModelShard, num_reducers: int) -> pa.Table:
    """Score one shard's lookups and return packets of partial sums, partitioned by document."""

    def score_batch(lookups: Records) -> Records:
        bits = (shard.bits(lookups) / _BIT_UNIT).round().astype(np.int64)
        scored = has_prediction_target(lookups["words"]).astype(np.int64)
        return sum_adjacent_by_key(
            {"key": lookups["document"], "bits": bits, "scored": scored}
        )

    empty_sums = dict.fromkeys(["key", "bits", "scored"], np.zeros(0, np.int64))
    sums = next(
        sum_records_by_key(map(score_batch, unpack_trigrams(asked.to_batches()))),
        empty_sums,
    )
    return pa.table(to_packets(sums, sums["key"] % num_reducers))


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(pa.record_batch, sum_records_by_key(read_packets(batches)))
