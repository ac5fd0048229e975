"""Integer encoding and sharding of word trigrams.

Words are split on whitespace and identified by their 64-bit hash, so the vocabulary is unbounded.
Trigrams are the rows of a matrix of word codes: 0 for a text boundary, the rank for a common word,
and the hash with its sign bit set for any other. Ranks only make trigrams cheaper to shuffle. The
choice of common words and hot (skewed) bigrams never affects results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from playmart.llm.arrays import KeyIndex, sizes_to_offsets, splitmix64, to_list_array
from playmart.llm.packets import Records, as_lists, read_packets
from playmart.llm.rows import materialize_to_parquet
from playmart.llm.texts import hash_whitespace_words

# Column slices for the two bigrams of a trigram (u, v, w): (u, v) and (v, w).
CONTEXT, ENDING = slice(0, 2), slice(1, 3)
# Schema of `packed` trigrams: three ranks bit-packed into one long, plus hashes of unranked words.
PACKED_SCHEMA = "key array<long>, rare array<long>"

_RANK_BITS = 21
_NO_RANK = 2**_RANK_BITS - 1
MAX_RANK = _NO_RANK - 1
# Larger than every rank so that common words give unique keys, and odd so that hashes lose no bits.
_KEY_BASE = 2**_RANK_BITS + 1
_SIGN_BIT = -(2**63)
_STEPS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the `common` words, ordered by rank starting at 1."""

    common: KeyIndex

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all trigrams and their count per text, with two boundary tokens between texts.

        A text's last trigram ends in two boundary tokens and has no prediction target. The returned
        matrix is a view.
        """
        hashes, counts = hash_whitespace_words(texts)
        codes = _add_boundary_tokens(self._codes(hashes.view(np.int64)), counts)
        return sliding_window_view(codes, 3), counts + 2

    def some_trigrams(
        self, texts: pa.Array, selector: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `trigrams`, but only at the positions returned by `selector`.

        `selector` receives the `tags` of each trigram's last two words. Words outside the selected
        trigrams are not looked up.
        """
        hashes, counts = hash_whitespace_words(texts)
        hashes = _add_boundary_tokens(hashes.view(np.int64), counts)
        tags = hashes.astype(np.uint8)
        positions = selector(tags[1:-1], tags[2:])
        selected_hashes = np.stack(
            [hashes[offset:].take(positions) for offset in range(3)], axis=1
        ).ravel()
        codes = self._codes(selected_hashes) * (selected_hashes != 0)
        return codes.reshape(-1, 3), np.diff(
            np.searchsorted(positions, sizes_to_offsets(counts + 2))
        )

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """Return the low byte of each word's hash, or 0 for a boundary token."""
        return self._common_tags.take(codes, mode="clip") | np.minimum(codes, 0).astype(
            np.uint8
        )

    @cached_property
    def _common_tags(self) -> np.ndarray:
        return np.insert(self.common.keys.astype(np.uint8), 0, 0)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        codes = self.common.find(hashes) + 1
        rare_indices = np.flatnonzero(codes == 0)
        codes[rare_indices] = hashes[rare_indices] | _SIGN_BIT
        return codes


def _add_boundary_tokens(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.insert(words, sizes_to_offsets(counts).repeat(2), 0)


@dataclass(frozen=True)
class Sharding:
    """The number of `shards`, and the keys of hot bigrams (`crowded`) too large for one shard."""

    shards: int
    crowded: KeyIndex

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to a shard."""
        hashes = splitmix64(keys.view(np.uint64)) >> 32
        return (hashes * np.uint64(self.shards) >> 32).astype(np.uint32)

    def is_crowded(self, bigram_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that belong to hot bigrams."""
        return self.crowded.find(bigram_keys) >= 0

    def by_pair(self, trigrams: np.ndarray, bigram: slice) -> np.ndarray:
        """Shard trigrams by their `bigram`, salting hot bigrams across all shards."""
        bigram_keys = encode_ngram_keys(trigrams[:, bigram])
        return self.of_keys(
            bigram_keys + encode_ngram_keys(trigrams) * self.is_crowded(bigram_keys)
        )


def encode_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each row of word codes as a 64-bit key. Leading boundary tokens do not affect it."""
    return reduce(lambda key, code: key * _KEY_BASE + code, ngrams.T)


def has_prediction_target(trigrams: np.ndarray) -> np.ndarray:
    """Return a mask of the trigrams ending in a word, or in the boundary token right after one."""
    return (trigrams[:, 1] | trigrams[:, 2]) != 0


def pad_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Left-pad bigrams with a boundary token so that they can be packed as trigrams."""
    return np.pad(bigrams, [(0, 0), (1, 0)])


def packed(records: Records, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Convert records to list arrays like `as_lists`, bit-packing the trigrams in `words`."""
    codes = records["words"].ravel()
    rare_indices = np.flatnonzero(codes < 0)
    first, second, third = (np.maximum(records["words"], -1) & _NO_RANK).T
    values = {
        name: column for name, column in records.items() if name not in ("key", "words")
    }
    return {
        "key": to_list_array(
            (first << _RANK_BITS | second) << _RANK_BITS | third, offsets
        ),
        "rare": to_list_array(
            codes[rare_indices], np.searchsorted(rare_indices, 3 * offsets)
        ),
        **as_lists(values, offsets),
    }


def unpacked(records: Records) -> Records:
    """Decode `packed` records, restoring their `words` and n-gram `key`."""
    values = dict(records)
    ranks = [values["key"] >> _RANK_BITS * slot & _NO_RANK for slot in (2, 1, 0)]
    words = np.stack(ranks, axis=1)
    words[words == _NO_RANK] = values.pop("rare")
    return {**values, "key": encode_ngram_keys(words), "words": words}


def unpack_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Decode `packed` rows into records, in batches of bounded size."""
    return map(unpacked, read_packets(batches))


def most_frequent_keys(counts: DataFrame, limit: int) -> KeyIndex:
    """Return up to `limit` values of `key` with the highest total `count`, which must exceed 1.

    A histogram determines the count cutoff, so only the selected keys are sorted and collected.
    """
    totals = (
        counts.groupBy("key").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    count_bin = floor(log2("count") * _STEPS_PER_DOUBLING).cast("short").alias("step")
    binned = materialize_to_parquet(totals.select("key", count_bin))
    histogram = sorted(binned.groupBy("step").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([num_keys for _, num_keys in histogram])
    top_bins = [
        row["step"]
        for row, num_keys in zip(histogram, cumulative_counts)
        if num_keys <= limit
    ]
    top_keys = binned.filter(col("step").isin(top_bins)).toArrow()
    ranked = top_keys.sort_by([("step", "descending"), ("key", "ascending")])
    return KeyIndex(ranked["key"].to_numpy())
