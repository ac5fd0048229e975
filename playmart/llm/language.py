"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest
context in which it was observed, after one escape for each longer context. Escapes follow method C
with exclusions (Moffat, 1990). The counts are frozen after training, so a text has one exact code
length per language, and the language with the shortest code is predicted.

Texts are normalized to lowercase words, each followed by one space, since digits and punctuation
carry little language signal. Texts are never truncated. A text that is null or has no letters is
labelled `und` with score 0, as is every text if the model is empty. Ties are broken alphabetically
by language name.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    lit,
    octet_length,
    regexp_like,
    when,
)

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import lookup_sorted, run_offsets
from playmart.llm.rows import clean_text
from playmart.llm.sampling import bounded_sample
from playmart.llm.texts import (
    SPACE,
    extract_lowercase_words,
    make_text_udf,
    iter_text_slices,
)

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 2**24

# Byte strings are packed into an int64 behind a leading 1, which leaves room for seven bytes.
_MAX_ORDER = 6
_LETTERS = r"[\p{L}\p{M}]"
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, stored as two sorted lookup tables.

    `grams` holds the observed n-grams (a context plus the next byte) and `gram_bits` the cost of
    that byte in that context. `escape_bits` holds the escape cost for each of the `contexts`.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, windows: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from the counts of all windows of `order` + 1 bytes."""
        levels, lower_order_table = [], None
        for length in range(1, order + 2):
            ngrams, inverse = np.unique(
                _suffix_keys(windows, length), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts)
            offsets = run_offsets(ngrams >> 8)
            starts = offsets[:-1]
            distinct_counts = np.diff(offsets)
            context_mass = np.add.reduceat(ngram_counts, starts) + distinct_counts
            denominators = np.repeat(context_mass, distinct_counts)
            # An escape excludes this context's bytes, reducing the cost in the lower-order context.
            if lower_order_table is None:
                excluded_prob = distinct_counts / 256
            else:
                lower_order_probs = lookup_sorted(
                    *lower_order_table, _suffix_keys(ngrams, length - 1)
                )
                excluded_prob = np.add.reduceat(lower_order_probs, starts)
            escape_bits = np.log2(context_mass / distinct_counts) + np.log2(
                1 - excluded_prob
            )
            levels.append(
                (
                    ngrams,
                    np.log2(denominators / ngram_counts),
                    ngrams[starts] >> 8,
                    escape_bits,
                )
            )
            lower_order_table = ngrams, ngram_counts / denominators
        return cls(*map(np.concatenate, zip(*levels)))

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given the preceding bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        for length in range(order + 1, 0, -1):
            ngrams = _suffix_keys(windows[pending], length)
            cost = lookup_sorted(self.grams, self.gram_bits, ngrams, np.nan)
            is_escape = np.isnan(cost)
            cost[is_escape] = lookup_sorted(
                self.contexts, self.escape_bits, ngrams[is_escape] >> 8
            )
            bits[pending] += cost
            pending = pending[is_escape]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree of the given `order` per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of code lengths in bits, and bytes encoded per text."""
        windows, offsets = _windows(texts, self.order)
        encoded = pa.array(windows).dictionary_encode()
        unique_windows = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        sizes = np.diff(offsets)
        bits = np.zeros((len(texts), len(self.trees)))
        sort_order = np.argsort(unique_windows)
        costs = np.empty(len(unique_windows))
        for column, tree in enumerate(self.trees.values()):
            costs[sort_order] = tree.code_lengths(
                unique_windows[sort_order], self.order
            )
            bits[sizes > 0, column] = np.add.reduceat(
                costs.take(inverse), offsets[:-1][sizes > 0]
            )
        return bits, sizes

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, returning the struct described in `identify_language`."""
        bits, sizes = self.code_lengths(texts)
        lang_index = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scorable = (sizes > 0) & bool(self.trees)
        if is_scorable.any():
            min_bits = bits[is_scorable].min(axis=1)
            lang_index[is_scorable], bits_per_byte[is_scorable] = (
                bits[is_scorable].argmin(axis=1),
                min_bits / sizes[is_scorable],
            )
            score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits[is_scorable]).sum(
                axis=1
            )
        lang = pa.array([*self.trees, UNDETERMINED]).take(lang_index)
        fields = [lang, pa.array(score), pa.array(bits_per_byte, mask=~is_scorable)]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def train_languages(
    labelled_df: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a `text` containing letters; duplicates count once.

    Whole texts are sampled up to a budget of `sample_bytes`, split evenly across languages. This
    bounds both the counts collected to the driver and the model sent to the executors.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}, not {order}")
    valid_df = labelled_df.filter(col("lang").isNotNull())
    bytes_per_lang = sample_bytes // max(valid_df.select("lang").distinct().count(), 1)
    examples_df = valid_df.select(
        "lang", _clean_text_if_has_letters("text").alias("text")
    ).filter("text IS NOT NULL")
    sample_df = bounded_sample(
        examples_df, col("lang"), col("text"), bytes_per_lang, octet_length("text")
    )
    counts = (
        sample_df.mapInArrow(
            partial(_count_byte_ngrams, order=order),
            "lang string, window long, count long",
        )
        .groupBy("lang", "window")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.from_counts(
            lang_counts["window"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_language(model: LanguageModel, text: ColumnOrName) -> Column:
    """Return a struct of the most likely `lang`, its posterior `score` and its `bits_per_byte`."""
    result_type = "struct<lang: string, score: double, bits_per_byte: double>"
    return make_text_udf(model.verdicts, result_type, _SLICE_BYTES)(
        _clean_text_if_has_letters(text)
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose text is in one of `languages` (default: all languages in the model).

    A row is dropped if no language reaches `min_score`, or if the best match exceeds
    `max_bits_per_byte`, e.g. for an unseen script. Duplicate rows are all kept or all dropped.
    """

    def is_accepted(prediction: Column) -> Column:
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return (
            prediction["lang"].isin(
                list(model.trees if languages is None else languages)
            )
            & is_confident
        )

    # Bind the prediction to a lambda argument so it is evaluated once, not once per reference.
    return documents_df.filter(
        exists(array(identify_language(model, "text")), is_accepted)
    )


def _clean_text_if_has_letters(text: ColumnOrName) -> Column:
    return when(regexp_like(text, lit(r"\p{L}")), clean_text(text))


def _suffix_keys(windows: np.ndarray, length: int) -> np.ndarray:
    return windows & (256**length - 1) | 256**length


def _windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and its `order` preceding bytes as one integer, plus the text offsets.

    Windows at the start of a text are left-padded with spaces.
    """
    words = extract_lowercase_words(texts, _LETTERS)
    offsets = np.append(words.starts, len(words.data))[words.offsets]
    padded = np.concatenate([np.zeros(7, np.uint8), words.data, np.zeros(1, np.uint8)])
    windows = np.ndarray(len(words.data), ">i8", padded, strides=(1,)) & (
        256 ** (order + 1) - 1
    )
    for prefix_len in range(1, order + 1):
        indices = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        spaces = int.from_bytes([SPACE] * (order + 1 - prefix_len)) * 256**prefix_len
        windows[indices] = windows[indices] & (256**prefix_len - 1) | spaces
    return windows, offsets


def _count_byte_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                windows, counts = np.unique(
                    _windows(texts[text_slice], order)[0], return_counts=True
                )
                columns = [pa.repeat(lang, len(windows)), windows, counts]
                yield pa.record_batch(columns, names=["lang", "window", "count"])
