"""Vectorized word splitting and hashing within a Spark task.

Texts are processed in slices of about a megabyte, so a task's memory usage depends on its longest
text and not on the size of its partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playmart.llm.arrays import slices_by_size, splitmix64

SLICE_BYTES = 2**20
# Spark's default 64 MB batches would just be buffered, in several copies, until they are sliced.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
SPACE = 0x20
# Matches the same words as `split_on_whitespace`, for use in Spark's built-in functions.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Added to each text's byte size to bound the number of empty texts in a slice.
_TEXT_OVERHEAD_BYTES = 128
# Spans up to this length use vectorized hashing, eight bytes at a time.
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about `limit` bytes, keeping each text intact."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slices_by_size(sizes + _TEXT_OVERHEAD_BYTES, limit)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_text_slices` to its `text` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column one slice at a time."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts, limit)]
        )

    return text_udf


def to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and offsets, with a space after each text. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to code points. Each invalid byte becomes one surrogate code point."""
    text = data.tobytes().decode(errors="surrogateescape")
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in valid UTF-8."""
    return np.flatnonzero(data & 0xC0 != 0x80)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space in `data`.

    Word i is `data[starts[i]:ends[i]]`, and text t has the words `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalizing them."""
    data, offsets = to_space_terminated_bytes(texts)
    return _extract_words(data, offsets, _is_non_whitespace(data))


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and counts of `split_on_whitespace`, without copying the words."""
    data, offsets = to_space_terminated_bytes(texts)
    starts, ends = _find_word_spans(_is_non_whitespace(data))
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(ends, offsets))


def extract_lowercase_words(
    texts: pa.Array, char_class: str = r"[\p{L}\p{M}\p{N}]"
) -> Words:
    """Lowercase the texts and extract each run of characters matching `char_class` as a word."""
    data, offsets = to_space_terminated_bytes(pc.utf8_lower(texts))
    in_word = _char_class_mask(char_class, 256).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = decode_code_points(data[non_ascii])
        byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        in_word[non_ascii] = np.repeat(
            _char_class_mask(char_class, int(code_points.max()) + 1)[code_points],
            byte_widths,
        )
    return _extract_words(data, offsets, in_word)


def _char_class_mask(char_class: str, limit: int) -> np.ndarray:
    """Return a boolean mask of the code points below `limit` that match `char_class`."""
    alphabet = (
        np.arange(limit, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(limit, bool)
    for match in regex.finditer(f"{char_class}+", alphabet):
        mask[match.start() : match.end()] = True
    return mask


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def _find_word_spans(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _extract_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    starts, ends = _find_word_spans(in_word)
    delimited, keep_mask = data.copy(), in_word.copy()
    delimited[ends], keep_mask[ends] = SPACE, True
    new_ends = np.cumsum(ends - starts + 1) - 1
    return Words(
        delimited[keep_mask],
        new_ends - (ends - starts),
        new_ends,
        np.searchsorted(ends, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span `data[start:end]`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.view(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ blocks)
        pending = pending[sizes[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(padded[starts[span] : ends[span]])
    return hashes
