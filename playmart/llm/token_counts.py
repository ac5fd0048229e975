"""Exact token counts for a byte-level BPE tokenizer, without materializing the tokens.

The tokenizer is compiled into transducers. A short text is counted in the task that reads it. A
long one is split into chunks at arbitrary positions, and any task can compute a chunk's state map:
its output and end state for every possible start state. Maps compose associatively, so a text's
maps are combined pairwise, as in the up-sweep of a prefix scan.

Counts match those of the `tokenizers` library without added special tokens. A special token's
string inside a text counts as a single token, which is also that library's default.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)
from tokenizers import Regex, pre_tokenizers

from playmart.llm.arrays import sizes_to_offsets
from playmart.llm.rows import clean_text, materialize_to_parquet
from playmart.llm.texts import (
    character_starts,
    decode_code_points,
    to_space_terminated_bytes,
    make_text_udf,
    iter_text_slices,
)
from playmart.llm.transducers import CharKind, MergeTransducer, Scanner

CHUNK_CHARACTERS = 2**15

# `head` is a chunk's text before the first point where the transducers reset from any state.
# `tokens` is the count between the first and last reset, and `tail` is the text after the last,
# which determines the end state. Without a reset, `head` is the whole chunk and `tail` is null.
_STATE_MAP_SCHEMA = "struct<head: string, tokens: bigint, tail: string>"
_STATE_MAP_ARROW_TYPE = pa.struct(
    {"head": pa.string(), "tokens": pa.int64(), "tail": pa.string()}
)
_TEXT_BOUNDARY = {"head": "", "tokens": 0, "tail": ""}
_SPECIAL_TOKEN = {"head": "", "tokens": 1, "tail": ""}
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class CompiledTokenizer:
    """A tokenizer's two transducers and its special token strings (`specials`), longest first."""

    scanner: Scanner
    merges: MergeTransducer
    specials: tuple[str, ...]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, treating special token strings as ordinary text."""
        slice_counts = [
            self._slice_counts(texts[text_slice])
            for text_slice in iter_text_slices(texts, _SLICE_BYTES)
        ]
        return np.concatenate([np.zeros(0, np.int64), *slice_counts])

    def _slice_counts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_space_terminated_bytes(texts)
        char_offsets = character_starts(data)
        kinds = self.scanner.kinds.take(decode_code_points(data))
        kinds[np.searchsorted(char_offsets, offsets[1:] - 1)] = CharKind.END
        word_offsets = np.append(
            char_offsets[self.scanner.word_starts(kinds)], len(data)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        tokens_per_word = np.fromiter(
            map(self.merges.count, encoded.dictionary.to_pylist()), np.int64
        )
        token_offsets = sizes_to_offsets(tokens_per_word[encoded.indices.to_numpy()])
        # Subtract each text's terminating space, which was counted as a one-token word.
        return np.diff(token_offsets[np.searchsorted(word_offsets, offsets)]) - 1

    def state_maps(self, chunks: pa.Array) -> pa.Array:
        """Compute each chunk's state map. A chunk must be a special token or contain none."""
        maps, bodies = [], []
        for chunk in chunks.to_pylist():
            code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            resets = self.scanner.resets(self.scanner.kinds.take(code_points))
            if chunk in self.specials:
                state_map, body = _SPECIAL_TOKEN, ""
            elif len(resets):
                state_map = {
                    "head": chunk[: resets[0]],
                    "tokens": 0,
                    "tail": chunk[resets[-1] :],
                }
                body = chunk[resets[0] : resets[-1]]
            else:
                state_map = {"head": chunk, "tokens": 0, "tail": None}
                body = ""
            maps.append(state_map)
            bodies.append(body)
        return pa.array(self._adding(maps, bodies), _STATE_MAP_ARROW_TYPE)

    def compose(
        self, left_maps: Sequence[dict], right_maps: Sequence[dict]
    ) -> list[dict]:
        """Compose state maps pairwise, applying each left map before its right map."""
        maps, boundary_texts = [], []
        for left, right in zip(left_maps, right_maps):
            boundary_text = ""
            if left["tail"] is None:
                composed = {**right, "head": left["head"] + right["head"]}
            elif right["tail"] is None:
                composed = {**left, "tail": left["tail"] + right["head"]}
            else:
                token_count = left["tokens"] + right["tokens"]
                boundary_text = left["tail"] + right["head"]
                composed = {
                    "head": left["head"],
                    "tokens": token_count,
                    "tail": right["tail"],
                }
            maps.append(composed)
            boundary_texts.append(boundary_text)
        return self._adding(maps, boundary_texts)

    def total(self, maps: Sequence[dict]) -> int:
        """Tree-reduce the state maps of a text's chunks to its total token count."""
        level = [_TEXT_BOUNDARY, *maps, _TEXT_BOUNDARY]
        while len(level) > 1:
            level = self.compose(level[::2], level[1::2]) + level[len(level) // 2 * 2 :]
        return level[0]["tokens"]

    def _adding(self, maps: Sequence[dict], texts: Sequence[str]) -> list[dict]:
        counts = self.counts(pa.array(texts, pa.string())).tolist()
        return [
            {**state_map, "tokens": state_map["tokens"] + count}
            for state_map, count in zip(maps, counts)
        ]


def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Compile a `tokenizers` JSON file; raise ValueError unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file encodes printable Latin-1 bytes as themselves, and the others as U+0100 onwards.
    non_printable = [
        byte
        for byte in range(256)
        if chr(byte) not in pre_tokenizers.ByteLevel.alphabet()
    ]
    byte_decoder = dict(enumerate(non_printable, 256))
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(part.translate(byte_decoder).encode("latin-1") for part in merge): rank
        for rank, merge in enumerate(merges)
    }
    return CompiledTokenizer(
        Scanner.compile(*map(_resolve_char_class, (r"\p{L}", r"\p{N}", r"\s"))),
        MergeTransducer(ranks),
        tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        ),
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: CompiledTokenizer,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, preserving null and duplicate ids.

    Null and empty texts have a count of 0, texts are never truncated, and an empty table returns
    no rows. Only texts that need chunking are shuffled.
    """
    text = col("text")
    special_pattern = "|".join(map(re.escape, tokenizer.specials)) or "(?!)"
    is_single_chunk = length(text) <= chunk_characters
    for special_token in tokenizer.specials:
        is_single_chunk &= ~text.contains(special_token)
    count_udf = make_text_udf(
        lambda texts: pa.array(tokenizer.counts(texts)), "bigint", _SLICE_BYTES
    )
    staged_df = materialize_to_parquet(
        documents.select("doc_id", clean_text("text").alias("text")).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            octet_length(text).cast("long").alias("n_bytes"),
            count_udf(when(is_single_chunk, text)).alias("n_tokens"),
            when(~is_single_chunk, text).alias("text"),
        )
    )

    @arrow_udf("bigint")
    def total_tokens_udf(maps: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.total(doc_maps.as_py()) for doc_maps in maps], pa.int64()
        )

    chunk_pattern = (
        f"(?s){special_pattern}|(?:(?!{special_pattern}).){{1,{chunk_characters}}}+"
    )
    chunks = posexplode(regexp_extract_all(text, lit(chunk_pattern), 0)).alias(
        "place", "chunk"
    )
    state_map_udf = make_text_udf(tokenizer.state_maps, _STATE_MAP_SCHEMA, _SLICE_BYTES)
    chunked_counts = (
        staged_df.select("row", "doc_id", "n_bytes", chunks)
        .repartition("row", "place")
        .withColumn("map", state_map_udf("chunk"))
        .groupBy("row", "doc_id", "n_bytes")
        .agg(sort_array(collect_list(struct("place", "map"))).alias("maps"))
        .select("doc_id", "n_bytes", total_tokens_udf("maps.map").alias("n_tokens"))
    )
    return (
        staged_df.filter(text.isNull())
        .select(*chunked_counts.columns)
        .union(chunked_counts)
    )


def _resolve_char_class(characters: str) -> str:
    """Expand a character class using the `tokenizers` Unicode tables; no match is above plane 3."""
    alphabet = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    splitter = pre_tokenizers.Split(Regex(f"[^{characters}]+"), "removed")
    return "".join(run for run, _ in splitter.pre_tokenize_str(alphabet))
