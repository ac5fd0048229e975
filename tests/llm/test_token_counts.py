"""Tests for transducer-based token counts, using the tokenizers library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.queries import BYTE_TOKENIZER, document_token_counts
from playmart.llm.tables import tokenizer_path
from playmart.llm.token_counts import compile_tokenizer, count_tokens
from playmart.llm.transducers import MergeTransducer, prefix_scan
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns

EDGE_CASE_CHARS = "'''   \n\t\u00a0\x1cstmdrvellA1½-é漢😀"
SPECIAL_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def compiled():
    return compile_tokenizer(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def count_reference_tokens(tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_query_matches_reference_tokenizer(spark, corpus_dir, given_documents, library):
    texts = {doc_id: row["text"] for doc_id, row in given_documents.items()}
    counts = {
        doc_id: count_reference_tokens(library, text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(collect_sorted(document_token_counts(spark, corpus_dir)), expected)


@given(st.text(EDGE_CASE_CHARS, max_size=200) | st.text(), st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=400)
def test_chunked_and_unchunked_counts_match_reference(
    compiled, library, text, chunk_size
):
    expected = count_reference_tokens(library, text)
    assert compiled.counts(pa.array([text, "", text])).tolist() == [
        expected,
        0,
        expected,
    ]
    chunks = pa.array(
        [
            text[offset : offset + chunk_size]
            for offset in range(0, len(text), chunk_size)
        ],
        pa.string(),
    )
    assert compiled.total(compiled.state_maps(chunks).to_pylist()) == expected


def test_counts_concatenated_tokens_from_full_vocabulary(compiled, library):
    token_ids = random.Random(0).sample(range(50_256), 50_256)
    offsets = range(0, len(token_ids), 6)
    texts = [
        library.decode(token_ids[offset : offset + 6]).replace(" ", "", offset % 7)
        for offset in offsets
    ]
    assert compiled.counts(pa.array(texts)).tolist() == [
        count_reference_tokens(library, text) for text in texts
    ]


@pytest.mark.parametrize("chunk, length", [(5, 300), (2**15, 300_000)])
def test_handles_edge_cases_special_tokens_and_long_texts(
    spark, compiled, library, chunk, length
):
    special_texts = [
        SPECIAL_TOKEN,
        f"a  {SPECIAL_TOKEN}{SPECIAL_TOKEN}'s {SPECIAL_TOKEN[:-1]}",
        f"it'{SPECIAL_TOKEN}s \n",
    ]
    long_texts = [
        prose(1, length // 5),
        "a" * length,
        " " * length + "x",
        "a😀" * (length // 5),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + special_texts + long_texts),
        (None, long_texts[0]),
        (None, long_texts[0]),
        (1, "twin"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(corpus(spark, rows)), compiled, chunk
    )
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(library, text))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted(counts_df), expected)


def test_empty_input_returns_no_counts(spark, compiled):
    assert count_tokens(corpus(spark, []), compiled).isEmpty()


def test_transition_cache_eviction_does_not_change_counts():
    merge_ranks = {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"a", b"a"): 2, (b"aa", b"bc"): 3}
    words = [bytes(random.Random(seed).choices(b"abc", k=30)) for seed in range(50)]
    bounded_transducer = MergeTransducer(merge_ranks, max_transitions=2)
    assert list(map(bounded_transducer.count, words)) == list(
        map(MergeTransducer(merge_ranks).count, words)
    )


def test_prefix_scan_matches_sequential_composition():
    state_maps = np.array(
        [np.random.default_rng(seed).permutation(6) for seed in range(37)]
    )
    states = np.arange(6)
    for state_map, prefix_map in zip(state_maps, prefix_scan(state_maps)):
        states = state_map[states]
        assert (prefix_map == states).all()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(tokenizer_path("word_bpe_49k.json"))
