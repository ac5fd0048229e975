"""Tests for lattice encoding and decoding, using the SentencePiece library as the reference."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.llm.lattice import best_paths
from playmart.llm.long_runs import best_paths_chunked
from playmart.llm.piece_coding import decode_pieces, encode_pieces
from playmart.llm.pieces import load_piece_model
from playmart.llm.queries import PIECE_MODEL, document_pieces
from playmart.llm.tables import tokenizer_path
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    executed_plan,
    prose,
    with_conflicting_columns,
)

# Appended to a model file, this protobuf field sets the trainer's model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_path(PIECE_MODEL))


def assert_encoding_matches_library(spark, model, rows, **options) -> None:
    encoded_df = encode_pieces(
        with_conflicting_columns(corpus(spark, rows)), model, **options
    )
    decoded_col = decode_pieces(model, "piece_ids").alias("decoded")
    actual_df = encoded_df.select("doc_id", "ids", "piece_ids", decoded_col)
    processor = model.processor()
    expected_ids = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted(actual_df),
        [(doc_id, "ids", ids, processor.decode(ids)) for doc_id, ids in expected_ids],
    )


def test_query_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, given_documents, model
):
    processor = model.processor()
    expected_ids = {
        doc_id: processor.encode(row["text"]) for doc_id, row in given_documents.items()
    }
    encoded_df = document_pieces(spark, corpus_dir)
    actual = collect_sorted(
        encoded_df, "doc_id", "piece_ids", "n_pieces", "round_trips"
    )
    assert_same_rows(
        actual, [(doc_id, ids, len(ids), True) for doc_id, ids in expected_ids.items()]
    )


def test_encodes_edge_cases_and_long_texts_across_blocks(spark, model):
    padded_texts = [
        " " * count + "x" + " " * count for count in (1, 2, 15, 16, 17, 40, 300)
    ]
    special_texts = ["▁ ▁a", "<s></s><unk><0x41>", "\U0010ffff\U0010ffffa\n\n𓀀"]
    long_texts = [
        prose(1, 250_000),
        "a" * 200_000,
        "b " + "ab" * 128,
        prose(2, 250_000, "de"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + padded_texts + special_texts + long_texts),
        (None, "twin"),
        (None, "twin"),
        (1, "x"),
    ]
    assert_encoding_matches_library(spark, model, rows, block_bytes=2**19)


def test_encodes_unbroken_runs_of_any_length(spark, model):
    lengths = [*range(250, 260), *range(508, 530), 5000]
    repeats = [
        prefix + char * length
        for prefix in ("", "b")
        for char in "a-= о"
        for length in lengths
    ]
    repeats += ["a" * 2000 + "b" + "a" * 2000, "ana" * 900, " " * 3000 + "=" * 3000]
    dna_sequences = [
        "".join(random.Random(length).choices("ACGT", k=length))
        for length in [*lengths, 10**5]
    ]
    assert_encoding_matches_library(
        spark, model, list(enumerate(repeats + dna_sequences + dna_sequences[:3]))
    )


def test_chunked_best_paths_match_unchunked_for_any_chunk_size(spark, model):
    texts = [
        "".join(random.Random(length).choices("aaaeinst", k=length))
        for length in range(1, 150)
    ]
    words_df = corpus(spark, enumerate(texts)).select(
        "doc_id", col("text").alias("word")
    )
    expected = collect_sorted(best_paths(words_df, ["doc_id"], model))
    for chunk_size in (1, 37):
        assert_same_rows(
            collect_sorted(
                best_paths_chunked(words_df, ["doc_id"], model, 3, chunk_size)
            ),
            expected,
        )


def test_encodes_concatenated_pieces_from_full_vocabulary(spark, model):
    pieces = model.table["piece"].to_pylist() * 2
    random.Random(0).shuffle(pieces)
    offsets = range(0, len(pieces), 40)
    texts = [
        "".join(pieces[offset : offset + 40]).replace("▁", "", offset % 23)
        for offset in offsets
    ]
    assert_encoding_matches_library(spark, model, list(enumerate(texts)))


def test_unigram_model_maximizes_total_score(spark, model, tmp_path):
    # Shrink the magnitude of the whitespace piece scores, which would otherwise cause precision
    # loss in SentencePiece's float32 sums.
    model_bytes = model.content.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    (tmp_path / "unigram.model").write_bytes(model_bytes + UNIGRAM_MODEL_TYPE_PROTO)
    unigram_model = load_piece_model(str(tmp_path / "unigram.model"))
    texts = [prose(seed, 20) for seed in range(100)]
    texts += [
        "".join(random.Random(length).choices("aeinst", k=length))
        for length in (257, 600)
    ]
    assert not unigram_model.is_bpe
    assert unigram_model.processor().encode(texts) != model.processor().encode(texts)
    assert_encoding_matches_library(spark, unigram_model, list(enumerate(texts)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, model, rows):
    assert_encoding_matches_library(spark, model, rows)


def test_decoding_skips_invalid_piece_ids(spark, model):
    values = "(0, NULL), (1, array(1, 261, NULL, -1, 99999, 2)), (2, array(258))"
    ids_df = spark.sql(f"VALUES {values} AS rows(n, ids)")
    decoded_df = ids_df.select("n", decode_pieces(model, "ids").alias("text"))
    assert collect_sorted(decoded_df) == [(0, None), (1, "t"), (2, "\ufffd")]


def test_lattice_edges_are_not_shuffled(spark, model):
    words_df = (
        spark.range(9).select("id", F.hex("id").alias("word")).repartition(2, "id")
    )
    assert (
        executed_plan(best_paths(words_df, ["id"], model)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
