"""Test PPM code lengths against a reference coder, and accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from playmart.llm.language import identify_language, filter_by_language, train_languages
from playmart.llm.queries import document_languages
from tests.compare import collect_sorted
from tests.llm.corpora import (
    SYLLABLES,
    corpus,
    executed_plan,
    prose,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (1, None, "en"),
        (2, "123", "xx"),
        (3, prose(3), None),
        *TRAINING_ROWS[:5],
    ]
    return train_languages(
        with_conflicting_columns(corpus(spark, TRAINING_ROWS + ignored_rows))
    )


def get_byte_contexts(text: str) -> list[tuple[list[bytes], int]]:
    """Return (contexts, byte) for each byte of the normalized text, longest context first."""
    data = (
        b"    "
        + "".join(
            f"{word} " for word in regex.findall(r"\p{L}+", text.lower())
        ).encode()
    )
    positions = range(4, len(data))
    return [
        ([data[start:pos] for start in range(pos - 4, pos + 1)], data[pos])
        for pos in positions
    ]


def compute_reference_bits(train_texts: list[str], text: str) -> float:
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for contexts, byte in (
        pair for train_text in train_texts for pair in get_byte_contexts(train_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_with_exclusions(model):
    texts = [
        prose(50),
        "A",
        "",
        prose(51, lang="de").title(),
        "Никогда, qxz 漢",
        "¡El ñandú!",
    ]
    bits, _ = model.code_lengths(pa.array(texts))
    assert list(model.trees) == ["de", "en", "es"]
    for lang, lang_bits in zip(model.trees, bits.T):
        train_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert lang_bits.tolist() == pytest.approx(
            [compute_reference_bits(train_texts, text) for text in texts]
        )


def test_accuracy_on_held_out_documents(spark, corpus_dir, given_documents):
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(given_documents) and all(
        0 <= row.score <= 1 for row in rows
    )
    is_correct = [
        row.lang_pred == given_documents[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert len(is_correct) > 200 and sum(is_correct) > 0.95 * len(is_correct)


def test_handles_edge_case_and_very_long_texts(spark, model):
    mostly_german = prose(1, 3000) + " " + prose(2, 500, "de") * 1000
    documents = corpus(spark, enumerate([None, "", "12 #\u0301", "x", mostly_german]))
    predictions = documents.withColumn("found", identify_language(model, "text"))
    *no_letters, single_letter, long_text = collect_sorted(
        predictions, "doc_id", "found.lang", "found.score"
    )
    assert no_letters == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert single_letter[1] in model.trees and long_text == (4, "de", 1.0)


def test_filter_keeps_requested_languages_and_evaluates_udf_once(spark, model):
    rows = [
        (None, prose(70)),
        (1, prose(71)),
        (1, prose(71)),
        (2, prose(72, lang="es")),
    ]
    unknown_rows = [(3, None), (4, "1 2"), (5, "Никогда " * 9)]
    documents = with_conflicting_columns(corpus(spark, rows + unknown_rows))
    filtered = filter_by_language(documents, model)
    assert filtered.dtypes == documents.dtypes
    assert executed_plan(filtered).count("of_texts") == 1
    assert collect_sorted(filtered, "doc_id", "text") == rows
    assert collect_sorted(filter_by_language(documents, model, ["es"]), "doc_id") == [
        (2,)
    ]


def test_ties_break_alphabetically_by_language(spark):
    same_text_df = corpus(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions = same_text_df.select(
        identify_language(train_languages(same_text_df), "text").alias("found")
    )
    assert collect_sorted(predictions, "found.lang", "found.score") == [("a", 0.5)] * 2


def test_empty_tables(spark, model):
    empty_df = corpus(spark, [])
    assert filter_by_language(empty_df, model).isEmpty()
    untrained_prediction = identify_language(train_languages(empty_df), "text")
    assert corpus(spark, [(1, "text")]).select(untrained_prediction).first()[0] == (
        "und",
        0.0,
        None,
    )
