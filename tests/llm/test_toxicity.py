"""Tests for the convolutional toxicity classifier, its calibration and its held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.convnet import ConvNet, fit, hashed_features
from playmart.llm.queries import document_toxicity
from playmart.llm.tables import read_table
from playmart.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_toxicity,
)
from playmart.sources.literals import create_literal_df
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns

# A made-up insult that marks a text as toxic in these tests.
TOXIC_WORD = "grumblewort"
TEXTS = [
    f"{prose(seed, 40)} {TOXIC_WORD * (seed % 4 == 0)} {prose(-seed, 40)}"
    for seed in range(120)
]
LABELS = [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in enumerate(TEXTS)]


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})


def build_feature_arrays(texts: list[str]) -> list[np.ndarray]:
    features, offsets = hashed_features(pa.array(texts))
    return np.split(features, offsets[1:-1])


@pytest.fixture(scope="module")
def model(spark):
    documents_df = with_conflicting_columns(
        corpus(spark, enumerate(TEXTS + EDGE_CASE_TEXTS))
    )
    edge_case_labels = [(120, 0), (121, 0), (None, 1), (1, None), *LABELS[:9]]
    return train_toxicity(
        documents_df, create_labels_df(spark, LABELS + edge_case_labels)
    )


def test_held_out_f1_score_exceeds_minimum(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    scored_df = document_toxicity(spark, input_dir)
    documents_df = read_table(spark, input_dir, "documents")
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == documents_df.count()
    labeled_df = scored_df.filter("held_out").join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion = Counter(collect_sorted(labeled_df, "toxic", "predicted"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_drops_toxic_rows_regardless_of_word_position(spark, model):
    long_text = " ".join([prose(500)] * 4000)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text], 1000),
        (None, prose(501)),
        *[(900, prose(502))] * 2,
    ]
    toxic_rows = [
        (None, TOXIC_WORD),
        *[(900, f"{TOXIC_WORD.upper()}!")] * 2,
        (901, f"{long_text} {TOXIC_WORD}"),
    ]
    documents_df = with_conflicting_columns(corpus(spark, clean_rows + toxic_rows))
    filtered_df = drop_toxic(documents_df, create_labels_df(spark, []), model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(collect_sorted(filtered_df, "doc_id", "text"), clean_rows)


def test_batch_scores_match_individual_scores(model):
    texts = ["", TOXIC_WORD, None, TOXIC_WORD, "a", TOXIC_WORD]
    individual_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.probabilities(pa.array(texts)).tolist() == pytest.approx(
        individual_scores
    )


def test_gradients_match_finite_differences():
    texts = ["a b c d e", "c b f", "g h a i"]
    labels = np.array([1, 0, 1])
    initial_net = fit(build_feature_arrays(texts), labels, steps=0)
    rng = np.random.default_rng(0)
    net = ConvNet(
        rng.normal(0, 0.2, initial_net.embeddings.shape),
        initial_net.filters.astype(float),
        initial_net.biases + 0.05,
        rng.normal(0, 0.5, initial_net.output.shape),
    )

    def estimate_gradient(weights: np.ndarray, index) -> float:
        losses = []
        for step in (1e-6, -1e-6):
            weights[index] += step
            losses.append(
                -np.log(np.abs(1 - labels - net.probabilities(pa.array(texts)))).mean()
            )
        return (losses[0] - losses[1]) / 1e-6

    (filter_grads, bias_grads, output_grads), buckets, embedding_grads = net.gradients(
        build_feature_arrays(texts), labels
    )
    actual = [
        filter_grads[-1, -1],
        bias_grads[4],
        output_grads[2],
        embedding_grads[buckets == buckets[0], 1].sum(),
    ]
    checked_params = [(net.filters, (-1, -1)), (net.biases, 4), (net.output, 2)]
    checked_params.append((net.embeddings, (buckets[0], 1)))
    assert actual == pytest.approx(
        [estimate_gradient(*param) for param in checked_params], abs=1e-5
    )


def test_calibrates_threshold_per_language(spark):
    scores = [
        ("high", 0.7),
        ("high", 0.9),
        (None, 0.01),
        (None, 0.1),
        ("easy", 0.0),
        ("easy", 1.0),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*scores, ("unlabelled", 0.5)])]
    scored_df = create_literal_df(
        spark, rows, {"doc_id": "int", "lang": "string", "score": "double"}
    )
    thresholds_df = calibrate_thresholds(
        scored_df,
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(6)]),
    )
    assert dict(collect_sorted(thresholds_df)) == {
        "high": 0.71,
        None: 0.1,
        "easy": 0.3,
        "unlabelled": 0.3,
    }


def test_handles_empty_input(spark, model):
    empty_documents_df = corpus(spark, [])
    empty_labels_df = create_labels_df(spark, [])
    assert classify_toxicity(empty_documents_df, empty_labels_df, model).isEmpty()
    untrained_model = train_toxicity(empty_documents_df, empty_labels_df)
    assert (
        drop_toxic(
            corpus(spark, [(1, TOXIC_WORD)]), empty_labels_df, untrained_model
        ).count()
        == 1
    )
