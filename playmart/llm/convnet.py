"""A small convolutional text classifier in numpy (Kim, 2014).

A word's embedding is the sum of the embeddings of its hashed features: the word itself and its
prefixes, which let the model generalize to other forms of a known word. The embeddings pass
through convolution filters of several widths, max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from playmart.llm.texts import extract_lowercase_words, hash_spans

BUCKETS = 2**20
DIMENSION = 4
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
PREFIX_BYTES = (4, 5, 7)
FEATURES = 2 + len(PREFIX_BYTES)

# Texts are right-padded with bucket 0, whose embedding stays zero, so no filter spans two texts.
_PADDING = max(WIDTHS)
# All filters are stored at the maximum width; this mask keeps their unused weights at 0.
_TAPS = (
    np.arange(_PADDING * DIMENSION)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSION
)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.001
# Cap on a feature's count per text when computing the initial bucket weights.
_MENTIONS = 8


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature buckets (one row per word, plus padding) and each text's row offset."""
    words = extract_lowercase_words(texts)
    word_hashes = words.hashes()
    prefix_hashes = (
        hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + size)
        )
        for size in PREFIX_BYTES
    )
    offsets = sizes_to_offsets(words.counts + _PADDING)
    word_indices = concat_ranges(offsets[:-1], words.counts)
    features = np.zeros((offsets[-1], FEATURES), np.int32)
    # Hash the whole word twice so that a single bucket collision does not conflate two words.
    for column, hashes in enumerate([word_hashes, word_hashes, *prefix_hashes]):
        salted = hashes + np.uint64(column << 32)
        features[word_indices, column] = splitmix64(salted) % np.uint64(
            BUCKETS - 1
        ) + np.uint64(1)
    return features, offsets


@dataclass(frozen=True)
class ConvNet:
    """Network weights. The last element of `output` is the bias of the logistic output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        features, offsets = hashed_features(texts)
        feature_maps = self.filters @ self._windows(features).T
        # Mask the windows that start in the padding and overlap the next text.
        feature_maps[:, offsets[1:-1, None] - np.arange(1, _PADDING)] = -np.inf
        return self._decide(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[
            1
        ]

    def _windows(self, features: np.ndarray) -> np.ndarray:
        embedded = sum(self.embeddings.take(column, axis=0) for column in features.T)
        return sliding_window_view(embedded.ravel(), _PADDING * DIMENSION)[
            ::DIMENSION
        ].copy()

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.column_stack(
            [np.maximum(pooled + self.biases, 0), np.ones(len(pooled))]
        )
        return hidden, 0.5 + 0.5 * np.tanh((hidden * self.output).sum(axis=1) / 2)

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss gradients for the three dense weights and the embeddings.

        Only windows selected by max pooling receive a gradient, so the embedding gradients are
        returned in sparse form, as parallel arrays of buckets and gradients.
        """
        features = np.concatenate(examples)
        offsets = sizes_to_offsets([len(x) for x in examples])
        windows = self._windows(features)
        feature_maps = self.filters @ windows.T
        spans = zip(offsets, offsets[1:] - _PADDING + 1)
        max_indices = np.array(
            [start + feature_maps[:, start:end].argmax(axis=1) for start, end in spans]
        )
        hidden, predicted = self._decide(
            np.take_along_axis(feature_maps.T, max_indices, axis=0)
        )
        errors = (predicted - labels) / len(labels)
        pooled_grads = errors[:, None] * self.output[:-1] * (hidden[:, :-1] > 0)
        filter_grads = (
            np.einsum("ef,efw->fw", pooled_grads, windows[max_indices]) * _TAPS
        )
        buckets = features[max_indices[:, :, None] + np.arange(_PADDING)]
        word_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            *buckets.shape[:3], 1, DIMENSION
        )
        bucket_grads = np.broadcast_to(word_grads, (*buckets.shape, DIMENSION))
        dense_grads = [filter_grads, pooled_grads.sum(axis=0), errors @ hidden]
        return dense_grads, buckets[buckets > 0], bucket_grads[buckets > 0]


def fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ConvNet:
    """Train for `steps` mini-batches on the `hashed_features` of texts labelled 0 or 1.

    If either class is missing, the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    net = ConvNet(
        embeddings=0.01 * rng.standard_normal((BUCKETS, DIMENSION), np.float32),
        filters=(rng.normal(0, 0.1, _TAPS.shape) * _TAPS).astype(np.float32),
        biases=np.zeros(len(_TAPS)),
        output=np.zeros(len(_TAPS) + 1),
    )
    if not 0 < labels.sum() < len(labels):
        net.output[-1] = np.log((labels.sum() + 0.01) / ((1 - labels).sum() + 1))
        return net
    unique_indices = _deduplicate_examples(examples, labels)
    examples, labels = [examples[index] for index in unique_indices], labels[
        unique_indices
    ]
    # Max pooling backpropagates to one window in thousands, so warm-start from label statistics.
    net.embeddings[:, 0] = _initial_bucket_weights(examples, labels)
    net.embeddings[0] = 0
    net.filters[:, ::DIMENSION] += _TAPS[:, ::DIMENSION]
    net.biases[:] = -np.tile(np.linspace(0, 0.3, FILTERS_PER_WIDTH), len(WIDTHS))
    net.output[:] = [*np.full(len(_TAPS), 1.0), -3.0]

    weights = [net.filters, net.biases, net.output]
    accumulators = [np.full(weight.shape, 1e-4) for weight in weights]
    for batch in rng.integers(len(labels), size=(steps, _BATCH_SIZE)):
        dense_grads, buckets, bucket_grads = net.gradients(
            [examples[index] for index in batch], labels[batch]
        )
        # Use plain SGD for embeddings: Adagrad would move rare words as far as frequent ones.
        np.subtract.at(
            net.embeddings,
            buckets,
            (_EMBEDDING_LEARNING_RATE * bucket_grads).astype(np.float32),
        )
        for weight, accumulator, grad in zip(weights, accumulators, dense_grads):
            accumulator += grad**2
            weight -= _LEARNING_RATE * grad / np.sqrt(accumulator)
    return net


def _deduplicate_examples(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> list[int]:
    """Return the first example index per label and word-trigram MinHash, dropping near-duplicates.

    A heavily duplicated text would otherwise make all its rare words look predictive of its label.
    """
    first_index_by_key = {}
    for index, (features, label) in enumerate(zip(examples, labels)):
        words = features[: max(len(features) - 1, _PADDING), 0].astype(np.uint64)
        minhash = splitmix64(words[:-2] << 42 | words[1:-1] << 21 | words[2:]).min()
        first_index_by_key.setdefault((label, minhash), index)
    return list(first_index_by_key.values())


def _initial_bucket_weights(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each bucket's association with the positive class, weighted by its significance."""
    class_counts = np.zeros((2, BUCKETS), np.float32)
    for features, label in zip(examples, labels):
        buckets, counts = np.unique(features, return_counts=True)
        class_counts[label, buckets] += np.minimum(counts, _MENTIONS)
    bucket_counts = class_counts.sum(axis=0)
    prior = class_counts[1].sum() / class_counts.sum()
    pos_rate = np.clip(class_counts[1] / np.maximum(bucket_counts, 1), prior, 1 - 1e-6)
    divergence = pos_rate * np.log(pos_rate / prior) + (1 - pos_rate) * np.log(
        (1 - pos_rate) / (1 - prior)
    )
    # Across n buckets, the largest log-likelihood ratio expected by chance is about log n.
    noise_floor = np.log(np.count_nonzero(bucket_counts) + 1)
    confidence = np.clip(bucket_counts * divergence / noise_floor - 0.5, 0, 1)
    return confidence * ((pos_rate - prior) / (1 - prior)) ** 2 / FEATURES
