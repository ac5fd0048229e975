"""Toxicity scores from a convolutional classifier, with per-language thresholds.

The network is trained on a bounded sample, with text as its only input. Documents are scored
without truncation, so a single insult in a long text affects the score. The thresholds are then
calibrated on the scores of all labelled documents.

Labels are rows of `doc_id` and `toxic` (0 or 1). Those with a null are ignored, and a document
with conflicting labels is treated as toxic. A null text scores the same as an empty one. A null
language forms its own group, and a language without labels uses the default threshold. With no
labels at all, nothing is classified as toxic. Duplicate rows get the same classification, and an
empty table returns an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, total
from playmart.llm.convnet import ConvNet, fit, hashed_features
from playmart.llm.rows import (
    clean_text,
    null_safe_lookup_join,
    pack_row,
    row_digest,
    unpack_row,
)
from playmart.llm.sampling import bounded_sample
from playmart.llm.texts import make_text_udf, iter_text_slices
from playmart.operators.joins import skew_join
from playmart.scratch import written

DEFAULT_THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 8 * 2**20
TRAINING_STEPS = 600

# Thresholds are multiples of 1 / _THRESHOLD_STEPS; scores are rounded to _SCORE_DECIMALS places.
_THRESHOLD_STEPS = 100
_SCORE_DECIMALS = 6


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> ConvNet:
    """Train on full texts, sampling at most `sample_documents` and `sample_bytes` per label."""
    label, text = col("toxic"), col("text")
    sampled_labels = bounded_sample(
        _deduplicate_labels(labels), label, col("doc_id"), sample_documents
    )
    texts = documents.select("doc_id", clean_text("text").alias("text"))
    labelled = written(
        texts.join(broadcast(sampled_labels), "doc_id").select("toxic", "text")
    )
    sample = bounded_sample(labelled, label, text, sample_bytes, octet_length(text) + 1)
    table = sample.withColumn("draw", xxhash64(label, text)).toArrow().sort_by("draw")
    examples = []
    for text_slice in iter_text_slices(table["text"]):
        features, offsets = hashed_features(table["text"][text_slice].combine_chunks())
        examples += np.split(features, offsets[1:-1])
    targets = table["toxic"].to_numpy().copy()
    del table
    pa.default_memory_pool().release_unused()
    return fit(examples, targets, steps)


def toxicity_score(model: ConvNet, text: ColumnOrName) -> Column:
    """Return the predicted probability that a text is toxic."""

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts).round(_SCORE_DECIMALS))

    return make_text_udf(predict, "double")(clean_text(text))


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: ConvNet
) -> DataFrame:
    """Classify each row against its language's threshold.

    Returns `doc_id`, `lang`, `digest`, `score`, `threshold` and `is_toxic`.
    """
    score = toxicity_score(model, "text")
    digest = row_digest(documents)
    scored = written(
        documents.select("doc_id", "lang", digest.alias("digest"), score.alias("score"))
    )
    with_thresholds = null_safe_lookup_join(
        scored, calibrate_thresholds(scored, labels), "lang"
    )
    return with_thresholds.withColumn("is_toxic", col("score") >= col("threshold"))


def drop_toxic(documents: DataFrame, labels: DataFrame, model: ConvNet) -> DataFrame:
    """Return the rows that score below their language's threshold, preserving all columns."""
    toxic_digests = (
        classify_toxicity(documents, labels, model)
        .filter("is_toxic")
        .select("digest")
        .distinct()
    )
    packed = pack_row(documents, digest=row_digest(documents))
    return unpack_row(skew_join(packed, toxic_digests, ["digest"], "left_anti"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the `threshold` that minimizes misclassifications for each `lang` in `scored`.

    Ties are broken by choosing the threshold closest to `default`.
    """
    scores = scored.withColumn("doc_id", col("doc_id").cast("long"))
    score_bin = floor(F.round(col("score") * _THRESHOLD_STEPS, _SCORE_DECIMALS)).alias(
        "step"
    )
    histogram = (
        skew_join(scores, _deduplicate_labels(labels), ["doc_id"], "left")
        .groupBy("lang", score_bin)
        .agg(total("toxic").alias("toxic"), total(1 - col("toxic")).alias("clean"))
    )
    cutoff = col("bar")
    errors = total("toxic", where=col("step") < cutoff) + total(
        "clean", where=col("step") >= cutoff
    )
    candidates = (
        histogram.withColumn(
            "bar", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (cutoff / _THRESHOLD_STEPS).alias("threshold"))
        .agg(errors.alias("errors"))
    )
    sort_key = struct("errors", F.abs(col("threshold") - default), "threshold")
    return candidates.groupBy("lang").agg(
        min_by("threshold", sort_key).alias("threshold")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )
