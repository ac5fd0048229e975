"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and
`sf_dir` is the directory of the corpus tables. All but the last preserve the columns of `docs`.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.language import filter_by_language, train_languages
from playmart.llm.queries import encode_with_round_trip_check, training_mix
from playmart.llm.rows import materialize_to_parquet
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.tables import read_table
from playmart.llm.texts import SMALL_BATCH_CONF
from playmart.llm.toxicity import drop_toxic, train_toxicity
from playmart.session import session_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Run a stage with small Arrow batches, leaving the config set for writing its result."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_BATCH_CONF.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, labels, train_toxicity(docs, labels))


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in one of the corpus's languages."""
    return filter_by_language(docs, train_languages(docs))


@_with_small_arrow_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the words."""
    return training_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, validated by a round-trip decode."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with session_settings(spark, SMALL_BATCH_CONF):
        for _, stage in STAGES:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
