"""Corpus operators with their production parameters, exposed as functions of (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    xxhash64,
    zeroifnull,
)

from playmart.llm.hash_ring import assign_shards
from playmart.llm.kneser_ney import train_trigrams
from playmart.llm.language import identify_language, train_languages
from playmart.llm.mixing import Mix, cycled_weights, fair_mix
from playmart.llm.multi_index import build_index, search
from playmart.llm.piece_coding import decode_pieces, encode_pieces
from playmart.llm.pieces import load_piece_model
from playmart.llm.quality import score_quality, trusted_texts
from playmart.llm.simhash import simhash_groups
from playmart.llm.spot_signatures import find_duplicate_clusters
from playmart.llm.tables import is_held_out, read_table, tokenizer_path
from playmart.llm.token_counts import compile_tokenizer, count_tokens
from playmart.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity, train_toxicity
from playmart.scratch import written

NEIGHBOURS, QUERY_SPACING = 20, 20
SHARDS, RECORD_HEADER_BYTES = 24, 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return written(search(build_index(vectors), queries, NEIGHBOURS)).orderBy(
        "query_id", "rank"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-shard manifest with each document's size, checksum, shard and slot.

    `law` names the balancing policy: shard row counts differ by at most one. A row's shard thus
    depends on the other rows and cannot be guaranteed for a larger ring, so `grown_shard` is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assigned = assign_shards(written(records), SHARDS)
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_languages(documents.filter(~is_held_out()))
    predictions = documents.select(
        "doc_id", identify_language(model, "text").alias("found")
    )
    flattened = predictions.select("doc_id", is_held_out().alias("held_out"), "found.*")
    return flattened.withColumnRenamed("lang", "lang_pred")


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using spot signatures."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those that exceed a 512-token context."""
    tokenizer = compile_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, training on trusted, non-held-out text."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_trigrams(trusted_texts(documents, labels))
    return score_quality(documents, model).withColumn("held_out", is_held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return classify_toxicity(
        documents, labels, train_toxicity(documents, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "is_toxic",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_with_round_trip_check(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, data_dir, "documents")).usage()


def training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with source weights 3, 1, 2 and at most two epochs."""
    return fair_mix(
        documents, cycled_weights(documents, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def encode_with_round_trip_check(documents: DataFrame) -> DataFrame:
    """Replace `text` with `piece_ids`, `n_pieces` and a `round_trips` flag (lossless decoding)."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL))
    digest = xxhash64(coalesce("text", lit("")))
    encoded = encode_pieces(documents.withColumn("round_trips", digest), model)
    digest_matches = xxhash64(decode_pieces(model, "piece_ids")) == col("round_trips")
    return encoded.withColumns(
        {"n_pieces": size("piece_ids"), "round_trips": digest_matches}
    )
