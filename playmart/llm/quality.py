"""Quality filtering by perplexity under a model trained on trusted text.

Perplexities are not comparable across languages, so each language gets its own threshold, set at
a quantile over all its documents (Wenzek et al., "CCNet", 2020). Texts in the training set get a
lower perplexity than unseen texts of the same quality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log2, when

from playmart.llm.kneser_ney import TrigramModel
from playmart.llm.perplexity import with_perplexity
from playmart.llm.rows import null_safe_lookup_join, materialize_to_parquet
from playmart.operators.joins import size_aware_join

KEEP_QUANTILE = 0.9

# Histogram buckets per doubling of perplexity, which makes quantiles accurate to within 0.07%.
_STEPS_PER_BIT = 1000
_ID_BYTES = 32


def trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` of documents whose non-null `quality` labels are all 1."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    min_quality = labels.groupBy(doc_id).agg(F.min("quality").alias("quality"))
    ids = materialize_to_parquet(min_quality.filter("quality = 1").select("doc_id"))
    texts = documents.select(doc_id, "text")
    return size_aware_join(texts, ids, ["doc_id"], ids.count() * _ID_BYTES).select(
        "text"
    )


def score_quality(
    documents: DataFrame, model: TrigramModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `perplexity`, per-language `threshold` and `keep` flag.

    At least a `keep_quantile` fraction of each language's texts is kept, including all ties. Null
    is treated as its own language. Texts that are null or have no words get a null perplexity and
    are not kept. Duplicate rows are all counted, and empty input returns an empty result.
    """
    scores = with_perplexity(documents.select("doc_id", "lang", "text"), model).drop(
        "text"
    )
    binned = materialize_to_parquet(scores).withColumn(
        "step", ceil(log2("perplexity") * _STEPS_PER_BIT)
    )
    by_lang = Window.partitionBy("lang")
    cumulative = F.sum("texts").over(by_lang.orderBy("step"))
    total = F.sum("texts").over(by_lang)
    thresholds = (
        binned.groupBy("lang", "step")
        .agg(count("step").alias("texts"))
        .select(
            "lang",
            when(cumulative >= keep_quantile * total, col("step")).alias("enough"),
        )
        .groupBy("lang")
        .agg(F.min("enough").alias("last_step"))
    )
    return null_safe_lookup_join(binned, thresholds, "lang").select(
        "doc_id",
        "lang",
        "perplexity",
        F.pow(2.0, col("last_step") / _STEPS_PER_BIT).alias("threshold"),
        coalesce(col("step") <= col("last_step"), lit(False)).alias("keep"),
    )
