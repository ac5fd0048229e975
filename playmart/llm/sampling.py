"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from playmart.llm.rows import null_safe_lookup_join

# The pre-filter is probabilistic, so oversample by this factor to avoid undershooting the budget.
_OVERSAMPLING = 2.0


def sample_rows(rows: DataFrame, key: Column, count: int) -> DataFrame:
    """Deterministically sample up to `count` rows, one per `key`, taking the lowest key hashes."""
    candidates = (
        rows.select(struct("*").alias("row"), _uniform_hash(key))
        .filter(col("draw") * rows.count() <= _OVERSAMPLING * count)
        .groupBy("draw")
        .agg(F.min("row").alias("row"))
    )
    return candidates.orderBy("draw").limit(count).select("row.*")


def bounded_sample(
    rows: DataFrame,
    stratum: Column,
    key: Column,
    budget: int,
    size: Column | None = None,
) -> DataFrame:
    """Sample whole rows, one per `key`, with a total `size` of at most `budget` per stratum.

    `size` defaults to 1 per row. Rows are selected in key hash order, so the sample is
    deterministic, and a stratum within its budget is included in full. Rows larger than the budget
    are excluded.
    """
    eligible = rows.select(
        struct("*").alias("row"),
        stratum.cast("string").alias("stratum"),
        _uniform_hash(key),
        (lit(1) if size is None else size).alias("size"),
    ).filter(col("size") <= budget)
    totals = eligible.groupBy("stratum").agg(F.sum("size").alias("available"))
    candidates = (
        null_safe_lookup_join(eligible, totals, "stratum")
        .filter(col("draw") * col("available") <= _OVERSAMPLING * budget)
        .groupBy("stratum", "draw")
        .agg(F.min(struct("size", "row")).alias("one"))
    )
    running_size = F.sum("one.size").over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        candidates.withColumn("so_far", running_size)
        .filter(col("so_far") <= budget)
        .select("one.row.*")
    )


def _uniform_hash(key: Column) -> Column:
    return (xxhash64(lit("sample"), key) / 2.0**64 + 0.5).alias("draw")
