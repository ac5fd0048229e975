"""Select the first, last or top N rows per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from playmart.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` from the first row per key by `order`, preserving nulls."""
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_winner.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` from the last row per key by `order`, preserving nulls."""
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_winner.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, with a 1-based `position`.

    For counts under 1000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most `count` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= count)
