"""Handle data skew by processing hot keys with a separate plan.

Distributing a key over many tasks needs more shuffles than a plain window. Counting rows per key
reads one column, uses map-side aggregation, and lets all but the hot keys use the cheaper plan.
The split affects performance only, not results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnull, when

# Session config key and default for the row count above which a key is hot.
HOT_KEY_ROWS_CONF = "spark.playmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
# After isolating the top N keys, no remaining key can hold more than 1/N of the rows.
_MAX_HOT_KEYS = 10_000

Plan = Callable[[DataFrame], DataFrame]


def apply_with_skew_split(
    rows: DataFrame, key: str, ordinary: Plan, hot: Plan
) -> DataFrame:
    """Apply `hot` to rows with hot keys, which may include null, and `ordinary` to the rest.

    Both plans must give the same result. Only `ordinary` may send all rows of a key to one task.
    """
    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys:
        return ordinary(rows)
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = when(isnull(key), None in hot_keys).otherwise(in_hot_keys)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_counts = (
        rows.groupBy(key)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > threshold)
    )
    return [value for value, _ in key_counts.orderBy(desc("_size")).take(_MAX_HOT_KEYS)]
