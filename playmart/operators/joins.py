"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from playmart.functions.columns import all_not_null

# Broadcast limit for tables whose size is measured rather than estimated.
MAX_BROADCAST_BYTES = 128 * 2**20


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on non-null `keys`, splitting hot keys in `left` across tasks.

    No broadcast is forced. Above the broadcast threshold Spark shuffles both sides, and adaptive
    query execution (AQE) splits skewed partitions, but only if no other operator relies on either
    shuffle. A plain join fails that condition when `right` was just grouped by the same keys, as
    is typical for lookup tables, or when the result is grouped by them next. Adding a hash of the
    keys to the join condition gives the join dedicated shuffles and a cheap leading sort key.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the join keys {mismatched} differ in type, and so would their hashes"
        )
    key_hash = {"_key_hash": xxhash64(*keys)}
    joined = left.withColumns(key_hash).join(
        right.withColumns(key_hash), [*key_hash, *keys], how
    )
    return joined.drop(*key_hash)


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner `skew_join` in which only `lookup` can be broadcast.

    Spark estimates scans by compressed file size and aggregates by uncompressed size, so it can
    mistake an entire log for the smaller side. A left join restricts broadcasting to `lookup`, and
    a filter that compares both sides keeps the optimizer from rewriting it as an inner join.
    """
    key = col(keys[0])
    joined = skew_join(
        df.filter(all_not_null(*keys)), lookup.withColumn("_found", key), keys, "left"
    )
    return joined.filter(key.eqNullSafe(col("_found"))).drop("_found")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending each group to one task.

    Rows with a null key belong to no group and are dropped.
    """
    return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def upsert_rows(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all `updates` plus the `existing` rows whose keys are not in `updates`."""
    return existing.join(updates, list(key), "left_anti").unionByName(updates)


def unseen(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys are absent from a much larger `existing` table.

    A plain anti join would shuffle all existing keys. Semi-joining them to `df` first avoids
    that shuffle whenever `df` is small enough to broadcast.
    """
    matched_keys = existing.select(*key).join(df.select(*key), list(key), "left_semi")
    return df.join(matched_keys, list(key), "left_anti")


def can_broadcast(spark: SparkSession, max_bytes: int) -> bool:
    """Return whether broadcasting is enabled and `max_bytes` is within `MAX_BROADCAST_BYTES`."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return max_bytes <= MAX_BROADCAST_BYTES and not is_disabled


def size_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Broadcast-join `right` if its size bound `max_bytes` allows it; otherwise use `skew_join`.

    Use this when the caller has measured a table whose size Spark can only estimate.
    """
    if can_broadcast(left.sparkSession, max_bytes):
        return left.join(broadcast(right), list(keys))
    return skew_join(left, right, keys)
