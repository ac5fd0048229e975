"""Helpers for computing on narrow projections and joining the results back to full rows.

Ids may be null or duplicated, so a row is identified by a digest of all its values. During
processing it is packed into one struct column, `row`, to avoid name collisions with helper columns.
"""

import pickle
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, as_column, total
from playmart.operators.joins import size_aware_join, skew_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import written
from playmart.session import session_settings

MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Estimated size of a broadcast table row with a few numeric columns, excluding its key.
_LOOKUP_ROW_BYTES = 128


def literal_column(name: str, parent: str | None = None) -> Column:
    """Reference a column or struct field by its exact name, escaping special characters."""
    quoted = "`" + name.replace("`", "``") + "`"
    return col(f"{parent}.{quoted}" if parent else quoted)


def clean_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def pack_row(rows: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
    """Pack all columns into a `row` struct and add `extra_cols` alongside it."""
    aliased = [as_column(column).alias(name) for name, column in extra_cols.items()]
    return rows.select(struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(literal_column(name, "row") for name in names), *extra_cols)


def row_digest(rows: DataFrame) -> Column:
    """Compute a 128-bit digest of all columns, so that identical rows share a digest."""
    values = [literal_column(name).cast("string") for name in rows.columns]
    # Spark's hash skips nulls, so without null flags (null, 'a') would collide with ('a', null).
    content = [part for value in values for part in (value.isNull(), value)]
    return struct(
        xxhash64(lit(1), *content).alias("high"),
        xxhash64(lit(2), *content).alias("low"),
    )


def fetch_rows_by_digest(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Join each record in `digests` to the `row` matching its `digest`, deduplicating `rows` first.

    Each task deduplicates map-side before the only shuffle of the full rows.
    """
    packed = pack_row(rows, digest=row_digest(rows)).select("row", "digest.*")
    deduplicated = top_per_group(packed, ["high", "low"], ["high"], 1).drop("position")
    return digests.select("*", "digest.*").join(
        deduplicated.hint("merge"), ["high", "low"]
    )


def name_key(column: ColumnOrName) -> Column:
    """Build a non-null, order-preserving join key for a language or source, with nulls last."""
    return coalesce(concat(lit("+"), column), lit("-"))


def null_safe_lookup_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Null-safe join a narrow per-language or per-source lookup table, broadcasting it if small."""
    keyed_lookup = written(lookup.withColumn("name_key", name_key(key)).drop(key))
    size_bytes = keyed_lookup.agg(
        total(octet_length("name_key") + _LOOKUP_ROW_BYTES)
    ).first()[0]
    keyed_rows = rows.withColumn("name_key", name_key(key))
    return size_aware_join(keyed_rows, keyed_lookup, ["name_key"], size_bytes).drop(
        "name_key"
    )


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join a `lookup` table with one row per key, salting the key with a hash of `spread_by`.

    A lookup row is replicated only for salts that occur with its key, so rare keys add no overhead.
    """
    num_salts = shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = skew_join(salted.select(key, "salt").distinct(), lookup, [key])
    return skew_join(salted, replicated, [key, "salt"]).drop("salt")


def salted_cogroup(
    queries: DataFrame,
    lookup: DataFrame,
    salt_counts: DataFrame,
    spread_by: Column,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `queries` and `lookup` by `address` and apply `func`, salting skewed keys.

    The `lanes` column of `salt_counts` gives the number of salt buckets for an address's query
    rows, defaulting to one for unlisted addresses. Lookup rows are replicated to every bucket.
    """
    num_salts = coalesce("lanes", lit(1))

    def group_by_salt(rows: DataFrame, salt: Column) -> GroupedData:
        salted = skew_join(rows, salt_counts, ["address"], "left").select(
            *rows.columns, salt
        )
        return salted.toDF(*rows.columns, "lane").groupBy("address", "lane")

    replicated = group_by_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return (
        group_by_salt(queries, pmod(spread_by, num_salts))
        .cogroup(replicated)
        .applyInArrow(func, schema)
    )


def broadcast_compressed[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Compress and broadcast a value of bounded size, and return a function that loads it.

    A value captured in a closure is resent for every job, and each copy stays on every executor's
    disk. Each worker deserialises the value once and caches it on the broadcast variable, so
    callers must not mutate it.
    """
    broadcast = spark.sparkContext.broadcast(
        zstandard.compress(cloudpickle.dumps(value))
    )

    def load_value() -> T:
        if not hasattr(broadcast, "unpacked"):
            broadcast.unpacked = pickle.loads(zstandard.decompress(broadcast.value))
        return broadcast.unpacked

    return load_value


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as zstd Parquet and eagerly clean up shuffle files."""
    with session_settings(rows.sparkSession, MATERIALIZE_CONF):
        return written(rows)
