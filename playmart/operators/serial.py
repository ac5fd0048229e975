"""Distributed row numbering that avoids sending a whole table or large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from playmart.functions.columns import ColumnOrName
from playmart.operators.hot_keys import apply_with_skew_split
from playmart.operators.joins import with_group_aggregates
from playmart.scratch import checkpoint_rows, written

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def with_sequential_id(
    df: DataFrame, id_col: str, start: int = 1, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Add consecutive IDs from `start`, following `order` if given or else the current row order.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions; only
    those sizes are collected. Rows are checkpointed first so that IDs are stable across task
    retries.
    """
    ordered = df.orderBy(*order) if order else df
    indexed = checkpoint_rows(
        ordered.withColumn("_stamp", monotonically_increasing_id())
    )
    partition_id = shiftright("_stamp", _ROW_BITS).cast("int")
    row_index = col("_stamp").bitwiseAND(2**_ROW_BITS - 1)

    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    # Build a single expression to avoid one JVM call per partition literal.
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    return indexed.withColumn(
        id_col, expr(f"array({offsets})")[partition_id] + row_index
    ).drop("_stamp")


def with_group_row_number(
    df: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based `position` within its `key` group, and the `group_size`.

    This is a skew-safe `row_number`. Groups too large for one task are range-partitioned, so
    they can span several partitions. Null keys form their own group.
    """

    def number_with_window(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = row_number().over(window)
        size = count("*").over(unbounded_window)
        return groups.withColumns(
            {"position": position.cast("bigint"), "group_size": size}
        )

    def number_with_range_partitions(groups: DataFrame) -> DataFrame:
        numbered = with_group_aggregates(
            # Wrap the key in a struct to make the join null-safe.
            with_sequential_id(groups, "_serial", order=[key, *order]).withColumn(
                "_group", struct(key)
            ),
            ["_group"],
            F.min("_serial").alias("_first"),
            count("*").alias("group_size"),
        )
        position = col("_serial") - col("_first") + 1
        return numbered.withColumn("position", position).drop(
            "_serial", "_first", "_group"
        )

    return apply_with_skew_split(
        df, key, ordinary=number_with_window, hot=number_with_range_partitions
    )


def with_ordered_codes(df: DataFrame, order: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Add a unique integer `code` that increases with `order` but may have gaps.

    Codes replace long strings in jobs that shuffle them repeatedly. The result is written out,
    which keeps the codes stable and lets Spark broadcast it when it is small.
    """
    ordered = df.orderBy(*order) if order else df
    return written(ordered.withColumn("code", monotonically_increasing_id()))
