"""Data profiling for sizing and validating the target tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    length,
    transform,
    when,
)

from playmart.functions.columns import total
from playmart.sources.json_feeds import spell_out_member, with_member_types
from playmart.sources.literals import create_literal_df

# The type that each column type is cast to for comparison. Unlisted types are cast to string.
_WIDENED_TYPES = {"int": "bigint", "bigint": "bigint", "double": "double"}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: type, null count, exact distinct count, max length and min/max.

    All statistics are derived from per-column value counts, computed in a single scan.
    """
    column_types = {name: dict(df.dtypes)[name] for name in columns}
    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_not_null = isnotnull("text") | numeric_value.isNotNull()
    stats = (
        df.select(_unpivot_columns(column_types))
        .groupBy("slot", "text", "whole", "real")
        .count()
        .groupBy("slot")
        .agg(
            total("count", where=is_not_null).alias("non_null_count"),
            total("count", where=~is_not_null).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            total("count", where=col("text") == "").alias("empty_count"),
            F.max(length("text")).alias("max_chars"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (index, name, dtype)
            for index, (name, dtype) in enumerate(column_types.items())
        ],
        {"slot": "int", "column_name": "string", "data_type": "string"},
    )
    return (
        column_metadata.join(stats, "slot", "left")
        .fillna(0, ["non_null_count", "null_count", "distinct_count", "empty_count"])
        .withColumn(
            "empty_count", when(col("data_type") == "string", col("empty_count"))
        )
        .drop("slot")
    )


def _unpivot_columns(column_types: Mapping[str, str]) -> Column:
    """Unpivot columns into rows of column index (`slot`) and value (`text`, `whole` or `real`)."""
    stack_args = []
    for index, (name, dtype) in enumerate(column_types.items()):
        values = dict.fromkeys(["string", "bigint", "double"], "NULL")
        values[_WIDENED_TYPES.get(dtype, "string")] = f"`{name}`"
        stack_args += [
            str(index),
            *(f"CAST({value} AS {sql_type})" for sql_type, value in values.items()),
        ]
    return expr(
        f"stack({len(column_types)}, {', '.join(stack_args)}) AS (slot, text, whole, real)"
    )


def discover_json_fields(raw_json: DataFrame, declared: Iterable[str]) -> DataFrame:
    """Return one row per top-level key and JSON type in `raw_text`, with its first landing date.

    Scans every well-formed object to detect schema drift (new keys or changed types) that
    sample-based inference would miss. `declared` lists the keys that the loads expect.
    """
    return (
        with_member_types(raw_json)
        .groupBy("members", "source_file")
        .agg(count("*").alias("lines"), F.min("landed_at").alias("landed_at"))
        .select("*", inline(array_distinct(transform("members", spell_out_member))))
        .groupBy("field", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("landed_at").cast("date").alias("first_landed"),
        )
        .withColumn("declared", col("field").isin(*declared))
    )
