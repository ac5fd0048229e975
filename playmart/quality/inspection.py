"""Inspect a store's tables and validate them against their definitions."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from playmart.functions.columns import all_not_null, total
from playmart.reporting import report
from playmart.scratch import checkpoint_rows
from playmart.sinks.store import Store
from playmart.sources.literals import create_literal_df
from playmart.steps import run_in_parallel

log = logging.getLogger(__name__)

# Allowed data types by column name, across all tables.
ALLOWED_TYPES = {
    "user_id": {"int", "bigint"},
    "year": {"int"},
    "latitude": {"double"},
    "longitude": {"double"},
    "start_time": {"timestamp", "timestamp_ntz"},
}

_DESCRIPTION_TYPES = {
    "table_name": "string",
    "column_name": "string",
    "position": "int",
    "data_type": "string",
    "is_key": "boolean",
    "required": "boolean",
}
_VIOLATION_COUNT_COLUMNS = ("null_keys", "repeated_keys", "null_required")


def describe_store(store: Store) -> DataFrame:
    """Return one row per column of every table in the store, with the table's row count."""
    column_metadata = []
    row_count = lit(None).cast("bigint")
    for name in store.names():
        table, df = store.definition(name), store.read(name)
        required = {*table.key, *table.required}
        column_metadata += [
            (name, column, position, dtype, column in table.key, column in required)
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        ]
        count_subquery = df.groupBy().count().scalar()
        row_count = when(col("table_name") == name, count_subquery).otherwise(row_count)
    metadata_df = create_literal_df(store.spark, column_metadata, _DESCRIPTION_TYPES)
    return metadata_df.withColumn("row_count", row_count)


def preview(store: Store, name: str, count: int = 5) -> DataFrame:
    """Return a table's first `count` rows, ordered by its key or, without one, by all columns."""
    table = store.definition(name)
    return store.read(name).orderBy(*(table.key or table.columns)).limit(count)


def filter_resolved_plays(songplays: DataFrame) -> DataFrame:
    """Return the fact rows that have both catalog ids, and report the resolved and total counts."""
    is_resolved = all_not_null("song_id", "artist_id")
    row_count, resolved_count = songplays.agg(
        F.count("*"), count_if(is_resolved)
    ).first()
    report(log, f"{resolved_count} of {row_count} songplays have a song and an artist")
    return songplays.filter(is_resolved)


def build_sanity_report(store: Store, names: Sequence[str]) -> DataFrame:
    """Validate a load by checking each table against its definition.

    Returns one row per table: its `row_count`, counts of rows with a null key column (`null_keys`),
    duplicated key values (`repeated_keys`) and rows with a null required column (`null_required`),
    whether the column types are allowed (`types_ok`), and whether the count checks `passed`.
    Violations are logged as warnings, never raised. A preview of each table is also logged.
    """
    violation_counts = reduce(
        DataFrame.union, (_count_violations(store, name) for name in names)
    )
    report_df, *_ = run_in_parallel(
        store.spark,
        lambda: checkpoint_rows(violation_counts),
        *(partial(_log_preview, store, name) for name in names),
    )
    for row in report_df.collect():
        for violation in _VIOLATION_COUNT_COLUMNS:
            if row[violation]:
                log.warning(
                    "table %s has %s = %d", row.table_name, violation, row[violation]
                )
        if not row.types_ok:
            log.warning(
                "table %s has a column of a type that is not allowed", row.table_name
            )
    return report_df


def _log_preview(store: Store, name: str) -> None:
    report(log, f"first rows of {name}: {preview(store, name).collect()}")


def _count_violations(store: Store, name: str) -> DataFrame:
    table = store.definition(name)
    df = store.read(name)
    types_ok = all(
        dtype in ALLOWED_TYPES.get(column, {dtype}) for column, dtype in df.dtypes
    )
    has_complete_key = all_not_null(*table.key)
    is_duplicate = has_complete_key & (col("holders") > 1) if table.key else lit(False)
    return (
        df.groupBy(*table.key)
        .agg(
            F.count("*").alias("holders"),
            count_if(~all_not_null(*table.required)).alias("lacking"),
        )
        .select(
            lit(name).alias("table_name"),
            total("holders").alias("row_count"),
            total("holders", where=~has_complete_key).alias("null_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            total("lacking").alias("null_required"),
            lit(types_ok).alias("types_ok"),
        )
        .withColumn("passed", greatest(*_VIOLATION_COUNT_COLUMNS) == 0)
    )
