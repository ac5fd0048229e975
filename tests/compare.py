"""Helpers for comparing Spark results against DuckDB."""

import math
import os
from datetime import datetime
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from playmart.sources.landed import LANDED_TABLES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
}


@cache
def _connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in LANDED_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL over the landed tables in `data_dir`."""
    return _connect_duckdb(data_dir).execute(sql).fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the DuckDB query result."""
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in run_duckdb_query(f"DESCRIBE {sql}", data_dir)
    ]
    expected = [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype in duckdb_schema
    ]
    actual = [(name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes]
    assert actual == expected, f"{actual} != {expected}"
    assert_same_rows(collect_sorted(df), run_duckdb_query(sql, data_dir))
