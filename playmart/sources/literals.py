"""Small DataFrames built from literal values, such as a list of a table's columns."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from playmart.schemas import to_ddl


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this needs no Python workers."""
    rows_json = json.dumps([dict(zip(types, row)) for row in rows])
    parsed = from_json(lit(rows_json), f"array<struct<{to_ddl(types)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
