"""Archive the JSON logs with schema evolution, preserving every field.

Known event fields use their declared types. Any other top-level key gets a column when it first
appears. Those columns use Spark's `variant` type, which preserves nested objects, arrays and each
value's type, so a key can change type without requiring existing files to be rewritten.
"""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    schema_of_variant,
    try_variant_get,
    when,
)

from playmart.operators.joins import unseen
from playmart.reporting import report
from playmart.schemas import EVENT_KEYS, EVENT_TYPES, FILE_ORDER, LINE_METADATA
from playmart.scratch import spooled
from playmart.sinks.load_modes import insert_if_absent
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.folders import read_lines
from playmart.sources.json_feeds import parse_log
from playmart.sources.literals import create_literal_df
from playmart.sources.rejects import filter_rejected, rejects_table, filter_valid

log = logging.getLogger(__name__)

ARCHIVE = Table("log_archive", {**LINE_METADATA, **EVENT_TYPES}, key=FILE_ORDER)
ARCHIVE_KEYS = Table(
    "log_archive_keys", {"key": "string", "column": "string", "kind": "string"}
)
# Exceeding this many distinct keys suggests data values are being used as keys, so the load fails.
MAX_KEYS = 5000

# Also archive the raw user id, since its typed column cannot hold malformed values.
_TYPED_KEYS = [key for key, column in EVENT_KEYS.items() if column != "user_id"]


def archive_log_folder(
    spark: SparkSession, log_folder: str, location: str
) -> dict[str, list[str]]:
    """Append the log lines under `log_folder` to the archive, preserving every JSON key."""
    return archive_lines(Store(spark, location), read_lines(spark, log_folder))


def archive_lines(store: Store, lines: DataFrame) -> dict[str, list[str]]:
    """Append new valid lines to the archive and quarantine invalid ones in a single commit.

    Returns the new columns as `added_columns` and the keys seen with a new type as `retyped`.
    """
    fields = from_json("raw_text", "map<string, variant>")
    with spooled(
        parse_log(lines.withColumn("_members", fields))
    ) as parsed, store.transaction():
        store.create(ARCHIVE, ARCHIVE_KEYS)
        existing_key_rows = store.read(ARCHIVE_KEYS.name).collect()
        known_types = {(key, dtype) for key, _, dtype in existing_key_rows}
        new_types = sorted(_collect_key_types(filter_valid(parsed)) - known_types)
        column_map = {key: column for key, column, _ in existing_key_rows}
        added_columns = _assign_column_names((key for key, _ in new_types), column_map)

        archive = ARCHIVE.variant(dict.fromkeys(column_map.values(), "variant"))
        store.redeclare(archive)
        variant_columns = {
            column: col("_members")[key] for key, column in column_map.items()
        }
        new_lines = unseen(filter_valid(parsed), store.read(ARCHIVE.name), FILE_ORDER)
        store.append(archive, new_lines.withColumns(variant_columns))
        key_rows = [
            (key, column_map[key], dtype)
            for key, dtype in [*sorted(known_types), *new_types]
        ]
        store.replace(
            ARCHIVE_KEYS, create_literal_df(store.spark, key_rows, ARCHIVE_KEYS.columns)
        )
        insert_if_absent(
            store, rejects_table(ARCHIVE.name), filter_rejected(parsed), FILE_ORDER
        )
    non_null_keys = [key for key, _, dtype in key_rows if dtype != "null"]
    retyped = sorted({key for key, _ in new_types if non_null_keys.count(key) > 1})
    report(
        log,
        f"the archive gained the columns {added_columns}; keys with a new type: {retyped}",
    )
    return {"added_columns": added_columns, "retyped": retyped}


def get_archive_columns(store: Store, *keys: str) -> list[Column]:
    """Return the archive column for each JSON key, or a null variant for an unknown key."""
    column_map = dict(store.read(ARCHIVE_KEYS.name).select("key", "column").collect())
    return [
        col(column_map[key]) if key in column_map else lit(None).cast("variant")
        for key in keys
    ]


def typed_value(value: Column, sql_type: str, path: str = "$") -> Column:
    """Return the variant's value at `path` if its type is exactly `sql_type`, otherwise null."""
    extracted = try_variant_get(value, path, "variant")
    return when(
        schema_of_variant(extracted) == sql_type.upper(), extracted.try_cast(sql_type)
    )


def _collect_key_types(lines: DataFrame) -> set[tuple[str, str]]:
    base_type = regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0)
    dtype = when(base_type.isin("BIGINT", "DECIMAL", "DOUBLE"), "number").otherwise(
        lower(base_type)
    )
    fields = lines.select(explode("_members")).filter(~col("key").isin(_TYPED_KEYS))
    types_per_key = fields.groupBy("key").agg(collect_set(nullif(dtype, lit("void"))))
    if len(rows := types_per_key.take(MAX_KEYS + 1)) > MAX_KEYS:
        raise ValueError(f"the lines have more than {MAX_KEYS} different keys")
    return {(key, dtype) for key, dtypes in rows for dtype in dtypes or ["null"]}


def _assign_column_names(keys: Iterable[str], column_map: dict[str, str]) -> list[str]:
    """Add a column name for each new key to `column_map` in place and return the added names.

    Names are case-insensitively unique, even for keys that differ only in case.
    """
    used_names = {name.lower() for name in [*ARCHIVE.columns, *column_map.values()]}
    added_columns = []
    for key in keys:
        if key not in column_map:
            name = re.sub(r"\W", "_", key, flags=re.ASCII).lstrip("_") or "unnamed"
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            added_columns.append(column_map.setdefault(key, name))
    return added_columns
