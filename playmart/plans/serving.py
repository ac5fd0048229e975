"""Serving tables: one table per access pattern, organized by its lookup key.

Rows are hash-partitioned into buckets by lookup key and range-partitioned by the full key within
each bucket. A lookup reads a single bucket and skips the row groups of other keys, while a hot
key can still span many files.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from playmart.functions.columns import all_not_null
from playmart.functions.numbers import parse_user_id
from playmart.operators.serial import with_group_row_number
from playmart.schemas import EVENT_TYPES, FILE_ORDER
from playmart.scratch import spooled
from playmart.sinks.load_modes import upsert_by_key
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.event_csv import read_event_csv, cast_numeric_fields
from playmart.sources.rejects import (
    REJECT_COLUMNS,
    reject_unless,
    filter_rejected,
    rejects_table,
    filter_valid,
)
from playmart.steps import run_in_parallel

DEFAULT_BUCKETS = 8
ROWS_PER_BUCKET = 20_000_000
_TYPES = {**EVENT_TYPES, "length": "decimal(18,5)", "bucket": "int"}


@dataclass(frozen=True)
class ServingTable:
    """A table queried by `lookup_key`, with one row per lookup key and `ordered_by` value.

    `answers` lists the columns that a lookup returns. `user_field` selects how the raw user ID is
    parsed: 'user_id' accepts any number in range, while 'account' requires 1 to 18 digits.
    """

    name: str
    lookup_key: Sequence[str]
    ordered_by: str
    answers: Sequence[str]
    user_field: str = "user_id"

    @property
    def table(self) -> Table:
        """The underlying table definition."""
        key = [*self.lookup_key, self.ordered_by]
        columns = {name: _TYPES[name] for name in [*key, *self.answers, "bucket"]}
        return Table(self.name, columns, key=key, partition_by=["bucket"], sort_by=key)


SESSION_ITEMS = ServingTable(
    "session_items", ["session_id"], "item_in_session", ["artist", "song", "length"]
)
USER_SESSIONS = ServingTable(
    "user_sessions",
    ["user_id", "session_id"],
    "item_in_session",
    ["artist", "song", "first_name", "last_name"],
)
SONG_LISTENERS = ServingTable(
    "song_listeners",
    ["song"],
    "user_id",
    ["first_name", "last_name"],
    user_field="account",
)
SERVING_TABLES = (SESSION_ITEMS, USER_SESSIONS, SONG_LISTENERS)


@dataclass(frozen=True)
class Questions:
    """Key values for the three point lookups."""

    session_id: int = 338
    item_in_session: int = 4
    user_id: int = 10
    user_session_id: int = 182
    song: str = "Lanterns Over Quillmere"


DEFAULT_LOOKUP_PARAMS = Questions()


def serve_from_folder(
    spark: SparkSession,
    csv_folder: str,
    location: str,
    questions: Questions = DEFAULT_LOOKUP_PARAMS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rebuild the three serving tables from the CSV files and run the point lookups."""
    store = Store(spark, location)
    rebuild_serving_tables(store, read_event_csv(spark, csv_folder), buckets)
    return run_point_lookups(store, questions)


def rebuild_serving_tables(
    store: Store, records: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Drop, recreate and load the three serving tables in a single transaction."""
    with store.transaction():
        drop_serving_tables(store)
        load_serving_tables(store, records, SERVING_TABLES, buckets)


def drop_serving_tables(store: Store) -> None:
    """Drop the three serving tables and their rejects tables."""
    rejects_tables = (rejects_table(serving.name) for serving in SERVING_TABLES)
    store.drop(*(serving.table for serving in SERVING_TABLES), *rejects_tables)


def load_serving_tables(
    store: Store,
    records: DataFrame,
    tables: Sequence[ServingTable],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert parsed CSV records with a non-null artist into `tables` (last write wins).

    Records overwrite existing rows with the same key, so reloading the same files is idempotent.
    Malformed records and those without a valid key go to the rejects tables. A new table gets at
    least `buckets` buckets, scaled up by row count; an existing table keeps its bucket count.
    """
    fields = {name for t in tables for name in [*t.table.key, *t.answers, t.user_field]}
    plays_and_rejects = records.filter("reason IS NOT NULL OR artist IS NOT NULL")
    typed_records = cast_numeric_fields(
        plays_and_rejects.withColumn("account", parse_user_id("user_id")),
        _TYPES["length"],
    )
    with spooled(
        typed_records.select(*REJECT_COLUMNS, *sorted(fields))
    ) as parsed, store.transaction():
        buckets = max(buckets, parsed.count() // ROWS_PER_BUCKET)
        run_in_parallel(
            store.spark,
            *(partial(_load_serving_table, store, t, parsed, buckets) for t in tables),
        )


def _load_serving_table(
    store: Store, serving: ServingTable, records: DataFrame, buckets: int
) -> None:
    table = serving.table
    if table.name not in store.names():
        store.set_mark(_bucket_count_key(serving), buckets)
    records = records.withColumn("user_id", col(serving.user_field))
    records = reject_unless(records, all_not_null(*table.key), "no_key")
    valid_records = filter_valid(records).withColumn(
        "bucket", _bucket_id(store, serving, serving.lookup_key)
    )
    run_in_parallel(
        store.spark,
        lambda: upsert_by_key(store, table, valid_records, FILE_ORDER),
        lambda: upsert_by_key(
            store, rejects_table(table.name), filter_rejected(records), FILE_ORDER
        ),
    )


def _bucket_count_key(serving: ServingTable) -> str:
    return f"buckets/{serving.name}"


def _bucket_id(
    store: Store, serving: ServingTable, key: Sequence[Column | str]
) -> Column:
    return pmod(F.hash(*key), lit(store.mark(_bucket_count_key(serving))))


def look_up(store: Store, serving: ServingTable, **key: int | str) -> DataFrame:
    """Return the rows matching `key`, which must include every lookup key column."""
    filter_values = {name: lit(value).cast(_TYPES[name]) for name, value in key.items()}
    filter_values["bucket"] = _bucket_id(
        store, serving, [filter_values[name] for name in serving.lookup_key]
    )
    predicate = reduce(
        operator.and_, (col(name) == value for name, value in filter_values.items())
    )
    return store.read(serving.name).filter(predicate).drop("bucket")


def run_point_lookups(
    store: Store, questions: Questions = DEFAULT_LOOKUP_PARAMS
) -> DataFrame:
    """Union the results of three lookups, each numbered by `position` in its table's sort order.

    1. The song played at a given item of a session.
    2. The songs a user played in a given session.
    3. The users who listened to a given song.
    """
    lookup_keys = (
        {
            "session_id": questions.session_id,
            "item_in_session": questions.item_in_session,
        },
        {"user_id": questions.user_id, "session_id": questions.user_session_id},
        {"song": questions.song},
    )
    results = [
        look_up(store, serving, **key).select(
            lit(query_number).alias("question"),
            col(serving.ordered_by).cast("bigint").alias("place"),
            *serving.answers,
        )
        for query_number, (serving, key) in enumerate(
            zip(SERVING_TABLES, lookup_keys), start=1
        )
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    result_columns = dict.fromkeys(
        name for serving in SERVING_TABLES for name in serving.answers
    )
    # A popular song can have too many listeners for a window partitioned by `question`.
    numbered = with_group_row_number(combined, "question", ["place"])
    return numbered.select("question", "position", *result_columns)
