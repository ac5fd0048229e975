"""Bulk loads of the raw feeds into typed staging tables.

Each load parses its feed once and, in that same pass, replaces both the staging table and its
rejects table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, isnotnull, lit, unix_millis

from playmart.functions.clock import millis_to_timestamp
from playmart.functions.numbers import round_to_integer
from playmart.schemas import CSV_FIELDS, EVENT_KEYS, EVENT_TYPES, SONG_TYPES
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.event_csv import cast_numeric_fields
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.rejects import (
    REJECT_COLUMNS,
    filter_rejected,
    rejects_table,
    with_reject_columns,
)

_WHOLE_NUMBER_TYPE = "decimal(18,0)"
_ROUNDED_SONG_FIELDS = ("artist_latitude", "artist_longitude", "duration")
# One task reads a whole row group, and by default that is millions of these repetitive rows.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "100000"}

STAGING_EVENTS = Table(
    "staging_events",
    {
        **EVENT_TYPES,
        "length": _WHOLE_NUMBER_TYPE,
        "registration": "timestamp",
        "ts": "timestamp",
    },
    options=_SMALL_ROW_GROUP_OPTIONS,
)
STAGING_SONGS = Table(
    "staging_songs",
    {**SONG_TYPES, **dict.fromkeys(_ROUNDED_SONG_FIELDS, _WHOLE_NUMBER_TYPE)},
    options=_SMALL_ROW_GROUP_OPTIONS,
)
STAGING_EVENT_CSV = Table(
    "staging_event_csv",
    {**{name: EVENT_TYPES[name] for name in CSV_FIELDS}, "registration": "bigint"},
)
JSON_QUARANTINE = Table(
    "json_quarantine",
    {"feed": "string", **REJECT_COLUMNS},
    key=["feed", "source_file", "line_no"],
)


def stage_records(store: Store, table: Table, records: DataFrame) -> None:
    """Replace `table` by the usable parsed `records`, and its rejects table by the others."""
    has_fault = isnotnull("reason")
    store.split(
        with_reject_columns(records), table, rejects_table(table.name), has_fault
    )


def stage_events(
    store: Store, lines: DataFrame, field_map: Mapping[str, str] = EVENT_KEYS
) -> None:
    """Stage JSON log lines through `field_map`, from JSON key to column.

    Epoch milliseconds become timestamps, and lengths are rounded to whole seconds.
    """
    typed = {
        "length": round_to_integer("length"),
        "registration": millis_to_timestamp(floor("registration")),
        "ts": millis_to_timestamp("ts"),
    }
    stage_records(store, STAGING_EVENTS, parse_log(lines, field_map).withColumns(typed))


def stage_songs(store: Store, files: DataFrame) -> None:
    """Stage JSON song files by key name, rounding coordinates and durations to whole numbers."""
    rounded = {name: round_to_integer(name) for name in _ROUNDED_SONG_FIELDS}
    stage_records(store, STAGING_SONGS, parse_songs(files).withColumns(rounded))


def stage_csv_events(store: Store, records: DataFrame) -> None:
    """Stage parsed CSV records. Junk in a numeric field becomes null and keeps its record."""
    stage_records(store, STAGING_EVENT_CSV, cast_numeric_fields(records))


def read_staged_events(store: Store, session: SparkSession | None = None) -> DataFrame:
    """The staged events with `ts` back in epoch milliseconds, as the star's builders take it."""
    return store.read(STAGING_EVENTS.name, session).withColumn("ts", unix_millis("ts"))


def quarantine_json(store: Store, events: DataFrame, songs: DataFrame) -> None:
    """Keep the parsed log lines and song files that have a fault in one table, for repair."""
    log_rejects = filter_rejected(events).withColumn("feed", lit("log"))
    song_rejects = filter_rejected(songs).withColumn("feed", lit("song"))
    store.replace(JSON_QUARANTINE, log_rejects.unionByName(song_rejects))
