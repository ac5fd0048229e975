"""Star schema table definitions: one fact table and four dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.functions.keys import FINGERPRINT_TYPE
from playmart.schemas import USER_TYPES
from playmart.sinks.load_modes import read_or_empty
from playmart.sinks.store import Store
from playmart.sinks.table import Table

# Columns shared by every variant of the fact table, regardless of its key.
PLAY_COLUMNS = {
    "start_time": "timestamp",
    "user_id": "bigint",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}
MONTH_COLUMNS = {"year": "int", "month": "int"}
MONTH_PARTITION_COLUMNS = tuple(MONTH_COLUMNS)

SONGPLAYS = Table(
    "songplays",
    {"songplay_id": "bigint", **PLAY_COLUMNS},
    key=["songplay_id"],
    required=["start_time", "user_id"],
    max_chars={"level": 50, "location": 100, "user_agent": 250},
)

USERS = Table("users", USER_TYPES, key=["user_id"])

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=["song_id"],
    required=["title", "duration"],
    max_chars={"song_id": 100, "title": 100, "artist_id": 100},
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=["artist_id"],
    required=["name"],
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Fact table for loads that may reprocess a play: keyed by event and partitioned by month.
MONTHLY_SONGPLAYS = Table(
    SONGPLAYS.name,
    {"event_key": FINGERPRINT_TYPE, **PLAY_COLUMNS, **MONTH_COLUMNS},
    key=["event_key"],
    required=SONGPLAYS.required,
    partition_by=MONTH_PARTITION_COLUMNS,
    timed_by="start_time",
)


class Star(NamedTuple):
    """DataFrames for the five star schema tables, regardless of which load populated them."""

    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    time: DataFrame


def read_star(store: Store) -> Star:
    """Read all five tables from the same commit. Dimensions that were never loaded are empty."""
    fact, *dimensions = STAR_TABLES
    with store.transaction():
        return Star(
            store.read(fact.name),
            *(read_or_empty(store, table) for table in dimensions)
        )
