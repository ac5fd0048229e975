"""Schemas of the raw feeds, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

# Ingestion metadata: a record's source file, its line number, and the file's arrival time.
FILE_METADATA = {"source_file": "string", "landed_at": "timestamp_ntz"}
LINE_METADATA = {
    "source_file": "string",
    "line_no": "bigint",
    "landed_at": "timestamp_ntz",
}
FILE_ORDER = ("source_file", "line_no")

# Schema of an activity log line. `registration` and `ts` are epoch milliseconds.
EVENT_TYPES = {
    "artist": "string",
    "auth": "string",
    "first_name": "string",
    "gender": "string",
    "item_in_session": "int",
    "last_name": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "session_id": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "user_agent": "string",
    "user_id": "bigint",
}
EVENT_FIELDS = tuple(EVENT_TYPES)

# The CSV export has the same fields in the same order, but no user agent.
CSV_FIELDS = tuple(name for name in EVENT_FIELDS if name != "user_agent")

# Schema of a song catalog file. A `year` of 0 means unknown.
SONG_TYPES = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_name": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
}

USER_TYPES = {
    "user_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "level": "string",
}


def camel_case(column: str) -> str:
    """Convert a snake_case column name to the camelCase used by the log and its CSV export."""
    head, *tail = column.split("_")
    return head + "".join(word.capitalize() for word in tail)


# Default mapping from the log's JSON keys to event columns.
EVENT_KEYS = {camel_case(column): column for column in EVENT_FIELDS}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
