"""Play filters and event deduplication for the activity log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playmart.functions.clock import HOUR
from playmart.functions.columns import ColumnOrName, all_not_null, floor_div
from playmart.functions.keys import fingerprint
from playmart.operators.sequences import changes_of
from playmart.schemas import EVENT_FIELDS

# The `page` value that the player logs when a song starts.
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """Return a predicate that is true for play events."""
    return col("page") == PLAY_PAGE


def filter_plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return play events with non-null `required_cols`. Duplicates are kept."""
    return events.filter(is_play() & all_not_null(*required_cols))


def filter_complete_plays(events: DataFrame) -> DataFrame:
    """Return plays with all 18 event fields non-null. Empty strings are allowed."""
    return filter_plays(events, *EVENT_FIELDS)


def filter_plays_with_artist(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return plays with a non-empty artist and non-null `required_cols`."""
    return filter_plays(events, *required_cols).filter("artist <> ''")


def with_event_key(events: DataFrame) -> DataFrame:
    """Add `event_key`, a fingerprint shared by duplicate events regardless of their source."""
    return events.withColumn("event_key", fingerprint(EVENT_FIELDS))


def deduplicate_events(events: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Return one row per distinct event with its `event_key` and `cols`.

    Other fields are compared only through the key, which keeps long strings out of the shuffle.
    """
    return with_event_key(events).select("event_key", *cols).distinct()


def filter_session_plays(events: DataFrame) -> DataFrame:
    """Return plays with an artist and the fields needed to order them within a session."""
    return filter_plays_with_artist(events, "session_id", "ts", "item_in_session")


def get_session_transitions(plays: DataFrame, value_col: str) -> DataFrame:
    """Return the changes in `value_col` between consecutive plays in each session.

    Expects the output of `filter_session_plays`. Returns `session_id` and the two values as
    `source` and `target`. Plays are ordered by timestamp, then item number, then value. Duplicate
    log rows add no transitions.
    """
    return changes_of(
        plays, "session_id", ["ts", "item_in_session"], value_col, floor_div("ts", HOUR)
    )
