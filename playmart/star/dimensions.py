"""Transforms for the users, songs, artists and time dimensions.

The `*_rows` functions keep duplicates. Loads deduplicate their output by full row or by key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    max_by,
    min_by,
    struct,
    unix_millis,
)

from playmart.functions.clock import (
    HOUR,
    WeekdayNumbering,
    calendar_fields,
    millis_to_timestamp,
    utc_date,
)
from playmart.functions.columns import all_not_null, floor_div
from playmart.operators.joins import skew_join
from playmart.operators.sequences import runs_of
from playmart.schemas import FILE_ORDER
from playmart.star.plays import is_play
from playmart.star.tables import ARTISTS, SONGS, TIME, USERS

# Sort a user's plays by event time; arrival order only breaks ties.
PLAY_ORDER = ("ts", "item_in_session", *FILE_ORDER)

# User attributes that are not updated once stored.
USER_IDENTITY = ("first_name", "last_name", "gender")


def user_rows(events: DataFrame) -> DataFrame:
    """Select the user columns from each event."""
    return events.select(*USERS.columns)


def distinct_user_profiles(events: DataFrame) -> DataFrame:
    """Return distinct profiles with a user id. A user seen as both free and paid has two rows."""
    return user_rows(events).filter("user_id IS NOT NULL").distinct()


def build_current_users(plays: DataFrame) -> DataFrame:
    """Return one row per user with their earliest name and gender and their latest level.

    `level_from` holds the sort key (`PLAY_ORDER`) of the user's latest play.
    """
    sort_key = struct(*PLAY_ORDER)
    return (
        plays.groupBy("user_id")
        .agg(
            min_by(struct(*USER_IDENTITY), sort_key).alias("identity"),
            max_by("level", sort_key).alias("level"),
            F.max(sort_key).alias("level_from"),
        )
        .select("user_id", "identity.*", "level", "level_from")
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level, with `version` from 1.

    Events are ordered by event time, including late arrivals. If a user's events share a
    timestamp, the last one delivered is used. Each version is valid until the next begins, so a
    user's validity periods have no overlaps or gaps.
    """
    valid_events = events.filter(all_not_null("user_id", "ts", "level"))
    return runs_of(
        valid_events, "user_id", "ts", FILE_ORDER, "level", floor_div("ts", HOUR)
    ).select(
        "user_id",
        col("run").alias("version"),
        "level",
        millis_to_timestamp("starts").alias("valid_from"),
        millis_to_timestamp("ends").alias("valid_to"),
        isnull("ends").alias("is_current"),
    )


def song_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the song columns and `extra_cols` from each record."""
    return records.select(*SONGS.columns, *extra_cols)


def artist_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the artist columns, renamed to match the dimension schema, and `extra_cols`."""
    attributes = (col(f"artist_{name}").alias(name) for name in ARTISTS.attributes)
    return records.select("artist_id", *attributes, *extra_cols)


def distinct_artists(records: DataFrame) -> DataFrame:
    """Return distinct artist rows with a non-null id."""
    return artist_rows(records).filter("artist_id IS NOT NULL").distinct()


def artists_by_listener_location(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct artist rows with `location` replaced by each listener location.

    Both sides are deduplicated first, so the join produces no duplicate rows.
    """
    artists = (
        artist_rows(records).filter("artist_id IS NOT NULL").drop("location").distinct()
    )
    locations = events.select(col("artist").alias("name"), "location").distinct()
    return skew_join(locations, artists, ["name"]).select(*ARTISTS.columns)


def time_rows(
    events: DataFrame, numbering: WeekdayNumbering = WeekdayNumbering.MONDAY_0
) -> DataFrame:
    """Derive the time dimension columns from each event's `ts`."""
    fields = {
        "start_time": millis_to_timestamp("ts"),
        **calendar_fields("ts", numbering),
    }
    return events.withColumns(fields).select(*TIME.columns)


def time_rows_from_fact(songplays: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    """Derive time dimension rows from the fact table, covering only matched plays."""
    return time_rows(songplays.select(unix_millis("start_time").alias("ts")), numbering)


def summarize_event_times(events: DataFrame) -> DataFrame:
    """Return one row per event time with its play count and all three weekday numberings."""
    event_date = utc_date("ts")
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("ts")
        .agg(count_if(is_play()).alias("play_rows"))
        .withColumns(
            {
                "start_time": millis_to_timestamp("ts"),
                **calendar_fields("ts"),
                "weekday_mon0": WeekdayNumbering.MONDAY_0.of(event_date),
                "weekday_sun0": WeekdayNumbering.SUNDAY_0.of(event_date),
                "weekday_sun1": WeekdayNumbering.SUNDAY_1.of(event_date),
            }
        )
    )
