"""Data quality reports on duplicate and conflicting keys in the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    try_multiply,
    when,
)

from playmart.functions.clock import SECOND, millis_to_timestamp
from playmart.functions.columns import all_not_null, floor_div
from playmart.functions.keys import play_key
from playmart.operators.hot_keys import apply_with_skew_split
from playmart.operators.joins import with_group_aggregates
from playmart.star.plays import is_play, filter_plays, with_event_key
from playmart.star.tables import SONGS, USERS

_SONG_ATTRIBUTES = ("artist_id", "duration", "title", "year")
_ARTIST_ATTRIBUTES = (
    "artist_latitude",
    "artist_location",
    "artist_longitude",
    "artist_name",
)


def count_profiles_per_user(events: DataFrame) -> DataFrame:
    """Return distinct user profiles with an `in_plays` flag and the profile count per user.

    A `profile_count` above 1 means that joining to this dimension would fan out the user's plays.
    """
    profiles = (
        events.filter("user_id IS NOT NULL")
        .groupBy(*USERS.columns)
        .agg((count_if(is_play()) > 0).alias("in_plays"))
    )
    return with_group_aggregates(
        profiles, ["user_id"], count("*").alias("profile_count")
    )


def summarize_song_versions(song_records: DataFrame) -> DataFrame:
    """Return distinct song rows with a completeness flag and their source record count."""
    is_complete = all_not_null(*SONGS.key, *SONGS.required).alias("complete")
    return song_records.groupBy(*SONGS.columns, is_complete).agg(
        count("*").alias("record_count")
    )


def find_key_conflicts(song_records: DataFrame) -> DataFrame:
    """Find song and artist ids with conflicting records, and list the attributes that differ.

    Exact duplicates are not conflicts. Null is treated as a distinct value.
    """
    song_conflicts = _find_entity_conflicts(song_records, "song", _SONG_ATTRIBUTES)
    return song_conflicts.union(
        _find_entity_conflicts(song_records, "artist", _ARTIST_ATTRIBUTES)
    )


def _find_entity_conflicts(
    records: DataFrame, entity: str, attributes: Sequence[str]
) -> DataFrame:
    id_column = f"{entity}_id"
    # Wrap values in a struct so that min and max do not ignore nulls.
    differing_attributes = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in attributes
    )
    return (
        records.filter(all_not_null(id_column))
        .groupBy(id_column, *attributes)
        .count()
        .groupBy(lit(entity).alias("entity"), col(id_column).alias("entity_id"))
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("version_count"),
            concat_ws(",", *differing_attributes).alias("differing"),
        )
        .filter("version_count > 1")
    )


def find_duplicate_songs(song_records: DataFrame) -> DataFrame:
    """Map song ids with the same artist, title and rounded duration to their smallest id.

    The hourly refresh joins on these columns, so it stores a play once per duplicate id.
    """
    dedup_key = ["artist_name", "title", "seconds"]
    rounded = song_records.withColumn("seconds", F.round("duration").try_cast("bigint"))
    songs = (
        rounded.filter(all_not_null(*dedup_key, "song_id"))
        .select(*dedup_key, "song_id")
        .distinct()
    )
    return with_group_aggregates(
        songs,
        dedup_key,
        F.min("song_id").alias("kept_song_id"),
        count("*").alias("id_count"),
    ).filter("id_count > 1")


def find_play_key_collisions(events: DataFrame) -> DataFrame:
    """Find hashed play keys shared by different plays, at second and millisecond precision.

    `play_count` and `song_count` are the numbers of distinct plays and titles per key.
    """
    plays = with_event_key(filter_plays(events, "ts", "session_id")).select(
        "event_key", "session_id", "ts", "song", floor_div("ts", SECOND).alias("second")
    )
    # Skewed sessions skip the prefilter; the aggregation below deduplicates them before any shuffle.
    candidates = apply_with_skew_split(
        plays, "session_id", ordinary=_filter_collision_candidates, hot=lambda df: df
    )

    with_millis = col("time_precision") == "millisecond"
    truncated_ts = try_multiply("second", lit(SECOND))
    key_ts = when(with_millis, col("ts")).otherwise(truncated_ts)
    millis_key = play_key("session_id", "ts", with_millis=True)
    key = when(with_millis, millis_key).otherwise(play_key("session_id", "ts"))
    return (
        candidates.withColumn("time_precision", explode(lit(["second", "millisecond"])))
        .groupBy("time_precision", "session_id", key_ts.alias("ts"))
        .agg(
            count_distinct("event_key").alias("play_count"),
            count_distinct("song").alias("song_count"),
        )
        .filter("play_count > 1")
        .select(
            "time_precision",
            key.alias("play_key"),
            "session_id",
            millis_to_timestamp("ts").alias("start_time"),
            "play_count",
            "song_count",
        )
    )


def _filter_collision_candidates(plays: DataFrame) -> DataFrame:
    """Keep plays that share a session and `second` with another row. This drops nearly all rows."""
    rows_per_second = count("*").over(Window.partitionBy("second", "session_id"))
    return plays.withColumn("_rows", rows_per_second).filter("_rows > 1").drop("_rows")
