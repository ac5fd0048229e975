"""Reports on plays that match the catalog and therefore belong in the fact table.

A play must have a timestamp and a user, and joins to the exact match with the smallest song id.
Duplicate events count once, and duplicate catalog records never cause join fan-out. Titles and
artist names are the first in the catalog for each id, and may differ from those in the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, lit, when

from playmart.functions.clock import utc_weekday
from playmart.functions.columns import all_not_null
from playmart.operators.joins import upsert_rows, skew_join
from playmart.operators.ranking import first_per_key, top_per_group
from playmart.schemas import FILE_ORDER
from playmart.star.matching import SONG_IDS, get_matched_plays, build_song_lookup
from playmart.star.plays import filter_plays


def plays_per_user(
    events: DataFrame, records: DataFrame, stored_users: DataFrame
) -> DataFrame:
    """Count matched plays per user, in descending order.

    Names come from the stored users table, falling back to the user's first play, so a change of
    name or level never splits a user's count.
    """
    name_cols = ["first_name", "last_name"]
    plays = filter_plays(events, "ts", "user_id")
    log_users = first_per_key(plays, ["user_id"], ["ts", *FILE_ORDER], name_cols)
    users = upsert_rows(
        log_users, stored_users.select("user_id", *name_cols), ["user_id"]
    )
    counts = (
        get_matched_plays(events, build_song_lookup(records), "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("count_songs"))
    )
    return users.join(counts, "user_id").orderBy(desc("count_songs"), "user_id")


def song_plays_by_weekday(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count plays per catalog title, artist name and weekday (Monday = 0), in descending order."""
    keys = ["song_title", "artist_name", "weekday"]
    return (
        _with_artist_name(
            _with_song_title(_weekday_counts(events, records), records), records
        )
        .groupBy(*keys)
        .agg(F.sum("count_plays").alias("count_plays"))
        .orderBy(desc("count_plays"), *keys)
    )


def top_song_per_artist_weekday(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return each artist's most played song per weekday, breaking ties by smallest song id."""
    counts = _weekday_counts(events, records)
    top_songs = top_per_group(
        counts, ["artist_id", "weekday"], [desc("count_plays"), "song_id"], 1
    )
    return _with_artist_name(_with_song_title(top_songs, records), records).select(
        "artist_id", "weekday", "artist_name", "song_id", "song_title", "count_plays"
    )


def listening_time_per_artist(events: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate plays and listening seconds per user and catalog artist.

    Each play contributes its full length, even if the next one starts early.
    """
    return (
        get_matched_plays(
            events, build_song_lookup(records), "user_id", "artist_id", "length"
        )
        .groupBy("user_id", "artist_id")
        .agg(F.count("*").alias("plays"), F.sum("length").alias("listening_seconds"))
    )


def favourite_artists(
    events: DataFrame, records: DataFrame, count: int = 3
) -> DataFrame:
    """Return each user's most played artists, with their share of the user's matched plays."""
    artist_plays = listening_time_per_artist(events, records).drop("listening_seconds")
    totals = artist_plays.groupBy("user_id").agg(F.sum("plays").alias("all_plays"))
    top_artists = top_per_group(
        artist_plays, ["user_id"], [desc("plays"), "artist_id"], count
    )
    share = col("plays") / col("all_plays")
    return _with_artist_name(top_artists.join(totals, "user_id"), records).select(
        "user_id", "position", "artist_id", "artist_name", "plays", share.alias("share")
    )


def listening_by_decade(events: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate listening metrics by release decade (0 if unknown) and subscription level."""
    year = col("year")
    decade = when(year > 0, year - year % 10).otherwise(0).alias("decade")
    level = coalesce("level", lit("unknown")).alias("level")
    lookup = build_song_lookup(records, "year")
    return (
        get_matched_plays(events, lookup, decade, level, "user_id", "song_id", "length")
        .groupBy("decade", "level")
        .agg(
            F.count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            count_distinct("song_id").alias("songs"),
            F.sum("length").alias("listening_seconds"),
        )
    )


def _weekday_counts(events: DataFrame, records: DataFrame) -> DataFrame:
    return (
        get_matched_plays(
            events,
            build_song_lookup(records),
            *SONG_IDS,
            utc_weekday("ts").alias("weekday")
        )
        .groupBy(*SONG_IDS, "weekday")
        .agg(F.count("*").alias("count_plays"))
    )


def _first_non_null_per_key(records: DataFrame, key: str, column: str) -> DataFrame:
    return first_per_key(
        records.filter(all_not_null(key, column)), [key], ["source_file"], [column]
    )


def _with_artist_name(df: DataFrame, records: DataFrame) -> DataFrame:
    return skew_join(
        df, _first_non_null_per_key(records, "artist_id", "artist_name"), ["artist_id"]
    )


def _with_song_title(df: DataFrame, records: DataFrame) -> DataFrame:
    titles = _first_non_null_per_key(records, "song_id", "title").withColumnRenamed(
        "title", "song_title"
    )
    return skew_join(df, titles, ["song_id"])
