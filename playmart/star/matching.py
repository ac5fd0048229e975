"""Strategies for joining plays to the song catalog.

The log has no catalog ids, only the artist name, song title and length. Loads choose between
three strategies, which produce very different fact row counts:

* `join_song_lookup`: the single best record matching on all three columns;
* `join_all_matches`: every record matching on all three, with lengths exact or in whole seconds;
* `join_on_artist_name`: every song by the named artist.

Strings are compared exactly, and nulls never match. The catalog grows with the service, so a
broadcast is never forced, and hot keys from popular songs are spread across multiple tasks.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from playmart.functions.columns import ColumnOrName
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.ranking import first_per_key
from playmart.star.plays import filter_plays, with_event_key

MATCH_KEY = ("artist", "song", "length")
SONG_IDS = ("song_id", "artist_id")
# Fields that strict loads require to create a song and its artist.
REQUIRED_SONG_FIELDS = ("song_id", "title", "duration", "artist_id", "artist_name")


class LengthComparison(Enum):
    """How a play's length and a song's duration are compared."""

    EXACT = "as they are"
    ROUNDED = "in whole seconds, halves away from zero"
    FLOORED = "in whole seconds, rounded down"

    def compared(self) -> Column:
        """Return the `length` expression to use in the join key."""
        converters = {
            LengthComparison.EXACT: col,
            LengthComparison.ROUNDED: F.round,
            LengthComparison.FLOORED: floor,
        }
        return converters[self]("length")


def select_match_columns(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the catalog's join key columns, renamed to match the log, and `extra_cols`."""
    return records.select("artist_name", "title", "duration", *extra_cols).toDF(
        *MATCH_KEY, *extra_cols
    )


def filter_with_catalog_ids(records: DataFrame) -> DataFrame:
    """Return song records with a non-null `song_id` and `artist_id`."""
    return records.filter("song_id IS NOT NULL AND artist_id IS NOT NULL")


def build_song_lookup(
    records: DataFrame,
    *extra_cols: str,
    order: Sequence[str] = ("song_id", "source_file")
) -> DataFrame:
    """Return one row per join key with the ids and `extra_cols` of its first record by `order`."""
    value_cols = [*SONG_IDS, *extra_cols]
    candidates = select_match_columns(
        filter_with_catalog_ids(records), *dict.fromkeys([*value_cols, *order])
    )
    return first_per_key(candidates, MATCH_KEY, order, value_cols)


def build_lookup_from_dimensions(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a song lookup from dimensions with unique ids, keeping the lowest song id per key."""
    artist_names = artists.select("artist_id", col("name").alias("artist_name"))
    return build_song_lookup(
        skew_join(songs, artist_names, ["artist_id"]), order=["song_id"]
    )


def join_song_lookup(
    plays: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join plays to a lookup from `build_song_lookup`. A 'left' join keeps unmatched plays."""
    if how == "inner":
        return lookup_join(plays, lookup, MATCH_KEY)
    return skew_join(plays, lookup, MATCH_KEY, how)


def get_matched_plays(
    events: DataFrame, lookup: DataFrame, *cols: ColumnOrName
) -> DataFrame:
    """Return `event_key` and `cols` for distinct matched plays with a timestamp and user id.

    The join runs first to keep titles and unmatched plays out of the deduplication shuffle.
    """
    plays = with_event_key(filter_plays(events, "ts", "user_id"))
    return join_song_lookup(plays, lookup).select("event_key", *cols).distinct()


def join_all_matches(
    plays: DataFrame,
    records: DataFrame,
    length_comparison: LengthComparison = LengthComparison.EXACT,
) -> DataFrame:
    """Join each play to every matching record with a song id. Duplicates fan out."""
    songs = select_match_columns(records.filter("song_id IS NOT NULL"), *SONG_IDS)
    return skew_join(
        plays.withColumn("_seconds", length_comparison.compared()),
        songs.withColumn("_seconds", length_comparison.compared()).drop("length"),
        ["artist", "song", "_seconds"],
    ).drop("_seconds")


def songs_by_artist_name(records: DataFrame) -> DataFrame:
    """Select the catalog columns needed by `join_on_artist_name`."""
    return records.select(col("artist_name").alias("artist"), *SONG_IDS)


def join_on_artist_name(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Join each event to every song with the same artist name, ignoring title and length."""
    return skew_join(events, songs, ["artist"])
