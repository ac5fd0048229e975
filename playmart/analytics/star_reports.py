"""Standard reports that query a loaded star schema instead of the raw log.

They work on the tables of any load. Some loads leave several dimension rows per id, which would
cause fan-out in a plain star join, so each dimension is first deduplicated by key.
The fact table is aggregated before names are joined in.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from playmart.operators.joins import skew_join
from playmart.operators.ranking import last_per_key, top_per_group
from playmart.star.tables import Star


def songs_per_user(star: Star) -> DataFrame:
    """Count song plays per user, in descending order."""
    counts = star.songplays.groupBy("user_id").agg(
        count("song_id").alias("count_songs")
    )
    users = _deduplicate_dimension(star.users, "user_id", "first_name", "last_name")
    return users.join(counts, "user_id").orderBy(desc("count_songs"), "user_id")


def top_songs_by_weekday(star: Star) -> DataFrame:
    """Return each artist's most played song per weekday, using the time dimension's numbering.

    The artist comes from the songs table. Ties are broken by smallest song id.
    """
    weekdays = star.time.select("start_time", "weekday").distinct()
    counts = (
        skew_join(
            star.songplays.select("start_time", "song_id"), weekdays, ["start_time"]
        )
        .groupBy("song_id", "weekday")
        .agg(count("*").alias("count_plays"))
    )
    songs = _deduplicate_dimension(star.songs, "song_id", "title", "artist_id")
    song_counts = counts.join(songs, "song_id")
    top_songs = top_per_group(
        song_counts, ["artist_id", "weekday"], [desc("count_plays"), "song_id"], 1
    )
    return top_songs.join(
        _deduplicate_dimension(star.artists, "artist_id", "name"), "artist_id"
    ).select(
        "artist_id",
        "weekday",
        col("name").alias("artist_name"),
        "song_id",
        col("title").alias("song_title"),
        "count_plays",
    )


def _deduplicate_dimension(
    dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Keep the last row per key when ordered by `attributes`, which prefers non-null values."""
    return last_per_key(dimension, [key], attributes, attributes)
