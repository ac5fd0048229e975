"""Charts of songs and artists, under the names that the log has for them.

They rank by listeners rather than plays, so one account on repeat cannot make a hit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, desc, struct

from playmart.functions.clock import utc_week_start
from playmart.functions.text import extract_region
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import checkpoint_rows, written
from playmart.star.plays import deduplicate_events, filter_plays

_CHART_ENTRY_KEYS = ["week_start", "artist", "song"]


def weekly_song_chart(events: DataFrame, length: int = 20) -> DataFrame:
    """Each week's top songs by listeners, then plays, with their place in the week before."""
    plays = filter_plays(events, "ts", "user_id", "artist", "song")
    songs = checkpoint_rows(
        deduplicate_events(
            plays.withColumn("week_start", utc_week_start("ts")),
            *_CHART_ENTRY_KEYS,
            "user_id"
        )
        .groupBy(*_CHART_ENTRY_KEYS)
        .agg(count_distinct("user_id").alias("listeners"), F.count("*").alias("plays"))
    )
    order = [desc("listeners"), desc("plays"), "artist", "song"]
    # Once written these few rows have a known size, and join the songs without shuffling them.
    chart = written(top_per_group(songs, ["week_start"], order, length))
    return chart.join(
        _previous_positions(chart, songs), _CHART_ENTRY_KEYS, "left"
    ).select(
        "week_start",
        "position",
        "artist",
        "song",
        "listeners",
        "plays",
        "previous_position",
    )


def _previous_positions(chart: DataFrame, songs: DataFrame) -> DataFrame:
    """The place of each chart entry among all songs of the week before, if it was played then.

    That place may lie far down the ranking. It is found by counting the songs ahead of each of
    the few entries, which spares sorting a week's songs in one task.
    """
    standing = struct(-col("listeners"), -col("plays"), "artist", "song")
    earlier = songs.withColumn("week_start", date_add("week_start", 7))
    rivals = earlier.select("week_start", standing.alias("rival"))
    entries = earlier.join(chart, _CHART_ENTRY_KEYS, "left_semi").select(
        *_CHART_ENTRY_KEYS, standing.alias("own")
    )
    return (
        skew_join(rivals, written(entries), ["week_start"])
        .filter("rival <= own")
        .groupBy(*_CHART_ENTRY_KEYS)
        .agg(F.count("*").alias("previous_position"))
    )


def top_artists_by_region(events: DataFrame, count: int = 5) -> DataFrame:
    """Each region's artists with the most listeners, and the share of its listeners they reach.

    The region comes from the location of each play, so a user who moved counts in both.
    """
    heard = filter_plays(events, "user_id", "artist").withColumn(
        "region", extract_region("location")
    )
    users = count_distinct("user_id")
    audience = heard.groupBy("region").agg(users.alias("audience"))
    artists = heard.groupBy("region", "artist").agg(users.alias("listeners"))
    best = top_per_group(artists, ["region"], [desc("listeners"), "artist"], count)
    reach = col("listeners") / col("audience")
    return best.join(audience, "region").select(
        "region", "position", "artist", "listeners", reach.alias("reach")
    )
