"""Transforms for the songplays fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from playmart.functions.clock import SECOND, millis_to_timestamp, year_and_month
from playmart.functions.keys import play_key
from playmart.star.matching import LengthComparison, join_all_matches
from playmart.star.plays import filter_plays
from playmart.star.tables import PLAY_COLUMNS

# Event fields carried into the fact table.
FACT_FIELDS = ("ts", "user_id", "level", "session_id", "location", "user_agent")


def songplay_rows(matched: DataFrame, *extra_cols: str, cut_to: int = 1) -> DataFrame:
    """Build fact rows from plays with catalog ids, truncating times to `cut_to` milliseconds."""
    return matched.withColumn("start_time", millis_to_timestamp("ts", cut_to)).select(
        *PLAY_COLUMNS, *extra_cols
    )


def with_year_month(songplays: DataFrame) -> DataFrame:
    """Add the UTC `year` and `month` of `start_time`."""
    return songplays.withColumns(year_and_month(unix_millis("start_time")))


def build_hash_keyed_songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build one fact row per play and song record matching on artist, title and rounded length.

    Times are truncated to seconds. `songplay_id` is a hash of the session id and timestamp, so it
    needs no coordination but is not guaranteed to be unique.
    """
    plays = filter_plays(events, "ts", "session_id", "user_id")
    matched = join_all_matches(plays, records, LengthComparison.ROUNDED)
    keyed = matched.withColumn("songplay_id", play_key("session_id", "ts"))
    return songplay_rows(keyed, "songplay_id", cut_to=SECOND)
