"""Reports on feed completeness, duplicate deliveries and late-arriving data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    isnull,
    lead,
    lit,
    nullif,
    octet_length,
    row_number,
    struct,
    when,
)

from playmart.functions.clock import millis_to_timestamp, utc_date
from playmart.functions.columns import total
from playmart.functions.text import path_parts
from playmart.operators.hot_keys import apply_with_skew_split
from playmart.operators.ranking import last_per_key
from playmart.operators.sequences import missing_ranges
from playmart.schemas import EVENT_FIELDS, FILE_ORDER
from playmart.star.plays import filter_complete_plays, filter_plays

_DELIVERED_PLAY_COLUMNS = [*EVENT_FIELDS, "copies", "files"]
_ITEM_KEY = ["session_id", "item_in_session"]
# A day's file arrives after the day has ended, so a delay of one day is still on time.
_LATE_THRESHOLD_DAYS = 2


def build_file_inventory(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count, byte count and arrival time of each file in the given raw feeds.

    Records are not parsed, so the counts include headers and blank or malformed records.
    """
    feed_dfs = (
        df.select(lit(feed).alias("feed"), "source_file", "landed_at", "raw_text")
        for feed, df in feeds.items()
    )
    path_columns = path_parts("source_file")
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "source_file")
        .agg(
            count("*").alias("record_count"),
            F.sum(octet_length("raw_text")).alias("byte_count"),
            F.max("landed_at").alias("landed_at"),
        )
        .withColumns(path_columns)
        .select(
            "feed",
            "source_file",
            *path_columns,
            "record_count",
            "byte_count",
            "landed_at",
        )
    )


def count_play_deliveries(events: DataFrame) -> DataFrame:
    """Count the occurrences (`copies`) and source files (`files`) of each distinct complete play.

    The sum of `files` is the row count of a load that deduplicates only within each file.
    """

    def count_with_window(plays: DataFrame) -> DataFrame:
        # Lead with `ts`: sorting is fastest when the first column is nearly unique.
        window = Window.partitionBy("ts", *EVENT_FIELDS).orderBy("source_file")
        window_columns = {
            "copies": row_number().over(window).cast("bigint"),
            "files": dense_rank().over(window).cast("bigint"),
            "is_last": lead("source_file").over(window).isNull(),
        }
        return (
            filter_complete_plays(plays)
            .withColumns(window_columns)
            .filter("is_last")
            .select(*_DELIVERED_PLAY_COLUMNS)
        )

    def count_with_group_by(plays: DataFrame) -> DataFrame:
        aggregates = count("*").alias("copies"), count_distinct("source_file").alias(
            "files"
        )
        return filter_complete_plays(plays).groupBy(*EVENT_FIELDS).agg(*aggregates)

    plays = filter_plays(events, "session_id")
    play_counts = apply_with_skew_split(
        plays, "session_id", ordinary=count_with_window, hot=count_with_group_by
    )
    return play_counts.withColumn("ts", millis_to_timestamp("ts")).withColumnRenamed(
        "ts", "start_time"
    )


def reconcile_feeds(json_events: DataFrame, csv_events: DataFrame) -> DataFrame:
    """Return the session items whose play is missing from one feed or differs in artist or song.

    Uses the latest record per item in each feed and treats empty strings as null.
    """
    status = (
        when(isnull("csv"), "json_only")
        .when(isnull("json"), "csv_only")
        .otherwise("different")
    )
    feed_columns = (
        col(f"{feed}.{field}").alias(f"{feed}_{field}")
        for feed in ("json", "csv")
        for field in ("artist", "song")
    )
    return (
        _get_latest_plays(json_events, "json")
        .join(_get_latest_plays(csv_events, "csv"), _ITEM_KEY, "full")
        .filter("json IS DISTINCT FROM csv")
        .select(*_ITEM_KEY, status.alias("status"), *feed_columns)
    )


def _get_latest_plays(events: DataFrame, feed: str) -> DataFrame:
    plays = filter_plays(events).filter("session_id >= 0 AND item_in_session >= 0")
    song_struct = struct(
        *(nullif(name, lit("")).alias(name) for name in ("artist", "song"))
    )
    latest_plays = last_per_key(plays, _ITEM_KEY, FILE_ORDER, ["artist", "song"])
    return latest_plays.select(*_ITEM_KEY, song_struct.alias(feed))


def summarize_late_arrivals(events: DataFrame) -> DataFrame:
    """Count on-time, late, future-dated and undated events per arrival date.

    `max_delay_days` and `days_reopened` indicate the lookback window an incremental load needs.
    """
    landed_date = col("landed_at").cast("date")
    delay = col("delay")
    is_late = delay >= _LATE_THRESHOLD_DAYS
    return (
        events.groupBy(
            landed_date.alias("landed_date"),
            datediff(landed_date, utc_date("ts")).alias("delay"),
        )
        .count()
        .groupBy("landed_date")
        .agg(
            total("count").alias("row_count"),
            total("count", where=(delay >= 0) & ~is_late).alias("on_time"),
            total("count", where=is_late).alias("late"),
            total("count", where=delay < 0).alias("ahead"),
            total("count", where=delay.isNull()).alias("undated"),
            F.max(delay).alias("max_delay_days"),
            count_if(is_late).alias("days_reopened"),
        )
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of item numbers missing from each session, which indicate lost events.

    Events lost after a session's highest item number cannot be detected.
    """
    gaps = missing_ranges(events, "session_id", "item_in_session")
    return gaps.withColumn(
        "missing_count", col("last_missing") - col("first_missing") + 1
    )
