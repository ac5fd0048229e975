"""Top artists by distinct listeners over sliding windows of the play stream.

Event time is bucketed into slots of one slide interval, and a state table stores the distinct
(slot, artist, user) keys. Each micro-batch recomputes only the artists and windows with new keys.
Counts never decrease, so an unranked artist cannot enter the top N without being recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    try_multiply,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import HOUR, millis_to_timestamp, utc_week_start
from playmart.functions.columns import floor_div
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_per_group
from playmart.sinks.load_modes import append_new_keys, build_partition_filter
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.plays import filter_plays_with_artist
from playmart.streaming.runner import start_stream

SLOT_DURATION = 6 * HOUR
SLOTS_PER_WINDOW = 4

SLOT_LISTENERS = Table(
    "slot_listeners",
    {"slot": "bigint", "artist": "string", "user_id": "bigint", "week": "date"},
    key=["slot", "artist", "user_id"],
    partition_by=["week"],
    rebalance=True,
)
TRENDING_ARTISTS = Table(
    "trending_artists",
    {
        "window_start": "timestamp",
        "position": "int",
        "artist": "string",
        "listeners": "bigint",
    },
    key=["window_start", "position"],
)


def start_trending_artists(
    store: Store,
    events: DataFrame,
    count: int = 10,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top `count` artists for each 24-hour window starting at 0, 6, 12 or 18 UTC.

    Plays are counted by event time, however late they arrive. Ties break by artist name ascending.
    """
    plays = filter_plays_with_artist(events, "ts", "user_id")
    slot_listeners = plays.withColumn("slot", floor_div("ts", SLOT_DURATION)).select(
        *SLOT_LISTENERS.key
    )
    store.create(SLOT_LISTENERS, TRENDING_ARTISTS)
    return start_stream(
        store,
        "trending_artists",
        slot_listeners,
        partial(_update_rankings, count=count),
        trigger_interval,
    )


def _update_rankings(store: Store, heard: DataFrame, count: int) -> None:
    has_history = bool(store.folders(SLOT_LISTENERS.name))
    history = store.read(SLOT_LISTENERS.name)
    new_load = append_new_keys(store, SLOT_LISTENERS, _with_week(heard.distinct()))
    affected_rows = store.read_load(SLOT_LISTENERS, new_load)
    if has_history:
        affected_rows = affected_rows.unionByName(
            _filter_to_affected_windows(history, affected_rows)
        )

    # Partially read boundary windows are undercounted, so keep the stored count if it is higher.
    order_by = [desc("listeners"), "artist"]
    candidates = (
        top_per_group(
            _count_window_listeners(affected_rows), ["window_start"], order_by, count
        )
        .unionByName(store.read(TRENDING_ARTISTS.name))
        .groupBy("window_start", "artist")
        .agg(F.max("listeners").alias("listeners"))
    )
    store.replace(
        TRENDING_ARTISTS, top_per_group(candidates, ["window_start"], order_by, count)
    )


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "week", utc_week_start(try_multiply("slot", lit(SLOT_DURATION)))
    )


def _filter_to_affected_windows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the `history` rows that share an artist and a window with any of `new_rows`."""
    slot = col("slot")
    max_offset = SLOTS_PER_WINDOW - 1
    neighbour_slots = explode(sequence(slot - max_offset, slot + max_offset))
    affected_keys = _with_week(
        new_rows.select("artist", slot).distinct().withColumn("slot", neighbour_slots)
    )
    pruned_history = history.filter(
        build_partition_filter(SLOT_LISTENERS, affected_keys)
    )
    return skew_join(pruned_history, affected_keys, ["artist", "slot"], "left_semi")


def _count_window_listeners(heard: DataFrame) -> DataFrame:
    """Count distinct listeners per artist and window, using each user's first slot in the window."""
    slot = col("slot")
    previous_slot = lag(slot).over(
        Window.partitionBy("user_id", "artist").orderBy(slot)
    )
    return (
        heard.withColumn(
            "first_window", greatest(slot - SLOTS_PER_WINDOW, previous_slot) + 1
        )
        .withColumn("window", explode(sequence("first_window", slot)))
        .groupBy(
            millis_to_timestamp(try_multiply("window", lit(SLOT_DURATION))).alias(
                "window_start"
            ),
            "artist",
        )
        .agg(F.count("*").alias("listeners"))
    )
