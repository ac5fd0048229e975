"""Sessionize each user's stream of plays by inactivity gap.

Spark's built-in session window would drop late plays and send all plays from a shared account to
one task. Instead, each batch appends partial sessions to a table partitioned by week, and they
are merged into full sessions on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import MINUTE, millis_to_timestamp, utc_week_start
from playmart.functions.columns import floor_div, total
from playmart.functions.keys import FINGERPRINT_TYPE
from playmart.operators.sequences import merge_spans
from playmart.sinks.load_modes import append_new_keys
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.plays import filter_plays, with_event_key
from playmart.streaming.runner import start_stream

SESSION_GAP = 30 * MINUTE

# Plays already counted in a session, used to deduplicate redelivered events.
COUNTED_PLAYS = Table(
    "counted_plays",
    {
        "event_key": FINGERPRINT_TYPE,
        "user_id": "bigint",
        "ts": "bigint",
        "length": "double",
        "week": "date",
    },
    key=["event_key"],
    partition_by=["week"],
    rebalance=True,
    timed_by="ts",
)
WEEKLY_SESSIONS = Table(
    "weekly_sessions",
    {
        "user_id": "bigint",
        "starts": "bigint",
        "ends": "bigint",
        "plays": "bigint",
        "listening_seconds": "double",
        "week": "date",
    },
    partition_by=["week"],
    rebalance=True,
)
_SUM_COLUMNS = ("plays", "listening_seconds")


def start_listening_sessions(
    store: Store, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Sessionize the play stream, starting a new session after a gap longer than `SESSION_GAP`.

    The logged session id is ignored. Late plays are always counted and can merge two sessions.
    """
    plays = with_event_key(filter_plays(events, "ts", "user_id"))
    plays = plays.withColumn("week", utc_week_start("ts")).select(
        *COUNTED_PLAYS.columns
    )
    store.create(COUNTED_PLAYS, WEEKLY_SESSIONS)
    return start_stream(
        store, "listening_sessions", plays, _merge_plays, trigger_interval
    )


def _merge_plays(store: Store, plays: DataFrame) -> None:
    new_plays_load = append_new_keys(store, COUNTED_PLAYS, plays.distinct())
    # Plays in a 30-minute bucket always share a session, giving at most 336 rows per user per week.
    buckets = (
        store.read_load(COUNTED_PLAYS, new_plays_load)
        .groupBy("user_id", "week", floor_div("ts", SESSION_GAP).alias("slot"))
        .agg(
            F.min("ts").alias("starts"),
            F.max("ts").alias("ends"),
            count("*").alias("plays"),
            total("length").alias("listening_seconds"),
        )
    )
    store.append(
        WEEKLY_SESSIONS,
        merge_spans(buckets, ["user_id", "week"], SESSION_GAP, _SUM_COLUMNS),
    )


def read_listening_sessions(store: Store) -> DataFrame:
    """Return all sessions so far, including those that are still open."""
    sessions = merge_spans(
        store.read(WEEKLY_SESSIONS.name), ["user_id"], SESSION_GAP, _SUM_COLUMNS
    )
    return sessions.select(
        "user_id",
        millis_to_timestamp("starts").alias("first_play"),
        millis_to_timestamp("ends").alias("last_play"),
        *_SUM_COLUMNS
    )
