"""Streaming loads for deduplicated events, the songplays fact table and the users dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import millis_to_timestamp, year_and_month
from playmart.functions.columns import all_not_null
from playmart.functions.keys import FINGERPRINT_TYPE
from playmart.schemas import EVENT_FIELDS, EVENT_TYPES, FILE_ORDER
from playmart.scratch import spooled, written
from playmart.sinks.load_modes import append_new_keys
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.json_feeds import parse_log
from playmart.sources.rejects import filter_rejected, rejects_table, filter_valid
from playmart.star.dimensions import USER_IDENTITY
from playmart.star.facts import FACT_FIELDS, songplay_rows, with_year_month
from playmart.star.matching import SONG_IDS, get_matched_plays, build_song_lookup
from playmart.star.plays import with_event_key
from playmart.star.tables import (
    MONTH_PARTITION_COLUMNS,
    MONTH_COLUMNS,
    MONTHLY_SONGPLAYS,
    USERS,
)
from playmart.steps import run_in_parallel
from playmart.streaming.runner import start_stream

DISTINCT_EVENTS = Table(
    "distinct_events",
    {"event_key": FINGERPRINT_TYPE, **EVENT_TYPES, **MONTH_COLUMNS},
    key=["event_key"],
    partition_by=MONTH_PARTITION_COLUMNS,
    timed_by="ts",
)

# Log positions of the events that supplied a user's names and level. They are null for values
# seeded from the stored table, and null sorts before every event.
_EVENT_POSITION_TYPE = "struct<ts:bigint,source_file:string,line_no:bigint>"
LIVE_USERS = USERS.variant(
    {
        "level_as_of": "timestamp",
        "names_from": _EVENT_POSITION_TYPE,
        "level_from": _EVENT_POSITION_TYPE,
    }
)


def start_event_dedup(
    store: Store, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the event stream and append new events to the distinct events table.

    A duplicate has the same event time as its original, however late it arrives. Each batch is
    therefore checked only against stored keys from the hours it covers, avoiding a full scan.
    """

    def append_new_events(writer: Store, batch: DataFrame) -> None:
        deduplicated = with_event_key(batch.distinct()).withColumns(
            year_and_month("ts")
        )
        append_new_keys(writer, DISTINCT_EVENTS, deduplicated)

    store.create(DISTINCT_EVENTS)
    event_stream = events.select(*EVENT_FIELDS)
    return start_stream(
        store, "event_dedup", event_stream, append_new_events, trigger_interval
    )


def start_songplays_load(
    store: Store,
    lines: DataFrame,
    records: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load distinct matched plays from the JSON log, writing malformed lines to a rejects table.

    Plays are matched against a catalog snapshot taken when the stream starts. The batch backfill
    writes to the same monthly fact table, so the two jobs can alternate on one store.
    """
    rejects = rejects_table(MONTHLY_SONGPLAYS.name)
    lookup = written(build_song_lookup(records))

    def append_plays(writer: Store, batch: DataFrame) -> None:
        with spooled(batch) as parsed:
            matched = get_matched_plays(
                filter_valid(parsed), lookup, *SONG_IDS, *FACT_FIELDS
            )
            songplays = with_year_month(songplay_rows(matched, "event_key"))
            run_in_parallel(
                writer.spark,
                lambda: append_new_keys(writer, MONTHLY_SONGPLAYS, songplays),
                lambda: writer.append(rejects, filter_rejected(parsed)),
            )

    store.create(MONTHLY_SONGPLAYS, rejects)
    return start_stream(
        store, "songplays_load", parse_log(lines), append_plays, trigger_interval
    )


def start_users_upsert(
    store: Store,
    events: DataFrame,
    stored_users: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert users from the event stream, seeding the table from `stored_users` if it is missing.

    Updates are ordered by event time: a late event never overwrites a newer level, but it sets a
    new user's names if it is their earliest event. Seeded users keep their names.
    """
    if LIVE_USERS.name not in store.names():
        null_cols = dict.fromkeys(
            ["level_as_of", "names_from", "level_from"], lit(None)
        )
        store.replace(LIVE_USERS, stored_users.withColumns(null_cols))
    event_position = struct("ts", *FILE_ORDER)
    user_events = events.filter(all_not_null("user_id", "ts", "level")).select(
        *USERS.columns,
        event_position.alias("names_from"),
        event_position.alias("level_from")
    )
    return start_stream(
        store, "users_upsert", user_events, _merge_users, trigger_interval
    )


def _merge_users(store: Store, sightings: DataFrame) -> None:
    # Wrap each position in a struct so that nulls sort first instead of being ignored.
    earliest = min_by(struct(*USER_IDENTITY, "names_from"), struct("names_from"))
    latest = max_by(struct("level", "level_from"), struct("level_from"))

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("user_id").agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        return aggregated.select("user_id", "earliest.*", "latest.*")

    with spooled(aggregate_by_user(sightings)) as batch_users:
        existing_users = store.read(LIVE_USERS.name).join(
            batch_users, "user_id", "left_semi"
        )
        updates = aggregate_by_user(
            batch_users.unionByName(existing_users, allowMissingColumns=True)
        )
        store.upsert(
            LIVE_USERS,
            updates.withColumn("level_as_of", millis_to_timestamp("level_from.ts")),
        )
