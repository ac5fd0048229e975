"""Incremental loads of the songplays fact table.

Every strategy selects plays with a timestamp and user id and joins each to the exactly matching
song record with the lowest song id. They differ in how they merge new and existing rows, and each
writes its own variant of the table, so use only one strategy per store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, monotonically_increasing_id

from playmart.functions.clock import millis_to_timestamp
from playmart.operators.joins import unseen
from playmart.operators.ranking import first_per_key
from playmart.operators.serial import with_sequential_id
from playmart.schemas import EVENT_TYPES, FILE_ORDER
from playmart.scratch import spooled
from playmart.sinks.load_modes import merge_partitions
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.facts import FACT_FIELDS, songplay_rows, with_year_month
from playmart.star.matching import (
    MATCH_KEY,
    SONG_IDS,
    select_match_columns,
    join_song_lookup,
    get_matched_plays,
    build_song_lookup,
)
from playmart.star.plays import deduplicate_events, filter_plays
from playmart.star.tables import MONTHLY_SONGPLAYS, PLAY_COLUMNS, SONGPLAYS
from playmart.steps import run_in_parallel

ARRIVAL_ORDER = ("landed_at", *FILE_ORDER)

MATCHED_PLAYS = Table(SONGPLAYS.name, PLAY_COLUMNS)
UNMATCHED_PLAYS = Table(
    "unmatched_plays", {name: EVENT_TYPES[name] for name in (*MATCH_KEY, *FACT_FIELDS)}
)


def append_with_sequential_ids(
    store: Store, events: DataFrame, records: DataFrame
) -> None:
    """Append one load's matched plays, including duplicates, without modifying existing rows.

    Ids are assigned in arrival order and continue from the current maximum without gaps.
    """
    matched = join_song_lookup(
        filter_plays(events, "ts", "user_id"), build_song_lookup(records)
    )
    # Materialize first so that sampling for the sort does not repeat the log scan and join.
    with spooled(songplay_rows(matched, *ARRIVAL_ORDER)) as rows, store.transaction():
        store.require_same_shape(SONGPLAYS)
        first_id = get_max_songplay_id(store) + 1
        store.append(
            SONGPLAYS, with_sequential_id(rows, "songplay_id", first_id, ARRIVAL_ORDER)
        )


def get_max_songplay_id(store: Store) -> int:
    """Return the maximum songplay id, or 0 if the table is empty.

    Ids increase across loads, so only the latest non-empty load needs to be read.
    """
    for load in reversed(store.loads(SONGPLAYS.name)):
        (max_id,) = store.read_load(SONGPLAYS, load).agg(F.max("songplay_id")).first()
        if max_id is not None:
            return max_id
    return 0


def backfill_months(store: Store, events: DataFrame, records: DataFrame) -> DataFrame:
    """Merge matched plays into the fact table, rewriting only the affected month partitions.

    Existing plays are skipped, so any sequence of backfills produces the same rows as a single
    full build. Returns the rows of the rewritten partitions.
    """

    def union_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.unionByName(unseen(incoming, existing, MONTHLY_SONGPLAYS.key))

    matched = get_matched_plays(
        events, build_song_lookup(records), *SONG_IDS, *FACT_FIELDS
    )
    rows = with_year_month(songplay_rows(matched, "event_key"))
    load = merge_partitions(store, MONTHLY_SONGPLAYS, rows, union_new_rows)
    return store.read_load(MONTHLY_SONGPLAYS, load)


def load_matched_and_unmatched(
    store: Store, events: DataFrame, records: DataFrame
) -> None:
    """Overwrite the fact table with the deduplicated matched plays.

    Unmatched plays are stored separately for `reprocess_unmatched_plays`.
    """
    plays = deduplicate_events(
        filter_plays(events, "ts", "user_id"), *UNMATCHED_PLAYS.columns
    )
    joined = join_song_lookup(plays, build_song_lookup(records), "left")
    with_start_time = joined.withColumn("start_time", millis_to_timestamp("ts"))
    store.split(with_start_time, MATCHED_PLAYS, UNMATCHED_PLAYS, isnull("song_id"))


def load_all_plays(store: Store, events: DataFrame, records: DataFrame) -> None:
    """Overwrite the fact table with all deduplicated plays, matched or not.

    Unmatched plays get null song and artist ids. Song records may also have null ids here; those
    with a null song id rank last among the matches.
    """
    candidates = select_match_columns(records, *SONG_IDS, "source_file")
    flagged = candidates.withColumn("is_nameless", isnull("song_id"))
    lookup = first_per_key(
        flagged, MATCH_KEY, ["is_nameless", "song_id", "source_file"], SONG_IDS
    )
    plays = deduplicate_events(
        filter_plays(events, "ts", "user_id"), *MATCH_KEY, *FACT_FIELDS
    )
    rows = songplay_rows(join_song_lookup(plays, lookup, "left"))
    # Ids are generated in the write task, so a task retry cannot produce duplicate ids.
    store.replace(
        SONGPLAYS, rows.withColumn("songplay_id", monotonically_increasing_id())
    )


def reprocess_unmatched_plays(store: Store, new_records: DataFrame) -> DataFrame:
    """Move previously unmatched plays that match `new_records` to the fact table and return them.

    Existing fact rows are neither read nor modified, and the operation is idempotent.
    """
    with spooled(build_song_lookup(new_records)) as lookup, store.transaction():
        unmatched = store.read(UNMATCHED_PLAYS.name)
        load, _ = run_in_parallel(
            store.spark,
            lambda: store.append(
                MATCHED_PLAYS, songplay_rows(join_song_lookup(unmatched, lookup))
            ),
            lambda: store.replace(
                UNMATCHED_PLAYS, join_song_lookup(unmatched, lookup, "left_anti")
            ),
        )
    return store.read_load(MATCHED_PLAYS, load)
