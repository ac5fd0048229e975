"""Incrementally load song and log batches into the star schema, using the strict load's rules."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from playmart.functions.columns import all_not_null
from playmart.operators.serial import with_sequential_id
from playmart.plans.fact_loads import get_max_songplay_id
from playmart.reporting import report
from playmart.schemas import FILE_ORDER
from playmart.scratch import spooled
from playmart.sinks.load_modes import insert_if_absent
from playmart.sinks.store import Store
from playmart.sources.rejects import (
    reject_unless,
    filter_rejected,
    rejects_table,
    filter_valid,
)
from playmart.star import dimensions
from playmart.star.facts import FACT_FIELDS, songplay_rows
from playmart.star.matching import (
    REQUIRED_SONG_FIELDS,
    SONG_IDS,
    build_lookup_from_dimensions,
    get_matched_plays,
)
from playmart.star.plays import filter_complete_plays, deduplicate_events
from playmart.star.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.steps import run_in_parallel

log = logging.getLogger(__name__)

SONGPLAYS_WITH_BATCH = SONGPLAYS.variant({"delivery": "int"})
# `level_from` is the log position of the play that set the level, or null if set by another source.
USERS_WITH_LINEAGE = USERS.variant(
    {
        "level_from": "struct<ts:bigint,item_in_session:int,source_file:string,line_no:bigint>"
    }
)


def load_incremental_batch(
    store: Store, batch_id: int, events: DataFrame, records: DataFrame
) -> dict[str, int]:
    """Load a batch in a single commit and return the number of rows inserted per table.

    New songs and artists are inserted first so that the batch's plays can match them. The only
    update to existing rows is a user's level, and only from a more recent play. Reloading an
    already processed `batch_id` is a no-op.
    """
    marker_key = f"delivery/{batch_id}"
    inserted_counts = {}
    with store.transaction():
        if store.mark(marker_key) is None:
            store.create(SONGS, ARTISTS, TIME)
            store.redeclare(SONGPLAYS_WITH_BATCH)
            store.redeclare(USERS_WITH_LINEAGE)
            plays = filter_complete_plays(events)
            times = dimensions.time_rows(deduplicate_events(plays, "source_file", "ts"))
            inserted_counts, new_user_count, new_time_count = run_in_parallel(
                store.spark,
                lambda: _add_songs_and_plays(store, batch_id, plays, records),
                lambda: _upsert_users(store, plays),
                lambda: store.read_load(TIME, store.append(TIME, times)).count(),
            )
            inserted_counts |= {USERS.name: new_user_count, TIME.name: new_time_count}
            store.set_mark(marker_key, inserted_counts[SONGPLAYS.name])
    report(
        log,
        f"delivery {batch_id} added {inserted_counts or 'nothing: it was loaded before'}",
    )
    return inserted_counts


def _add_songs_and_plays(
    store: Store, batch_id: int, plays: DataFrame, records: DataFrame
) -> dict[str, int]:
    validated = reject_unless(
        records, all_not_null(*REQUIRED_SONG_FIELDS), "incomplete"
    )
    order_by = ["source_file"]
    valid = filter_valid(validated)
    songs_load, artists_load, _ = run_in_parallel(
        store.spark,
        lambda: insert_if_absent(
            store, SONGS, dimensions.song_rows(valid, *order_by), order_by
        ),
        lambda: insert_if_absent(
            store, ARTISTS, dimensions.artist_rows(valid, *order_by), order_by
        ),
        lambda: insert_if_absent(
            store, rejects_table(SONGS.name), filter_rejected(validated), FILE_ORDER
        ),
    )
    lookup = build_lookup_from_dimensions(
        store.read(SONGS.name), store.read(ARTISTS.name)
    )
    matched = songplay_rows(
        get_matched_plays(plays, lookup, "source_file", *SONG_IDS, *FACT_FIELDS)
    )
    with_ids = with_sequential_id(
        matched, "songplay_id", get_max_songplay_id(store) + 1
    )
    fact_load = store.append(
        SONGPLAYS_WITH_BATCH, with_ids.withColumn("delivery", lit(batch_id))
    )
    loads = zip((SONGS, ARTISTS, SONGPLAYS), (songs_load, artists_load, fact_load))
    return {table.name: store.read_load(table, load).count() for table, load in loads}


def _upsert_users(store: Store, plays: DataFrame) -> int:
    """Upsert users who are new or have a more recent play, and return the number inserted."""
    incoming = dimensions.build_current_users(plays)
    existing = store.read(USERS.name).select("user_id", struct("*").alias("stored"))
    is_new = isnull("stored")
    identity_columns = {
        name: when(is_new, col(name)).otherwise(col("stored")[name])
        for name in dimensions.USER_IDENTITY
    }
    merged = (
        incoming.join(existing, "user_id", "left")
        .filter("stored.level_from IS NULL OR level_from > stored.level_from")
        .withColumns({**identity_columns, "is_new": is_new})
    )
    with spooled(merged.drop("stored")) as changed:
        store.upsert(USERS_WITH_LINEAGE, changed)
        return changed.filter("is_new").count()
