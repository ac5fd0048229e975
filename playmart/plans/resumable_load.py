"""A fact load that can be interrupted at any point and resumed without losing or duplicating plays.

Log files are loaded in batches. Each batch's plays are committed atomically with a checkpoint of
its files, so readers never see a partially loaded file and a restart loads only the pending files.
"""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from playmart.functions.columns import all_not_null
from playmart.operators.joins import skew_join
from playmart.schemas import EVENT_FIELDS
from playmart.scratch import spooled
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.facts import FACT_FIELDS, songplay_rows
from playmart.star.matching import SONG_IDS, get_matched_plays, build_song_lookup
from playmart.star.plays import filter_complete_plays, is_play, with_event_key
from playmart.star.tables import PLAY_COLUMNS, SONGPLAYS
from playmart.steps import run_in_parallel

log = logging.getLogger(__name__)

DEFAULT_MAX_COMMITS = 8

SONGPLAYS_BY_FILE = Table(SONGPLAYS.name, {**PLAY_COLUMNS, "source_file": "string"})
LOADED_FILES = Table(
    "loaded_files",
    {"source_file": "string", "line_count": "bigint", "play_count": "bigint"},
    key=["source_file"],
)


def load_pending_files(
    store: Store,
    events: DataFrame,
    song_records: DataFrame,
    commits: int = DEFAULT_MAX_COMMITS,
    stop_after: int | None = None,
) -> int:
    """Load pending log files in up to `commits` batches and return the number committed.

    Only distinct, complete plays with an exact song match are loaded from each file. `stop_after`
    ends the run after that many commits so that it can fit in a scheduling window.
    """
    store.create(SONGPLAYS_BY_FILE, LOADED_FILES)
    loaded_files = store.read(LOADED_FILES.name)
    pending_files = (
        events.select("source_file")
        .distinct()
        .join(loaded_files, "source_file", "left_anti")
    )
    file_ranges = _split_file_ranges(pending_files, commits)[:stop_after]
    with spooled(build_song_lookup(song_records)) as song_lookup:
        for first_file, last_file in file_ranges:
            # The range predicate is pushed down to the scan, which skips the other batches' data.
            batch_events = events.filter(
                col("source_file").between(first_file, last_file)
            )
            pending_events = skew_join(
                batch_events, loaded_files, ["source_file"], "left_anti"
            )
            _commit_files(store, pending_events, song_lookup)
            log.info("committed the log files from %s to %s", first_file, last_file)
    return len(file_ranges)


def _split_file_ranges(files: DataFrame, count: int) -> list[Row]:
    """Partition the file names into at most `count` ranges and return their inclusive bounds."""
    partitions = files.repartitionByRange(count, "source_file").groupBy(
        spark_partition_id()
    )
    bounds = partitions.agg(
        F.min("source_file").alias("first"), F.max("source_file").alias("last")
    )
    return sorted(bounds.select("first", "last").collect())


def _commit_files(store: Store, events: DataFrame, song_lookup: DataFrame) -> None:
    fields = ("source_file", *SONG_IDS, *FACT_FIELDS)
    matched_plays = get_matched_plays(
        filter_complete_plays(events), song_lookup, *fields
    )
    complete_play_key = when(is_play() & all_not_null(*EVENT_FIELDS), col("event_key"))
    file_stats = (
        with_event_key(events)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct(complete_play_key).alias("play_count"),
        )
    )
    with store.transaction():
        run_in_parallel(
            store.spark,
            lambda: store.append(
                SONGPLAYS_BY_FILE, songplay_rows(matched_plays, "source_file")
            ),
            lambda: store.append(LOADED_FILES, file_stats),
        )


def loaded_file_report(store: Store) -> DataFrame:
    """Return the line, play and fact row counts for each loaded file."""
    songplays = store.read(SONGPLAYS_BY_FILE.name)
    fact_counts = songplays.groupBy("source_file").agg(
        F.count("*").alias("stored_count")
    )
    return (
        store.read(LOADED_FILES.name).join(fact_counts, "source_file", "left").fillna(0)
    )
