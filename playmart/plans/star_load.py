"""Strict full load of the star schema, with unique dimension keys and exact song matching.

Use this load when reports need to join the tables without fan-out.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.columns import all_not_null
from playmart.operators.serial import with_sequential_id
from playmart.plans.staging import quarantine_json
from playmart.scratch import spooled
from playmart.sinks.load_modes import insert_if_absent
from playmart.sinks.store import Store
from playmart.sources.folders import read_lines, read_whole_files
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.rejects import reject_unless, filter_valid
from playmart.star.dimensions import (
    artist_rows,
    build_current_users,
    song_rows,
    time_rows,
)
from playmart.star.facts import FACT_FIELDS, songplay_rows
from playmart.star.matching import (
    REQUIRED_SONG_FIELDS,
    SONG_IDS,
    build_lookup_from_dimensions,
    get_matched_plays,
)
from playmart.star.plays import filter_complete_plays, deduplicate_events
from playmart.star.tables import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playmart.steps import run_in_parallel

log = logging.getLogger(__name__)


def load_star_from_folders(
    spark: SparkSession, song_folder: str, log_folder: str, location: str
) -> dict[str, int]:
    """Rebuild the star schema from the *.json files under both folders, matching plays exactly."""
    song_files = read_whole_files(spark, song_folder, "*.json")
    return load_star(
        Store(spark, location), song_files, read_lines(spark, log_folder, "*.json")
    )


def load_star(
    store: Store, song_files: DataFrame, log_lines: DataFrame
) -> dict[str, int]:
    """Parse the *.json files once and run `rebuild_star` on them in a single transaction.

    Malformed records and incomplete song files are quarantined. Returns the number of files
    processed per feed.
    """
    is_json_file = col("source_file").endswith(".json")
    parsed_songs = parse_songs(song_files.filter(is_json_file))
    with (
        spooled(
            reject_unless(
                parsed_songs, all_not_null(*REQUIRED_SONG_FIELDS), "incomplete"
            )
        ) as songs,
        spooled(parse_log(log_lines.filter(is_json_file))) as events,
        store.transaction(),
    ):
        file_counts, *_ = run_in_parallel(
            store.spark,
            lambda: {
                "song_files": _count_files(songs),
                "log_files": _count_files(events),
            },
            lambda: rebuild_star(store, filter_valid(events), filter_valid(songs)),
            lambda: quarantine_json(store, events, songs),
        )
    log.info(
        "loaded %(song_files)d song files and %(log_files)d log files", file_counts
    )
    return file_counts


def rebuild_star(store: Store, events: DataFrame, song_records: DataFrame) -> None:
    """Truncate and reload the five star schema tables from typed events and song records.

    * songs and artists: the first complete record per ID, ordered by file name;
    * plays require all 18 event fields and are deduplicated within each file, not across files;
    * users: names and gender from the earliest play, level from the latest;
    * time: one row per play, with ISO weeks and Monday = 0;
    * songplays: plays that match a loaded song on title, length and artist name, with ties broken
      by the smallest song ID. Rows get consecutive IDs starting at 1.
    """
    plays = filter_complete_plays(events)
    with store.transaction():
        store.reset(*STAR_TABLES)
        run_in_parallel(
            store.spark,
            lambda: _load_catalog_and_fact(
                store, song_records.filter(all_not_null(*REQUIRED_SONG_FIELDS)), plays
            ),
            lambda: store.append(USERS, build_current_users(plays)),
            lambda: store.append(
                TIME, time_rows(deduplicate_events(plays, "source_file", "ts"))
            ),
        )


def _count_files(records: DataFrame) -> int:
    return records.select("source_file").distinct().count()


def _load_catalog_and_fact(
    store: Store, song_records: DataFrame, plays: DataFrame
) -> None:
    order_by = ["source_file"]
    run_in_parallel(
        store.spark,
        lambda: insert_if_absent(
            store, SONGS, song_rows(song_records, *order_by), order_by
        ),
        lambda: insert_if_absent(
            store, ARTISTS, artist_rows(song_records, *order_by), order_by
        ),
    )
    song_lookup = build_lookup_from_dimensions(
        store.read(SONGS.name), store.read(ARTISTS.name)
    )
    matched_plays = get_matched_plays(
        plays, song_lookup, "source_file", *SONG_IDS, *FACT_FIELDS
    )
    store.append(
        SONGPLAYS, with_sequential_id(songplay_rows(matched_plays), "songplay_id")
    )
