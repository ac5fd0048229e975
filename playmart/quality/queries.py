"""Entry points that run the data quality reports on a directory of landed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.warehouse_load import load_warehouse
from playmart.quality import accounting, feeds, keys, matches, profiling
from playmart.quality.checks import Check, run_checks
from playmart.quality.inspection import build_sanity_report
from playmart.schemas import EVENT_FIELDS, EVENT_KEYS
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.event_csv import parse_event_csv, cast_numeric_fields
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.landed import read_json_feeds, read_landed, read_log_and_catalog
from playmart.sources.rejects import filter_valid
from playmart.star.dimensions import artist_rows, song_rows, user_rows
from playmart.star.facts import songplay_rows
from playmart.star.matching import join_all_matches
from playmart.star.plays import filter_plays
from playmart.star.tables import (
    ARTISTS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    USERS,
    read_star,
)
from playmart.steps import run_in_parallel

LANDED_CHECKS = (
    Check("users_present", "SELECT count(*) FROM {stored_users}", "greater"),
    Check(
        "plays_present",
        "SELECT count_if(page = 'NextSong') FROM {log_events}",
        "greater",
    ),
    Check("songs_present", "SELECT count(*) FROM {song_records}", "greater"),
    Check(
        "user_id_filled",
        "SELECT count_if(user_id IS NULL) FROM {stored_users}",
        "notnull",
    ),
    Check(
        "play_user_filled",
        "SELECT count_if(page = 'NextSong' AND user_id IS NULL) FROM {log_events}",
        "notnull",
    ),
    Check(
        "song_id_filled",
        "SELECT count_if(song_id IS NULL) FROM {song_records}",
        "notnull",
    ),
)

_NATURALLY_KEYED_SONGPLAYS = Table(
    SONGPLAYS.name,
    PLAY_COLUMNS,
    key=["session_id", "start_time"],
    required=SONGPLAYS.required,
)


def star_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four star schema tables without enforcing constraints, and count key violations."""
    store = Store.scratch(spark)
    events, song_records = read_log_and_catalog(spark, data_dir)
    plays = filter_plays(events)
    songplays = songplay_rows(join_all_matches(plays, song_records))
    with store.transaction():
        run_in_parallel(
            spark,
            lambda: store.replace(_NATURALLY_KEYED_SONGPLAYS, songplays),
            lambda: store.replace(USERS, user_rows(plays).distinct()),
            lambda: store.replace(SONGS, song_rows(song_records).distinct()),
            lambda: store.replace(ARTISTS, artist_rows(song_records).distinct()),
        )
    return build_sanity_report(store, store.names())


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[Check] = LANDED_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Return the results of count checks on the typed tables. If `strict`, raise on failure."""
    table_names = ("stored_users", "log_events", "song_records")
    tables = {name: read_landed(spark, data_dir, name) for name in table_names}
    return run_checks(spark, tables, checks, strict)


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 18 event fields."""
    return profiling.profile_columns(
        read_landed(spark, data_dir, "log_events"), EVENT_FIELDS
    )


def log_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and types in the JSON log, including undeclared ones."""
    return profiling.discover_json_fields(
        read_landed(spark, data_dir, "log_lines"), EVENT_KEYS
    )


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file in the three raw feeds."""
    table_by_feed = {"log": "log_lines", "csv": "event_csv_lines", "song": "song_files"}
    return feeds.build_file_inventory(
        {
            feed: read_landed(spark, data_dir, table)
            for feed, table in table_by_feed.items()
        }
    )


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated plays with their delivery counts."""
    return feeds.count_play_deliveries(read_landed(spark, data_dir, "log_events"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that differ between the *.json log files and the CSV export."""
    lines = read_landed(spark, data_dir, "log_lines").filter(
        "endswith(source_file, '.json')"
    )
    json_events = parse_log(lines, text_columns=["page", "artist", "song"])
    csv_events = cast_numeric_fields(
        parse_event_csv(read_landed(spark, data_dir, "event_csv_lines"))
    )
    return feeds.reconcile_feeds(filter_valid(json_events), filter_valid(csv_events))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving events by delivery date."""
    return feeds.summarize_late_arrivals(read_landed(spark, data_dir, "log_events"))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's item sequence."""
    return feeds.find_item_gaps(read_landed(spark, data_dir, "log_events"))


def users_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct profiles of the users dimension, showing ids with multiple rows."""
    return keys.count_profiles_per_user(read_landed(spark, data_dir, "log_events"))


def songs_distinct_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of the songs dimension, flagging those that pass not-null checks."""
    return keys.summarize_song_versions(read_landed(spark, data_dir, "song_records"))


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song and artist ids with conflicting catalog records."""
    return keys.find_key_conflicts(read_landed(spark, data_dir, "song_records"))


def duplicate_song_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map song ids that describe the same recording to one canonical id."""
    return keys.find_duplicate_songs(read_landed(spark, data_dir, "song_records"))


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashed play keys that would collide across different plays."""
    return keys.find_play_key_collisions(read_landed(spark, data_dir, "log_events"))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per day under each matching rule."""
    return matches.compare_match_rules(*read_log_and_catalog(spark, data_dir))


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played songs that exact matching excludes from the fact table."""
    return matches.find_unmatched_songs(*read_log_and_catalog(spark, data_dir))


def loose_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy catalog matches for plays with no exact match."""
    return matches.find_fuzzy_matches(*read_log_and_catalog(spark, data_dir))


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from each log file through to the fact table."""
    return accounting.reconcile_row_counts(*read_log_and_catalog(spark, data_dir))


def ignored_song_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates in the second catalog batch that will never be applied to the songs table."""
    new_batch = filter_valid(parse_songs(read_landed(spark, data_dir, "song_files")))
    return accounting.find_ignored_song_changes(
        read_landed(spark, data_dir, "song_records"), new_batch
    )


def warehouse_join_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and report the fact rows each dimension join would drop or fan out."""
    store = Store.scratch(spark)
    load_warehouse(store, *read_json_feeds(spark, data_dir))
    return accounting.check_foreign_keys(read_star(store))
