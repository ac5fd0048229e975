"""Entry points that run the streaming jobs against a directory of landed tables.

Each processes all available files and returns the resulting table. Calling it again with the same
store `location` resumes from the checkpoint; without a location it starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import EVENT_FIELDS
from playmart.sinks.store import Store
from playmart.sources.json_feeds import parse_songs
from playmart.sources.landed import read_landed, stream_landed
from playmart.sources.rejects import filter_valid
from playmart.star.tables import PLAY_COLUMNS, SONGPLAYS, USERS
from playmart.streaming import late_catalog, loads, monitors, sessions, trending


def _open_store(spark: SparkSession, location: str | None) -> Store:
    return Store(spark, location) if location else Store.scratch(spark)


def stream_songplays_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load distinct matched plays from incoming JSON log lines and return the fact table."""
    store = _open_store(spark, location)
    lines = stream_landed(spark, data_dir, "log_lines")
    records = filter_valid(parse_songs(read_landed(spark, data_dir, "song_files")))
    loads.start_songplays_load(store, lines, records).awaitTermination()
    return store.read(SONGPLAYS.name).select(*PLAY_COLUMNS)


def stream_users_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert users from the event stream and return the users table."""
    store = _open_store(spark, location)
    events = stream_landed(spark, data_dir, "log_events")
    stored_users = read_landed(spark, data_dir, "stored_users")
    loads.start_users_upsert(store, events, stored_users).awaitTermination()
    return store.read(loads.LIVE_USERS.name).select(*USERS.columns, "level_as_of")


def stream_event_dedup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the event stream and return the distinct events."""
    store = _open_store(spark, location)
    loads.start_event_dedup(
        store, stream_landed(spark, data_dir, "log_events")
    ).awaitTermination()
    return store.read(loads.DISTINCT_EVENTS.name).select(*EVENT_FIELDS)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return traffic metrics by event-time hour and subscription level."""
    store = _open_store(spark, location)
    events = stream_landed(spark, data_dir, "log_events")
    monitors.start_hourly_activity(store, events).awaitTermination()
    return store.read(monitors.HOURLY_ACTIVITY.name)


def stream_file_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return data quality metrics for each incoming JSON log file."""
    store = _open_store(spark, location)
    lines = stream_landed(spark, data_dir, "log_lines")
    monitors.start_file_quality(store, lines).awaitTermination()
    return store.read(monitors.FILE_QUALITY.name)


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each user's listening sessions, split on inactivity gaps of over 30 minutes."""
    store = _open_store(spark, location)
    events = stream_landed(spark, data_dir, "log_events")
    sessions.start_listening_sessions(store, events).awaitTermination()
    return sessions.read_listening_sessions(store)


def stream_trending_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the top ten artists by listener count in each 24-hour sliding window."""
    store = _open_store(spark, location)
    events = stream_landed(spark, data_dir, "log_events")
    trending.start_trending_artists(store, events).awaitTermination()
    return store.read(trending.TRENDING_ARTISTS.name)


def stream_late_catalog_match(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each play's catalog match, allowing song records to arrive up to seven days late."""
    store = _open_store(spark, location)
    events = stream_landed(spark, data_dir, "log_events")
    records = stream_landed(spark, data_dir, "song_records")
    late_catalog.start_catalog_match(store, events, records).awaitTermination()
    return late_catalog.read_catalog_matches(store)
