"""Warehouse load: stage both feeds, then load the star schema with distinct rows by artist name.

Matching is lenient: an event only needs an artist name that exists in the catalog. As a result,
it fans out to a fact row for every song by that artist, and dimension ids may not be unique.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, octet_length

from playmart.functions.clock import WeekdayNumbering
from playmart.functions.columns import all_not_null, total
from playmart.operators.serial import with_sequential_id
from playmart.operators.sizing import create_sized_session, estimate_task_count
from playmart.plans import staging
from playmart.sinks.store import Store
from playmart.sources.folders import read_lines, read_whole_files
from playmart.star import dimensions
from playmart.star.facts import FACT_FIELDS, songplay_rows
from playmart.star.matching import (
    join_on_artist_name,
    filter_with_catalog_ids,
    songs_by_artist_name,
)
from playmart.star.tables import (
    ARTISTS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.steps import run_in_parallel

# Sorted within and across files to enable data skipping for range filters on the sort key.
SORTED_DIMENSIONS = (
    USERS.variant(sort_by=["first_name"]),
    SONGS.variant(sort_by=["title"]),
    ARTISTS.variant(sort_by=["name"]),
    TIME.variant(sort_by=["start_time"]),
)
# In-memory size of a fact row, excluding string data.
_FACT_ROW_BYTES = 128


def load_warehouse_from_folders(
    spark: SparkSession, song_folder: str, log_folder: str, location: str
) -> None:
    """Stage all files under both folders and rebuild the star schema, joining on artist name."""
    song_files = read_whole_files(spark, song_folder)
    load_warehouse(Store(spark, location), song_files, read_lines(spark, log_folder))


def load_warehouse(store: Store, song_files: DataFrame, log_lines: DataFrame) -> None:
    """Rebuild the two staging tables and the five star schema tables in one commit.

    * songplays: see `build_songplays_by_artist`;
    * users: distinct profiles with an id, from all pages;
    * songs: distinct rows with an id, a title and a duration;
    * artists: distinct rows, using their listeners' locations;
    * time: distinct event times, with Sunday = 0.
    """
    with store.transaction():
        store.reset(staging.STAGING_EVENTS, staging.STAGING_SONGS, *STAR_TABLES)
        run_in_parallel(
            store.spark,
            lambda: staging.stage_events(store, log_lines),
            lambda: staging.stage_songs(store, song_files),
        )
        events, song_records = _read_staged(store)
        artists = dimensions.artists_by_listener_location(song_records, events)
        run_in_parallel(
            store.spark,
            lambda: store.append(
                SONGPLAYS, build_songplays_by_artist(events, song_records)
            ),
            lambda: write_dimensions(store, events, song_records, artists),
        )


def _read_staged(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the staged events and songs in a session that bounds the size of downstream tasks."""
    names = (staging.STAGING_EVENTS.name, staging.STAGING_SONGS.name)
    session = create_sized_session(
        [store.read(name) for name in names], sum(map(store.stored_bytes, names))
    )
    return staging.read_staged_events(store, session), store.read(
        staging.STAGING_SONGS.name, session
    )


def write_dimensions(
    store: Store, events: DataFrame, song_records: DataFrame, artists: DataFrame
) -> None:
    """Overwrite the four dimension tables with distinct rows, each ordered by its sort key."""
    timestamps = events.filter("ts IS NOT NULL").select("ts").distinct()
    songs = dimensions.song_rows(song_records).filter(
        all_not_null(*SONGS.key, *SONGS.required)
    )
    dimension_dfs = {
        USERS.name: dimensions.distinct_user_profiles(events),
        SONGS.name: songs.distinct(),
        ARTISTS.name: artists,
        TIME.name: dimensions.time_rows(timestamps, WeekdayNumbering.SUNDAY_0),
    }
    writes = (
        partial(store.replace, table, dimension_dfs[table.name])
        for table in SORTED_DIMENSIONS
    )
    with store.transaction():
        run_in_parallel(store.spark, *writes)


def build_songplays_by_artist(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Join events to songs on artist name, deduplicate, and assign ids from 0 in time order.

    Both sides are deduplicated before the join fans out. The result is shuffled only once: range
    partitioning by time is reused for the final deduplication, id assignment and file layout.
    An event's joined rows are highly compressible, so partitions are sized by uncompressed bytes.
    """
    valid_events = events.filter(all_not_null("ts", "user_id", "session_id", "artist"))
    songs = songs_by_artist_name(filter_with_catalog_ids(song_records)).distinct()
    joined_df = join_on_artist_name(
        valid_events.select("artist", *FACT_FIELDS).distinct(), songs
    )
    num_partitions = estimate_task_count(
        events.sparkSession, _estimate_join_bytes(valid_events, songs)
    )
    songplays = (
        songplay_rows(joined_df)
        .repartitionByRange(num_partitions, *PLAY_COLUMNS)
        .distinct()
    )
    return with_sequential_id(
        songplays.sortWithinPartitions(*PLAY_COLUMNS), "songplay_id", start=0
    )


def _estimate_join_bytes(events: DataFrame, songs: DataFrame) -> int:
    """Estimate the in-memory size of the joined fact rows from per-artist aggregates."""

    def aggregate_by_artist(
        df: DataFrame, prefix: str, *string_columns: str
    ) -> DataFrame:
        byte_count = F.sum(octet_length(concat_ws("", *string_columns))).alias(
            f"{prefix}_bytes"
        )
        return df.groupBy("artist").agg(count("*").alias(f"{prefix}s"), byte_count)

    artist_stats = aggregate_by_artist(
        events, "event", "level", "location", "user_agent"
    ).join(aggregate_by_artist(songs, "song", "song_id", "artist_id"), "artist")
    string_bytes = expr("songs * event_bytes + events * song_bytes")
    return artist_stats.agg(
        total(expr("events * songs") * _FACT_ROW_BYTES + string_bytes)
    ).first()[0]
