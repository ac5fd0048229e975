"""Export the feeds to the data lake as Parquet tables, without merging or deduplication.

Under the input root, songs are read from `song_data/X/Y/Z/` and logs from `log_data/yyyy/mm/`.
Files at any other depth, such as resent copies in subfolders, are ignored. Each table is written
to `<output root>/<table>`, where any Parquet reader can open it.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id, nullif

from playmart.functions.clock import WeekdayNumbering
from playmart.functions.text import is_at_depth
from playmart.scratch import spooled
from playmart.sinks.exports import ExportFolder
from playmart.sinks.store import TableExistsError
from playmart.sources.folders import LOG_ROOT, SONG_ROOT, read_at_depth
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.rejects import filter_valid
from playmart.star.dimensions import artist_rows, song_rows, time_rows, user_rows
from playmart.star.facts import FACT_FIELDS, songplay_rows, with_year_month
from playmart.star.matching import join_on_artist_name, songs_by_artist_name
from playmart.star.plays import filter_plays
from playmart.star.tables import (
    ARTISTS,
    MONTH_PARTITION_COLUMNS,
    MONTH_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from playmart.steps import Step, run_in_parallel

log = logging.getLogger(__name__)

SONG_DEPTH, LOG_DEPTH = 3, 2

SONGS_BY_YEAR = SONGS.variant(partition_by=["year"], sort_by=["artist_id"])
SONGS_BY_YEAR_AND_ARTIST = SONGS.variant(
    partition_by=["year", "artist_id"], sort_by=["song_id"]
)
TIME_BY_MONTH = TIME.variant(partition_by=MONTH_PARTITION_COLUMNS)
SONGPLAYS_BY_MONTH = SONGPLAYS.variant(
    MONTH_COLUMNS, partition_by=MONTH_PARTITION_COLUMNS
)


class ExportError(RuntimeError):
    """Raised when tables fail to export; `failures` maps each table name to its exception."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def export_songs_from_root(
    spark: SparkSession, input_root: str, output_root: str, artist_folders: bool = False
) -> None:
    """Export the song files under `input_root` to the lake's songs and artists tables."""
    song_files = _read_song_files(spark, input_root)
    export_songs(ExportFolder(spark, output_root), song_files, artist_folders)


def export_logs_from_root(
    spark: SparkSession, input_root: str, output_root: str
) -> None:
    """Export the logs under `input_root` to the lake's users, time and songplays tables."""
    song_files = _read_song_files(spark, input_root)
    log_lines = _read_log_lines(spark, input_root)
    export_logs(ExportFolder(spark, output_root), song_files, log_lines)


def publish_lake_from_root(
    spark: SparkSession, input_root: str, output_root: str
) -> DataFrame:
    """Export all five tables to a new or existing lake and return its row counts per partition."""
    lake = ExportFolder(spark, output_root)
    publish_lake(
        lake, _read_song_files(spark, input_root), _read_log_lines(spark, input_root)
    )
    return count_lake_partition_rows(lake)


def publish_lake(
    lake: ExportFolder, song_files: DataFrame, log_lines: DataFrame
) -> list[str]:
    """Export the songs, then the logs, and return the tables skipped because they already exist."""
    skipped_tables = []
    for export in (export_songs, partial(export_logs, log_lines=log_lines)):
        try:
            export(lake, song_files)
        except ExportError as error:
            if not all(
                isinstance(cause, TableExistsError) for cause in error.failures.values()
            ):
                raise
            skipped_tables += error.failures
    return skipped_tables


def count_lake_partition_rows(lake: ExportFolder) -> DataFrame:
    """Return each exported table's `row_count`, by `year` and `month` partition where present."""
    counts = (
        lake.read(table)
        .groupBy(lit(table.name).alias("table_name"), *table.partition_by)
        .agg(count("*").alias("row_count"))
        for table in (SONGPLAYS_BY_MONTH, TIME_BY_MONTH, SONGS_BY_YEAR, USERS, ARTISTS)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)


def export_songs(
    lake: ExportFolder, song_files: DataFrame, artist_folders: bool = False
) -> None:
    """Write one songs row and one artists row per valid file.

    The songs table is overwritten, partitioned by year and clustered by artist. Partitioning by
    artist as well is opt-in because it creates millions of small files for a large catalog.
    The artists table is write-once, so its write fails if it already exists.
    """
    # Partition paths cannot distinguish an empty id from null, so normalize to null in both tables.
    parsed = _parse_song_records(song_files).withColumn(
        "artist_id", nullif("artist_id", lit(""))
    )
    songs_table = SONGS_BY_YEAR_AND_ARTIST if artist_folders else SONGS_BY_YEAR
    with spooled(parsed) as records:
        _export_tables(
            lake,
            songs=lambda: lake.replace(songs_table, song_rows(records)),
            artists=lambda: lake.write_once(ARTISTS, artist_rows(records)),
        )


def export_logs(
    lake: ExportFolder, song_files: DataFrame, log_lines: DataFrame
) -> None:
    """Write a users and a time row per play, and a fact row per play-song match on artist name.

    The time and songplays tables are overwritten and partitioned by month. The users table is
    write-once, so its write fails if it already exists.
    """
    lines = log_lines.filter(is_at_depth("source_file", LOG_ROOT, LOG_DEPTH))
    fields = dict.fromkeys(["artist", *FACT_FIELDS, *USERS.columns])
    events = filter_valid(parse_log(lines, text_columns=["page", *fields]))
    with spooled(filter_plays(events).select(*fields)) as plays:
        _export_tables(
            lake,
            songplays=lambda: _write_songplays(
                lake, plays, _parse_song_records(song_files)
            ),
            users=lambda: lake.write_once(USERS, user_rows(plays)),
            time=lambda: lake.replace(
                TIME_BY_MONTH, time_rows(plays, WeekdayNumbering.SUNDAY_1)
            ),
        )


def _read_song_files(spark: SparkSession, input_root: str) -> DataFrame:
    return read_at_depth(spark, f"{input_root}/{SONG_ROOT}", SONG_DEPTH, whole=True)


def _read_log_lines(spark: SparkSession, input_root: str) -> DataFrame:
    return read_at_depth(spark, f"{input_root}/{LOG_ROOT}", LOG_DEPTH, whole=False)


def _parse_song_records(song_files: DataFrame) -> DataFrame:
    return filter_valid(
        parse_songs(
            song_files.filter(is_at_depth("source_file", SONG_ROOT, SONG_DEPTH))
        )
    )


def _write_songplays(lake: ExportFolder, plays: DataFrame, records: DataFrame) -> None:
    # Materialize the songs so Spark knows their size and does not pick plays as the build side.
    with spooled(songs_by_artist_name(records)) as songs:
        joined = join_on_artist_name(plays.filter("user_id IS NOT NULL"), songs)
        # Ids are generated in the write task, so a task retry cannot produce duplicate ids.
        with_ids = songplay_rows(joined).withColumn(
            "songplay_id", monotonically_increasing_id()
        )
        lake.replace(SONGPLAYS_BY_MONTH, with_year_month(with_ids))


def _export_tables(lake: ExportFolder, **write_steps: Step) -> None:
    """Run all writes in parallel even if some fail, then raise `ExportError` for any failures."""
    failures = {}

    def try_write(table_name: str) -> None:
        try:
            write_steps[table_name]()
        except Exception as error:
            log.error("table %s was not exported: %s", table_name, error)
            failures[table_name] = error

    run_in_parallel(
        lake.spark, *(partial(try_write, table_name) for table_name in write_steps)
    )
    if failures:
        raise ExportError(failures) from next(iter(failures.values()))
