"""Full refresh of the star schema, triggered hourly by a scheduler."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import WeekdayNumbering
from playmart.plans import staging
from playmart.quality.checks import Check, QualityError, run_checks
from playmart.sinks.store import Store
from playmart.sources.folders import read_lines, read_whole_files
from playmart.star import dimensions
from playmart.star.facts import build_hash_keyed_songplays
from playmart.star.plays import filter_plays
from playmart.star.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.steps import Step, run_in_parallel, with_retries

HASH_KEYED_SONGPLAYS = SONGPLAYS.variant({"songplay_id": "string"})
TIME_WITH_TEXT = TIME.variant({"month": "string", "weekday": "string"})
REFRESH_TABLES = (HASH_KEYED_SONGPLAYS, USERS, SONGS, ARTISTS, TIME_WITH_TEXT)

REFRESH_CHECKS = (
    Check("users_present", "SELECT count(*) FROM {users}", "greater"),
    Check(
        "song_id_filled", "SELECT count_if(song_id IS NULL) FROM {songplays}", "notnull"
    ),
)
MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 10.0


def refresh_star_from_folders(
    spark: SparkSession,
    song_folder: str,
    log_folder: str,
    location: str,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Rebuild the star schema from all files under both folders and publish it if checks pass."""
    song_files, log_lines = run_in_parallel(
        spark,
        with_retries(
            lambda: read_whole_files(spark, song_folder), retries, retry_delay_seconds
        ),
        with_retries(
            lambda: read_lines(spark, log_folder), retries, retry_delay_seconds
        ),
    )
    store = Store(spark, location)
    refresh_star(
        store, song_files, log_lines, REFRESH_CHECKS, retries, retry_delay_seconds
    )


def refresh_star(
    store: Store,
    song_files: DataFrame,
    log_lines: DataFrame,
    checks: Sequence[Check] = REFRESH_CHECKS,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Stage both feeds, load the fact table and four dimensions, and run data quality checks.

    The fact table joins plays to song records on title, artist name and rounded length, keeping
    every match. Users (from plays), songs and artists are the distinct staged rows with a non-null
    id, and the time dimension is derived from the fact table.

    A failed step leaves no partial output, so retries cannot create duplicates. The seven tables
    are committed atomically and only if all checks pass; until then readers see the last refresh.
    """

    def run_steps(*steps: Step) -> None:
        retryable_steps = (
            with_retries(step, retries, retry_delay_seconds, (QualityError,))
            for step in steps
        )
        run_in_parallel(store.spark, *retryable_steps)

    with store.transaction():
        store.reset(staging.STAGING_EVENTS, staging.STAGING_SONGS, *REFRESH_TABLES)
        run_steps(
            lambda: staging.stage_events(store, log_lines),
            lambda: staging.stage_songs(store, song_files),
        )
        events = staging.read_staged_events(store)
        records = store.read(staging.STAGING_SONGS.name)
        songs = dimensions.song_rows(records).filter("song_id IS NOT NULL")
        run_steps(
            lambda: store.append(
                HASH_KEYED_SONGPLAYS, build_hash_keyed_songplays(events, records)
            ),
            lambda: store.replace(
                USERS, dimensions.distinct_user_profiles(filter_plays(events))
            ),
            lambda: store.replace(SONGS, songs.distinct()),
            lambda: store.replace(ARTISTS, dimensions.distinct_artists(records)),
        )
        run_steps(
            lambda: store.replace(
                TIME_WITH_TEXT, build_songplay_time_rows(store.read(SONGPLAYS.name))
            )
        )
        tables = {table.name: store.read(table.name) for table in REFRESH_TABLES}
        run_steps(lambda: run_checks(store.spark, tables, checks, strict=True))


def build_songplay_time_rows(songplays: DataFrame) -> DataFrame:
    """Return one time row per fact row, with month and weekday (Sunday = 0) as strings."""
    return TIME_WITH_TEXT.conform(
        dimensions.time_rows_from_fact(songplays, WeekdayNumbering.SUNDAY_0)
    )
