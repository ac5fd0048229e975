"""Loads for individual dimension tables. A failed load leaves the previous version readable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, when

from playmart.functions.columns import all_not_null
from playmart.schemas import FILE_ORDER
from playmart.sinks.load_modes import insert_if_absent, read_or_empty
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources import rejects
from playmart.star import dimensions
from playmart.star.plays import filter_complete_plays
from playmart.star.tables import ARTISTS, MONTH_PARTITION_COLUMNS, SONGS, TIME, USERS
from playmart.steps import run_in_parallel

LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "bigint",
        "level": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
    key=["user_id", "version"],
)

EVENT_TIMES = Table(
    "event_times",
    {
        **{
            name: sql_type
            for name, sql_type in TIME.columns.items()
            if name != "weekday"
        },
        "weekday_mon0": "int",
        "weekday_sun0": "int",
        "weekday_sun1": "int",
        "play_rows": "bigint",
    },
    key=["start_time"],
    partition_by=MONTH_PARTITION_COLUMNS,
)


def upsert_users(store: Store, events: DataFrame) -> DataFrame:
    """Upsert the users from complete plays into the users table.

    New users take their names from their first play. For existing users only the level is updated,
    from their latest play by event time. Returns the merged table with each user's `action`:
    'inserted', 'updated' or 'unchanged'.

    The table stores no timestamps, so late-arriving events overwrite newer levels. For batches
    that may arrive out of order, use `incremental_load.load_incremental_batch`.
    """
    existing = read_or_empty(store, USERS).alias("stored")
    incoming = dimensions.build_current_users(filter_complete_plays(events)).alias(
        "seen"
    )
    is_new = isnull("stored.user_id")
    identity_cols = (
        when(is_new, col(f"seen.{name}")).otherwise(col(f"stored.{name}")).alias(name)
        for name in dimensions.USER_IDENTITY
    )
    level = coalesce("seen.level", "stored.level").alias("level")
    store.replace(
        USERS,
        existing.join(incoming, "user_id", "full").select(
            "user_id", *identity_cols, level
        ),
    )

    action = (
        when(is_new, "inserted")
        .when(equal_null("merged.level", "stored.level"), "unchanged")
        .otherwise("updated")
    )
    merged = store.read(USERS.name).alias("merged")
    return merged.join(existing, "user_id", "left").select(
        "merged.*", action.alias("action")
    )


def write_level_history(store: Store, events: DataFrame) -> None:
    """Overwrite the subscription level history (SCD Type 2), used for point-in-time lookups."""
    store.replace(LEVEL_HISTORY, dimensions.build_level_history(events))


def write_event_times(store: Store, events: DataFrame) -> None:
    """Overwrite the time dimension of all event timestamps, partitioned by year and month."""
    store.replace(EVENT_TIMES, dimensions.summarize_event_times(events))


def merge_catalog(store: Store, records: DataFrame) -> None:
    """Run `merge_songs` and `merge_artists` on one batch in a single transaction."""
    with store.transaction():
        run_in_parallel(
            store.spark,
            lambda: merge_songs(store, records),
            lambda: merge_artists(store, records),
        )


def merge_songs(store: Store, records: DataFrame) -> DataFrame:
    """Insert the songs whose IDs are not yet in the songs table, and return the inserted rows.

    Deduplicates by ID, keeping the whole record from the first file by name. Existing rows are
    never updated, even if the new record is more complete. Malformed records and those missing an
    ID, title or duration go to the rejects table.
    """
    records = rejects.with_reject_columns(records)
    return _merge_delivery(
        store, SONGS, dimensions.song_rows(records, *rejects.REJECT_COLUMNS)
    )


def merge_artists(store: Store, records: DataFrame) -> DataFrame:
    """Insert new artists as `merge_songs` does for songs, requiring an artist ID and a name."""
    records = rejects.with_reject_columns(records)
    return _merge_delivery(
        store, ARTISTS, dimensions.artist_rows(records, *rejects.REJECT_COLUMNS)
    )


def _merge_delivery(store: Store, table: Table, df: DataFrame) -> DataFrame:
    validated = rejects.reject_unless(
        df, all_not_null(*table.key, *table.required), "incomplete"
    )
    rejects_table = rejects.rejects_table(table.name)
    with store.transaction():
        inserted, _ = run_in_parallel(
            store.spark,
            lambda: insert_if_absent(
                store, table, rejects.filter_valid(validated), FILE_ORDER
            ),
            lambda: insert_if_absent(
                store, rejects_table, rejects.filter_rejected(validated), FILE_ORDER
            ),
        )
    return store.read_load(table, inserted)
