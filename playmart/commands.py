"""CLI command definitions.

Each command takes a SparkSession followed by its CLI arguments. `location` is always the path of
a store, and `data_dir` a folder of landed tables.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics_queries
from playmart.analytics import star_reports
from playmart.files import escape_glob
from playmart.models import queries as model_queries
from playmart.plans import (
    checked_loads,
    dimension_loads,
    fact_loads,
    lake_export,
    resumable_load,
    serving,
    upkeep,
)
from playmart.plans import queries as load_queries
from playmart.plans.csv_consolidation import consolidate_csv_folder
from playmart.plans.hourly_refresh import refresh_star_from_folders
from playmart.plans.incremental_load import load_incremental_batch
from playmart.plans.landing import land_feeds
from playmart.plans.log_archive import archive_log_folder
from playmart.plans.schema_reset import reset_star
from playmart.plans.star_load import load_star_from_folders
from playmart.plans.warehouse_load import load_warehouse_from_folders
from playmart.quality import inspection
from playmart.quality import queries as quality_queries
from playmart.quality.accounting import check_foreign_keys
from playmart.quality.profiling import profile_columns
from playmart.sinks import load_modes
from playmart.sinks.manifest import StoreError
from playmart.sinks.store import Store
from playmart.sources import folders
from playmart.sources.json_feeds import parse_songs
from playmart.sources.landed import read_landed, read_log_and_catalog
from playmart.sources.rejects import filter_valid
from playmart.star.tables import STAR_TABLES, read_star
from playmart.streaming import queries as stream_queries
from playmart.streaming.loads import start_songplays_load


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMS = _public_functions(stream_queries)
QUERIES = _public_functions(
    load_queries, quality_queries, analytics_queries, stream_queries, model_queries
)
REPORTS = {
    "songs_per_user": star_reports.songs_per_user,
    "top_songs_by_weekday": star_reports.top_songs_by_weekday,
    "foreign_keys": check_foreign_keys,
}


def merge_catalog(spark: SparkSession, data_dir: str, location: str) -> None:
    """Insert new songs and artists into the store, leaving existing rows unchanged."""
    song_records = read_landed(spark, data_dir, "song_records")
    dimension_loads.merge_catalog(Store(spark, location), song_records)


def upsert_users(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Insert new users and update the level of existing ones; return row counts by action."""
    events = read_landed(spark, data_dir, "log_events")
    return (
        dimension_loads.upsert_users(Store(spark, location), events)
        .groupBy("action")
        .count()
    )


def add_delivery(
    spark: SparkSession, number: str, data_dir: str, location: str
) -> dict[str, int]:
    """Idempotently load a numbered batch of songs and logs into the star schema."""
    feeds = read_log_and_catalog(spark, data_dir)
    return load_incremental_batch(Store(spark, location), int(number), *feeds)


def erase(
    spark: SparkSession, id_file: str, location: str, tables: str = "users,songplays"
) -> None:
    """Erase the users listed in a text file, one id per line; fail if stale data files remain."""
    user_ids = spark.read.csv(escape_glob(id_file), "user_id bigint", mode="FAILFAST")
    if stale_paths := upkeep.erase_users(
        Store(spark, location), tables.split(","), user_ids
    ):
        raise StoreError(
            f"the tables are rewritten; to finish, remove {' '.join(stale_paths)}"
        )


def tidy(
    spark: SparkSession,
    location: str,
    table: str,
    sort_column: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the partitions of a table that have small or unsorted files."""
    return upkeep.compact_partitions(
        Store(spark, location), table, sort_column, target_bytes
    )


def resolved(spark: SparkSession, location: str) -> DataFrame:
    """Show the fact rows that have both a song and an artist."""
    return inspection.filter_resolved_plays(read_star(Store(spark, location)).songplays)


def append_plays(spark: SparkSession, data_dir: str, location: str) -> None:
    """Append all matched plays to the fact table, continuing its surrogate key sequence."""
    fact_loads.append_with_sequential_ids(
        Store(spark, location), *read_log_and_catalog(spark, data_dir)
    )


def backfill(spark: SparkSession, data_dir: str, location: str) -> None:
    """Backfill the fact table without duplicating plays, rewriting only the affected months."""
    fact_loads.backfill_months(
        Store(spark, location), *read_log_and_catalog(spark, data_dir)
    )


def resume(
    spark: SparkSession,
    data_dir: str,
    location: str,
    commits: int = resumable_load.DEFAULT_MAX_COMMITS,
) -> DataFrame:
    """Load the log files still pending after earlier runs, and list all loaded files."""
    store = Store(spark, location)
    resumable_load.load_pending_files(
        store, *read_log_and_catalog(spark, data_dir), commits
    )
    return resumable_load.loaded_file_report(store)


def load_plays(spark: SparkSession, data_dir: str, location: str) -> None:
    """Overwrite the fact table, saving unmatched plays separately for reprocessing."""
    events, song_records = read_log_and_catalog(spark, data_dir)
    fact_loads.load_matched_and_unmatched(Store(spark, location), events, song_records)


def repair(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Move unmatched plays that match a new catalog batch into the fact table, and show them."""
    song_records = read_landed(spark, data_dir, "song_records")
    return fact_loads.reprocess_unmatched_plays(Store(spark, location), song_records)


def enforce(
    spark: SparkSession, data_dir: str, location: str, strict: bool = False
) -> None:
    """Load songs and plays, rejecting constraint violations; if strict, any violation aborts the load."""
    store = Store(spark, location)
    events, song_records = read_log_and_catalog(spark, data_dir)
    with store.transaction():
        checked_loads.load_checked_songs(store, song_records, strict)
        checked_loads.load_checked_plays(store, events, strict)


def gate(spark: SparkSession, data_dir: str) -> None:
    """Fail unless a batch passes the standard count checks."""
    quality_queries.quality_gate(spark, data_dir, strict=True)


def follow_logs(
    spark: SparkSession,
    song_folder: str,
    log_folder: str,
    location: str,
    every: str = "",
) -> None:
    """Stream new *.json log files into the fact table, once or at an interval like '1 minute'."""
    song_records = filter_valid(
        parse_songs(folders.read_whole_files(spark, song_folder, "*.json"))
    )
    log_lines = folders.stream_lines(spark, log_folder, "*.json")
    start_songplays_load(
        Store(spark, location), log_lines, song_records, every
    ).awaitTermination()


def catch_up(
    spark: SparkSession, stream: str, data_dir: str, location: str
) -> DataFrame:
    """Run a streaming query on its unprocessed landed files, and show its output table."""
    return STREAMS[stream](spark, data_dir, location)


def look_up(
    spark: SparkSession,
    location: str,
    questions: serving.Questions = serving.DEFAULT_LOOKUP_PARAMS,
) -> DataFrame:
    """Run the three predefined point lookups against the loaded serving tables."""
    return serving.run_point_lookups(Store(spark, location), questions)


def drop_serving(spark: SparkSession, location: str) -> None:
    """Drop the three serving tables."""
    serving.drop_serving_tables(Store(spark, location))


def describe(spark: SparkSession, location: str) -> DataFrame:
    """List a store's tables with their columns and row counts."""
    return inspection.describe_store(Store(spark, location))


def check(spark: SparkSession, location: str) -> DataFrame:
    """Count key, required-column and type violations in a loaded star schema."""
    return inspection.build_sanity_report(
        Store(spark, location), [table.name for table in STAR_TABLES]
    )


def run_report(spark: SparkSession, report: str, location: str) -> DataFrame:
    """Run a predefined report on a loaded star schema."""
    return REPORTS[report](read_star(Store(spark, location)))


def run_sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Run SQL that refers to a store's tables by name."""
    return Store(spark, location).sql(statement)


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query on a folder of landed tables."""
    return QUERIES[query](spark, data_dir)


def table_folders(spark: SparkSession, location: str, table: str) -> list[str]:
    """Merge pending upserts into a table and list its folders for external readers."""
    store = Store(spark, location)
    store.fold_changes(table)
    return store.folders(table)


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """List the folders in a store that are no longer referenced by any table."""
    return Store(spark, location).unused_folders()


def compact(spark: SparkSession, location: str, table: str) -> None:
    """Compact a table's small files into larger ones."""
    load_modes.compact(Store(spark, location), table)


def explore(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the *.json files under a folder, and profile each column."""
    df = folders.read_json_with_inferred_schema(spark, folder)
    return profile_columns(df, df.columns)


COMMANDS = {
    "reset": reset_star,
    "load-star": load_star_from_folders,
    "load-warehouse": load_warehouse_from_folders,
    "refresh": refresh_star_from_folders,
    "export-songs": lake_export.export_songs_from_root,
    "export-logs": lake_export.export_logs_from_root,
    "publish": lake_export.publish_lake_from_root,
    "archive": archive_log_folder,
    "consolidate": consolidate_csv_folder,
    "serve": serving.serve_from_folder,
    "look-up": look_up,
    "drop-serving": drop_serving,
    "follow-logs": follow_logs,
    "land": land_feeds,
    "add-delivery": add_delivery,
    "merge-catalog": merge_catalog,
    "upsert-users": upsert_users,
    "append-plays": append_plays,
    "backfill": backfill,
    "resume": resume,
    "load-plays": load_plays,
    "repair": repair,
    "enforce": enforce,
    "gate": gate,
    "catch-up": catch_up,
    "query": run_query,
    "describe": describe,
    "check": check,
    "report": run_report,
    "sql": run_sql,
    "folders": table_folders,
    "unused": unused_folders,
    "compact": compact,
    "tidy": tidy,
    "erase": erase,
    "resolved": resolved,
    "files": folders.list_files,
    "explore": explore,
}

# Allowed values for arguments with a fixed set of choices.
CHOICES = {"query": QUERIES, "stream": STREAMS, "report": REPORTS}
