"""Query wrappers that run the load jobs against a directory of landed tables.

Each query runs its job in a new scratch store, then reads back and returns the output.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    transform,
    try_variant_get,
    unix_millis,
)

from playmart.functions.clock import epoch_millis, format_utc, year_and_month
from playmart.operators.joins import skew_join
from playmart.plans import (
    checked_loads,
    csv_consolidation,
    dimension_loads,
    fact_loads,
    hourly_refresh,
    incremental_load,
    lake_export,
    log_archive,
    resumable_load,
    serving,
    staging,
    upkeep,
)
from playmart.plans.schema_reset import reset_star
from playmart.plans.star_load import load_star
from playmart.plans.warehouse_load import load_warehouse, write_dimensions
from playmart.quality.inspection import filter_resolved_plays
from playmart.schemas import EVENT_KEYS, EVENT_TYPES
from playmart.scratch import spooled, written
from playmart.sinks.constraints import read_validation_results
from playmart.sinks.exports import ExportFolder
from playmart.sinks.load_modes import load_table, read_or_empty
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.event_csv import parse_event_csv
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.landed import (
    filter_by_arrival_date,
    read_json_feeds,
    read_landed,
    read_log_and_catalog,
)
from playmart.sources.literals import create_literal_df
from playmart.sources.rejects import filter_valid
from playmart.star import dimensions
from playmart.star.facts import build_hash_keyed_songplays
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
from playmart.steps import run_in_parallel

# Arrival dates used as batch boundaries by the incremental queries.
DECEMBER = date(2018, 12, 1)
JANUARY = date(2019, 1, 1)
MID_JANUARY = date(2019, 1, 15)
BATCH_DATE_RANGES = ((None, DECEMBER), (DECEMBER, JANUARY), (JANUARY, None))


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_event_csv(read_landed(spark, data_dir, "event_csv_lines"))


def _union_with_label(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, recording each input's keyword in `label_column`."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def star_schema_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a store seeded with existing users and describe its five empty tables."""
    store = Store.scratch(spark)
    store.replace(USERS, read_landed(spark, data_dir, "stored_users"))
    return reset_star(spark, store.location)


def star_load_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict full load and return the songplays table."""
    store = Store.scratch(spark)
    load_star(store, *read_json_feeds(spark, data_dir))
    return store.read(SONGPLAYS.name)


def star_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume a load, then return line, play and fact row counts per log file."""
    store = Store.scratch(spark)
    events, song_records = read_log_and_catalog(spark, data_dir)
    resumable_load.load_pending_files(
        store, events, song_records, commits=2, stop_after=1
    )
    reopened_store = Store(spark, store.location)
    resumable_load.load_pending_files(reopened_store, events, song_records, commits=1)
    return resumable_load.loaded_file_report(reopened_store)


def warehouse_stage_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load and return the songplays table."""
    store = Store.scratch(spark)
    load_warehouse(store, *read_json_feeds(spark, data_dir))
    return store.read(SONGPLAYS.name)


def hourly_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh and return the songplays table."""
    store = Store.scratch(spark)
    hourly_refresh.refresh_star(store, *read_json_feeds(spark, data_dir))
    return store.read(SONGPLAYS.name)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the users table, load three batches and return songplays joined to songs and users."""
    store = Store.scratch(spark)
    store.replace(USERS, read_landed(spark, data_dir, "stored_users"))
    feeds = read_log_and_catalog(spark, data_dir)
    for batch_id, date_range in enumerate(BATCH_DATE_RANGES, start=1):
        incremental_load.load_incremental_batch(
            store,
            batch_id,
            *(filter_by_arrival_date(feed, *date_range) for feed in feeds),
        )
    songs = store.read(SONGS.name).select("song_id", "year")
    current_level = col("level").alias("current_level")
    users = store.read(USERS.name).select("user_id", "last_name", current_level)
    plays_with_songs = skew_join(store.read(SONGPLAYS.name), songs, ["song_id"])
    return skew_join(plays_with_songs, users, ["user_id"]).select(
        *("delivery", "start_time", "user_id", "session_id", "level"),
        *("song_id", "artist_id", "year", "last_name", "current_level"),
    )


def lake_song_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the song files to the lake and return the union of its songs and artists tables."""
    lake = ExportFolder.scratch(spark)
    lake_export.export_songs(lake, read_landed(spark, data_dir, "song_files"))
    return _union_with_label(
        "table_name", songs=lake.read(SONGS), artists=lake.read(ARTISTS)
    )


def lake_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logs to the lake and return its songplays table."""
    lake = ExportFolder.scratch(spark)
    lake_export.export_logs(lake, *read_json_feeds(spark, data_dir))
    return lake.read(lake_export.SONGPLAYS_BY_MONTH)


def lake_republish(
    spark: SparkSession, data_dir: str, cutoff: date = DECEMBER
) -> DataFrame:
    """Publish the files before `cutoff`, then all files, and return row counts per partition."""
    lake = ExportFolder.scratch(spark)
    feeds = read_json_feeds(spark, data_dir)
    for before in (cutoff, None):
        lake_export.publish_lake(
            lake, *(filter_by_arrival_date(feed, before=before) for feed in feeds)
        )
    return lake_export.count_lake_partition_rows(lake)


def event_csv_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the event CSV files and return the resulting dataset."""
    output = ExportFolder.scratch(spark)
    csv_consolidation.consolidate_events(output, _read_csv_records(spark, data_dir))
    return csv_consolidation.read_consolidated(output)


def log_archive_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive three batches and return selected original and newly added fields for each line."""
    store = Store.scratch(spark)
    lines = read_landed(spark, data_dir, "log_lines")
    for date_range in BATCH_DATE_RANGES:
        log_archive.archive_lines(store, filter_by_arrival_date(lines, *date_range))
    json_keys = ("appVersion", "offline", "trial", "tags")
    typed_value = log_archive.typed_value
    version, offline, trial, tags = log_archive.get_archive_columns(store, *json_keys)
    tag_array = try_variant_get(tags, "$", "array<variant>")
    return store.read(log_archive.ARCHIVE.name).select(
        *("source_file", "line_no", "page", "ts"),
        typed_value(version, "string").alias("app_version"),
        typed_value(offline, "boolean").alias("offline"),
        typed_value(trial, "string", "$.page").alias("trial_page"),
        typed_value(trial, "bigint", "$.arm").alias("trial_arm"),
        transform(tag_array, lambda tag: typed_value(tag, "string")).alias("tags"),
    )


def user_data_erasure(
    spark: SparkSession, data_dir: str, active_since: date = JANUARY
) -> DataFrame:
    """Erase users with no events on or after `active_since` and return an audit report."""
    store = Store.scratch(spark)
    events = read_landed(spark, data_dir, "log_events")
    store.replace(USERS, read_landed(spark, data_dir, "stored_users"))
    store.replace(upkeep.EVENTS, upkeep.with_event_month(events))

    def read_user_data() -> DataFrame:
        users = store.read(USERS.name).select("user_id", lit("all").alias("period"))
        user_events = store.read(upkeep.EVENTS.name).select(
            "user_id", col("month").alias("period")
        )
        return _union_with_label("table_name", users=users, events=user_events)

    def count_rows_and_users(phase: str) -> DataFrame:
        counts = count("*").alias(f"rows_{phase}"), count_distinct("user_id").alias(
            phase
        )
        return read_user_data().groupBy("table_name", "period").agg(*counts)

    counts_before = written(count_rows_and_users("before"))
    active_users = (
        events.filter(col("ts") >= epoch_millis(active_since))
        .select("user_id")
        .distinct()
    )
    inactive_users = (
        read_user_data()
        .select("user_id")
        .distinct()
        .join(active_users, "user_id", "left_anti")
    )
    upkeep.erase_users(store, [USERS.name, upkeep.EVENTS.name], inactive_users)
    report = counts_before.join(
        count_rows_and_users("after"), ["table_name", "period"], "left"
    ).fillna(0)
    users_erased = (col("before") - col("after")).alias("users_erased")
    return report.select(
        "table_name", "period", "rows_before", "rows_after", users_erased
    )


def store_space_reclaim(
    spark: SparkSession, data_dir: str, month: date = DECEMBER
) -> DataFrame:
    """Return a plays table's live row count and disk usage after each of five operations."""
    store = Store.scratch(spark, keep_versions=0)
    table = Table(
        "plays", {**EVENT_TYPES, **MONTH_COLUMNS}, partition_by=MONTH_PARTITION_COLUMNS
    )
    play_events = filter_plays(read_landed(spark, data_dir, "log_events"), "ts")
    plays = play_events.select(*EVENT_TYPES).withColumns(year_and_month("ts"))
    month_plays = plays.filter(
        (col("year") == month.year) & (col("month") == month.month)
    )
    actions = {
        "load": lambda: store.replace(table, plays),
        "replace_month": lambda: store.replace_partitions(
            table, month_plays.distinct()
        ),
        "truncate": lambda: store.reset(table),
        "reload": lambda: store.replace(table, plays.distinct()),
        "drop": lambda: store.drop(table),
    }
    metrics = []
    for position, (action, run_action) in enumerate(actions.items(), start=1):
        run_action()
        exists = table.name in store.names()
        live_rows = read_or_empty(store, table).count()
        metrics.append(
            (
                position,
                action,
                exists,
                live_rows,
                *upkeep.get_disk_usage(store, table.name),
            )
        )
    count_types = dict.fromkeys(["live_rows", "disk_rows", "disk_bytes"], "bigint")
    schema = {
        "position": "int",
        "action": "string",
        "table_exists": "boolean",
        **count_types,
    }
    return create_literal_df(spark, metrics, schema)


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event table by month, with file counts before and after compaction."""
    store = Store.scratch(spark, keep_versions=0)
    upkeep.append_by_file(store, read_landed(spark, data_dir, "log_events"))
    counts_before = written(
        upkeep.summarize_event_months(store).selectExpr(
            "month", "files AS files_before"
        )
    )
    upkeep.compact_partitions(store, upkeep.EVENTS.name, "ts")
    return (
        upkeep.summarize_event_months(store)
        .join(counts_before, "month")
        .selectExpr(
            "* EXCEPT (files, bytes)", "files AS files_after", "bytes AS bytes_after"
        )
    )


def dimension_sort_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical position of each sort key value in the four sorted dimensions."""
    store = Store.scratch(spark)
    events, song_records = read_log_and_catalog(spark, data_dir)
    artists = dimensions.distinct_artists(song_records).filter("name IS NOT NULL")
    write_dimensions(store, events, song_records, artists)
    ranges = {name: upkeep.get_sort_value_ranges(store, name) for name in store.names()}
    formatted_time = format_utc(unix_millis("sort_value"), with_millis=True)
    ranges[TIME.name] = ranges[TIME.name].withColumn("sort_value", formatted_time)
    return _union_with_label("table_name", **ranges)


def songplays_resolved_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matched and unmatched plays, then return those with both a song and an artist ID."""
    store = Store.scratch(spark)
    fact_loads.load_all_plays(store, *read_log_and_catalog(spark, data_dir))
    return filter_resolved_plays(store.read(SONGPLAYS.name))


def stage_log_json_mapped(
    spark: SparkSession, data_dir: str, field_map: Mapping[str, str] = EVENT_KEYS
) -> DataFrame:
    """Stage the JSON log using a key-to-column mapping and return the staging table."""
    store = Store.scratch(spark)
    staging.stage_events(store, read_landed(spark, data_dir, "log_lines"), field_map)
    return store.read(staging.STAGING_EVENTS.name)


def stage_song_json_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the song files and return the staging table."""
    store = Store.scratch(spark)
    staging.stage_songs(store, read_landed(spark, data_dir, "song_files"))
    return store.read(staging.STAGING_SONGS.name)


def stage_event_csv(
    spark: SparkSession, data_dir: str, delimiter: str = ",", header_records: int = 1
) -> DataFrame:
    """Stage the CSV export and return the staging table."""
    store = Store.scratch(spark)
    lines = read_landed(spark, data_dir, "event_csv_lines")
    staging.stage_csv_events(store, parse_event_csv(lines, delimiter, header_records))
    return store.read(staging.STAGING_EVENT_CSV.name)


def unreadable_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log lines and song files with their rejection reasons."""
    store = Store.scratch(spark)
    song_files, log_lines = read_json_feeds(spark, data_dir)
    staging.quarantine_json(
        store, parse_log(log_lines, text_columns=()), parse_songs(song_files)
    )
    return store.read(staging.JSON_QUARANTINE.name)


def serving_point_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving tables and return the results of the three point lookups."""
    store = Store.scratch(spark)
    serving.rebuild_serving_tables(store, _read_csv_records(spark, data_dir))
    return serving.run_point_lookups(store)


def _build_serving_table(table: serving.ServingTable, *batches: DataFrame) -> DataFrame:
    store = Store.scratch(batches[0].sparkSession)
    for batch in batches:
        serving.load_serving_tables(store, batch, [table])
    return store.read(table.name).drop("bucket")


def session_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song played at each item of each session."""
    return _build_serving_table(
        serving.SESSION_ITEMS, _read_csv_records(spark, data_dir)
    )


def user_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs played by each user in each session."""
    return _build_serving_table(
        serving.USER_SESSIONS, _read_csv_records(spark, data_dir)
    )


def song_listener_table(
    spark: SparkSession, data_dir: str, cutoff: date = JANUARY
) -> DataFrame:
    """Return each song's listeners after loading files before `cutoff` and upserting the rest."""
    records = _read_csv_records(spark, data_dir)
    batches = filter_by_arrival_date(records, before=cutoff), filter_by_arrival_date(
        records, since=cutoff
    )
    return _build_serving_table(serving.SONG_LISTENERS, *batches)


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's listeners into the users table and return each user with the outcome."""
    store = Store.scratch(spark)
    store.replace(USERS, read_landed(spark, data_dir, "stored_users"))
    return dimension_loads.upsert_users(
        store, read_landed(spark, data_dir, "log_events")
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as validity intervals."""
    store = Store.scratch(spark)
    dimension_loads.write_level_history(
        store, read_landed(spark, data_dir, "log_events")
    )
    return store.read(dimension_loads.LEVEL_HISTORY.name)


def _merge_two_batches(
    spark: SparkSession, data_dir: str, merge: Callable[[Store, DataFrame], DataFrame]
) -> DataFrame:
    store = Store.scratch(spark)
    existing = merge(store, read_landed(spark, data_dir, "song_records"))
    with spooled(
        parse_songs(read_landed(spark, data_dir, "song_files"))
    ) as second_batch:
        inserted = merge(store, second_batch)
    return _union_with_label("origin", stored=existing, inserted=inserted).select(
        *existing.columns, "origin"
    )


def songs_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both catalog batches and return the songs table with each row's origin."""
    return _merge_two_batches(spark, data_dir, dimension_loads.merge_songs)


def artists_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both catalog batches and return the artists table with each row's origin."""
    return _merge_two_batches(spark, data_dir, dimension_loads.merge_artists)


def artists_load_modes(
    spark: SparkSession, data_dir: str, cutoff: date = DECEMBER
) -> DataFrame:
    """Load records before `cutoff`, then all records, and return the artists per load mode."""
    song_records = read_landed(spark, data_dir, "song_records")

    def load_twice(mode: str) -> DataFrame:
        store = Store.scratch(spark)
        for batch in (
            filter_by_arrival_date(song_records, before=cutoff),
            song_records,
        ):
            load_table(store, ARTISTS, dimensions.distinct_artists(batch), mode)
        return store.read(ARTISTS.name)

    appended, truncated = run_in_parallel(
        spark, lambda: load_twice("append"), lambda: load_twice("truncate")
    )
    return _union_with_label("load_mode", append=appended, truncate=truncated)


def artists_listener_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists dimension with one row per artist and listener location."""
    events, song_records = read_log_and_catalog(spark, data_dir)
    return dimensions.artists_by_listener_location(song_records, events)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from all event timestamps."""
    store = Store.scratch(spark)
    dimension_loads.write_event_times(store, read_landed(spark, data_dir, "log_events"))
    return store.read(dimension_loads.EVENT_TIMES.name)


def time_from_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time dimension from the fact table, as the hourly refresh does."""
    songplays = build_hash_keyed_songplays(*read_log_and_catalog(spark, data_dir))
    return hourly_refresh.build_songplay_time_rows(songplays)


def songplays_append_serial(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = (DECEMBER, JANUARY)
) -> DataFrame:
    """Append the log in consecutive batches split at `cutoffs` and return the fact table."""
    store = Store.scratch(spark)
    events, song_records = read_log_and_catalog(spark, data_dir)
    for since, before in zip((None, *cutoffs), (*cutoffs, None)):
        fact_loads.append_with_sequential_ids(
            store, filter_by_arrival_date(events, since, before), song_records
        )
    return store.read(SONGPLAYS.name)


def songplays_month_backfill(
    spark: SparkSession, data_dir: str, cutoff: date = MID_JANUARY
) -> DataFrame:
    """Return monthly fact row counts before and after backfilling files from `cutoff` onward."""
    store = Store.scratch(spark)
    events, song_records = read_log_and_catalog(spark, data_dir)
    fact_loads.backfill_months(
        store, filter_by_arrival_date(events, before=cutoff), song_records
    )
    songplays_before = store.read(SONGPLAYS.name)
    rewritten = fact_loads.backfill_months(
        store, filter_by_arrival_date(events, since=cutoff), song_records
    )
    combined = _union_with_label(
        "part",
        before=songplays_before,
        after=store.read(SONGPLAYS.name),
        rewritten=rewritten,
    )
    return combined.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        count_if(col("part") == "before").alias("rows_before"),
        count_if(col("part") == "after").alias("rows_after"),
        bool_or(col("part") == "rewritten").alias("rewritten"),
    )


def songplays_catalog_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess unmatched plays against the second catalog batch and return the new fact rows."""
    store = Store.scratch(spark)
    fact_loads.load_matched_and_unmatched(store, *read_log_and_catalog(spark, data_dir))
    second_batch = filter_valid(parse_songs(read_landed(spark, data_dir, "song_files")))
    return fact_loads.reprocess_unmatched_plays(store, second_batch)


def songplay_constraint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each play against the fact table's constraints and report any rejection reason."""
    store = Store.scratch(spark)
    checked_loads.load_checked_plays(store, read_landed(spark, data_dir, "log_events"))
    validation_results = read_validation_results(store, checked_loads.ACCEPTED_PLAYS)
    return validation_results.select("source_file", "line_no", "accepted", "reason")


def song_constraint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalog record against the songs constraints and report any rejection reason."""
    store = Store.scratch(spark)
    checked_loads.load_checked_songs(
        store, read_landed(spark, data_dir, "song_records")
    )
    validation_results = read_validation_results(
        store, checked_loads.SONGS_WITH_SOURCE_FILE
    )
    return validation_results.select("source_file", "song_id", "accepted", "reason")
