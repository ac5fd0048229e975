"""Table maintenance: file compaction, user erasure and storage metrics."""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from playmart.files import Folder, escape_glob
from playmart.functions.clock import millis_to_timestamp, utc_month
from playmart.functions.columns import total
from playmart.operators.joins import skew_join
from playmart.scratch import spooled
from playmart.session import session_settings
from playmart.sinks.manifest import StoreError
from playmart.sinks.store import UNSORTED_WRITES, Store
from playmart.sinks.table import Table
from playmart.sources.folders import list_files, build_recursive_reader
from playmart.sources.landed import LANDED_TABLES

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# On-disk bytes sorted per task. The data is about twelve times larger in memory.
SORTED_PIECE_BYTES = 16 * 2**20
# Each chunk adds a scan to the query plan, so past this limit the chunk size grows instead.
_MAX_PIECES = 1024
# Without this Spark would run a union of single partitions as one task.
_UNION_PARTITIONING_DISABLED = {"spark.sql.unionOutputPartitioning": "false"}
# Repartition before writing if log files are split into fragments averaging fewer rows than this.
_MIN_FRAGMENT_ROWS = 5_000
_MAX_PASSES = 5
EVENTS = Table(
    "events", {**LANDED_TABLES["log_events"], "month": "string"}, partition_by=["month"]
)


def with_event_month(events: DataFrame) -> DataFrame:
    """Add the event table's `month` partition column: 'yyyy-MM' in UTC, or 'undated'."""
    return events.withColumn("month", coalesce(utc_month("ts"), lit("undated")))


def append_by_file(store: Store, events: DataFrame) -> None:
    """Append events with separate data files per log file, matching the layout of daily loads.

    Rows are shuffled only if writing the input partitions directly would produce tiny files.
    """
    fragments = events.groupBy("source_file", spark_partition_id()).count()
    fragment_count, file_count, row_count = fragments.agg(
        count("*"), count_distinct("source_file"), total("count")
    ).first()
    if fragment_count > file_count and row_count < fragment_count * _MIN_FRAGMENT_ROWS:
        events = events.repartition("source_file")
    store.append_apart(EVENTS, with_event_month(events), col("source_file"))


def compact_partitions(
    store: Store, name: str, sort_column: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions into sorted files of about `target_bytes` and return those rewritten.

    A partition is skipped if its files are sorted, do not overlap, and number at most
    `ceil(4 * partition_bytes / target_bytes)`. Small files inflate the size estimate, so a
    partition may need a second pass. Each pass is one commit.
    """
    original_table = store.definition(name)
    rewritten = set()
    table = original_table.variant(sort_by=(), rebalance=False, timed_by=None)
    store.fold_changes(name)
    for _ in range(_MAX_PASSES):
        if not (
            sizes := _find_partitions_to_compact(
                store.read_files(name), sort_column, target_bytes
            )
        ):
            return sorted(rewritten)
        with store.transaction():
            _rewrite_sorted(store, table, sort_column, sizes, target_bytes)
            store.redeclare(original_table)
        rewritten |= set(sizes)
    raise StoreError(
        f"the files of {name!r} stay too small; does a setting limit their size?"
    )


def _rewrite_sorted(
    store: Store,
    table: Table,
    sort_column: str,
    sizes: dict[str, int],
    target_bytes: int,
) -> None:
    """Rewrite the partitions in `sizes`, sorting large files in chunks to avoid spill."""
    file_counts = {
        partition: max(round(size / target_bytes), 1)
        for partition, size in sizes.items()
    }
    max_file_bytes = max(
        size / file_counts[partition] for partition, size in sizes.items()
    )
    max_chunks_per_file = max(_MAX_PIECES // sum(file_counts.values()), 1)
    chunks_per_file = min(
        math.ceil(max_file_bytes / SORTED_PIECE_BYTES), max_chunks_per_file
    )
    df = store.read_files(table.name).withColumn("_origin", spark_partition_id())
    partition_dfs = (
        df.filter(col("_values") == partition).repartitionByRange(
            file_count * chunks_per_file, sort_column, "_origin"
        )
        for partition, file_count in file_counts.items()
    )
    range_partitioned_df = reduce(DataFrame.union, partition_dfs)
    if chunks_per_file == 1:
        sorted_df = range_partitioned_df.sortWithinPartitions(
            *table.partition_by, sort_column
        )
        store.replace_partitions(table, sorted_df)
        return
    chunked_df = range_partitioned_df.sortWithinPartitions(sort_column).select(
        *table.columns, "_values", spark_partition_id().alias("_piece")
    )
    settings = UNSORTED_WRITES | _UNION_PARTITIONING_DISABLED
    with spooled(chunked_df) as spooled_df, session_settings(store.spark, settings):
        store.replace_partitions(table, _read_sorted_chunks(spooled_df, file_counts))


def _read_sorted_chunks(spooled_df: DataFrame, files: dict[str, int]) -> DataFrame:
    """Read adjacent chunks in order, using one task per output file counted in `files`."""
    file_name = col("_metadata.file_name")
    chunks_by_partition = defaultdict(list)
    chunk_files = spooled_df.select("_values", "_piece", file_name).distinct().collect()
    for partition, _, name in sorted(chunk_files):
        chunks_by_partition[partition].append(spooled_df.filter(file_name == name))
    chunks_by_file = defaultdict(list)
    for partition, chunks in chunks_by_partition.items():
        for index, chunk in enumerate(chunks):
            chunks_by_file[partition, index * files[partition] // len(chunks)].append(
                chunk
            )
    file_dfs = (
        reduce(DataFrame.union, group).coalesce(1) for group in chunks_by_file.values()
    )
    return reduce(DataFrame.union, file_dfs)


def _find_partitions_to_compact(
    rows: DataFrame, sort_column: str, target_bytes: int
) -> dict[str, int]:
    # Sort by a hash of the file path, since the full path would dominate the row size.
    rows = rows.withColumn("_file", xxhash64("_file"))
    sort_key = struct(col(sort_column).alias("value"))
    is_out_of_order = (
        lag(sort_key).over(Window.partitionBy("_file").orderBy("_row")) > sort_key
    )
    file_stats = (
        rows.select("_file", sort_key.alias("value"), is_out_of_order.alias("falls"))
        .groupBy("_file")
        .agg(F.min("value"), F.max("value"), F.max("falls"))
        .toDF("_file", "low", "high", "falls")
        .join(rows.select("_values", "_file", "_bytes").distinct(), "_file")
    )
    range_window = Window.partitionBy("_values").orderBy("low", "high")
    overlaps = lag("high").over(range_window) > col("low")
    partition_stats = (
        file_stats.withColumn("disordered", col("falls") | overlaps)
        .groupBy("_values")
        .agg(
            F.sum("_bytes").alias("size"),
            count("*").alias("files"),
            F.max("disordered"),
        )
        .toDF("values", "size", "files", "disordered")
    )
    has_too_many_files = col("files") > ceil(col("size") * 4 / target_bytes)
    return dict(
        partition_stats.filter(col("disordered") | has_too_many_files)
        .select("values", "size")
        .collect()
    )


def summarize_event_months(store: Store) -> DataFrame:
    """Summarize events by month: row and log file counts, time range, data file count and bytes."""
    df = store.read_files(EVENTS.name)
    event_stats = df.groupBy("month").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
        millis_to_timestamp(F.min("ts")).alias("first_event"),
        millis_to_timestamp(F.max("ts")).alias("last_event"),
    )
    files_by_month = df.select("month", "_file", "_bytes").distinct().groupBy("month")
    file_stats = files_by_month.agg(
        count("*").alias("files"), F.sum("_bytes").alias("bytes")
    )
    return event_stats.join(file_stats, "month")


def erase_users(store: Store, names: Sequence[str], users: DataFrame) -> list[str]:
    """Delete all rows whose `user_id` is in `users` from the named tables, in one commit.

    Only tables and partitions with matching rows are rewritten, and all earlier versions written
    by this process are expired. Returns the replaced folders that remain on disk because other
    runs wrote them. The erasure is complete only once the operator has removed those.
    """
    with spooled(
        users.select("user_id").dropna().distinct()
    ) as user_ids, store.transaction():
        for name in names:
            store.fold_changes(name)
            table, df = store.definition(name), store.read_files(name)
            matched_df = skew_join(df, user_ids, ["user_id"], "left_semi")
            if not (
                affected_partitions := dict(
                    matched_df.select("_partition", "_values").distinct().collect()
                )
            ):
                continue
            affected_df = df.filter(col("_values").isin(*affected_partitions.values()))
            retained_df = skew_join(affected_df, user_ids, ["user_id"], "left_anti")
            if table.partition_by:
                store.replace_partitions(
                    table, retained_df, emptied=affected_partitions
                )
            else:
                store.replace(table, retained_df)
    store.expire(*names, keep_versions=0)
    if stale_folders := store.unused_folders(*names):
        log.warning(
            "erased rows may remain in %d replaced folders of earlier runs",
            len(stale_folders),
        )
    return stale_folders


def get_disk_usage(store: Store, name: str) -> tuple[int, int]:
    """Return the row count and bytes of all Parquet files in a table's folder, even unused ones."""
    if not Folder(store.spark, store.location).exists(name):
        return 0, 0
    folder = f"{store.location}/{name}"
    df = (
        build_recursive_reader(store.spark, "*.parquet")
        .schema("_ int")
        .parquet(escape_glob(folder))
    )
    files = list_files(store.spark, folder, "*.parquet")
    return df.count(), files.agg(total("byte_count")).first()[0]


def get_sort_value_ranges(store: Store, name: str) -> DataFrame:
    """Return the 1-based first and last row positions of each `sort_value` in a sorted table.

    Positions follow the stored row order, with files sorted by path, to show the physical layout.
    """
    df, (sort_column,) = store.read_files(name), store.definition(name).sort_by
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    file_offsets = (
        df.groupBy("_file").count().select("_file", row_offset.alias("before"))
    )
    row_ranges = df.groupBy("_file", sort_column).agg(
        F.min("_row").alias("low"), F.max("_row").alias("high")
    )
    return (
        skew_join(row_ranges, file_offsets, ["_file"])
        .groupBy(col(sort_column).alias("sort_value"))
        .agg(
            F.min(col("before") + col("low") + 1).alias("first_position"),
            F.max(col("before") + col("high") + 1).alias("last_position"),
        )
    )
