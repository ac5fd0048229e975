"""Load modes for stored tables, equivalent to SQL INSERT and MERGE.

Each load is a single commit, and all modes except a plain append are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
)

from playmart.functions.clock import HOUR
from playmart.functions.columns import floor_div
from playmart.operators.joins import unseen
from playmart.operators.ranking import first_per_key, last_per_key
from playmart.scratch import spooled
from playmart.sinks.store import Store
from playmart.sinks.table import Table

_MAX_HOURS = 10_000
_MAX_TIME_RANGES = 16


def load_table(
    store: Store, table: Table, rows: DataFrame, mode: str = "append"
) -> None:
    """Append `rows` to the table in 'append' mode, or overwrite it in 'truncate' mode."""
    writers = {"append": store.append, "truncate": store.replace}
    if mode not in writers:
        raise ValueError(
            f"unknown load mode {mode!r}; expected one of {sorted(writers)}"
        )
    writers[mode](table, rows)


def read_or_empty(store: Store, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        store.read(table.name)
        if table.name in store.names()
        else table.empty(store.spark)
    )


def build_partition_filter(table: Table, rows: DataFrame) -> Column:
    """Build a predicate that prunes a scan of `table` to the partitions present in `rows`.

    This scans `rows` and collects one value per partition to the driver.
    """
    partition_key = to_json(struct(*table.partition_by))
    affected_partitions = (
        rows.select(*table.partition_by).distinct().select(partition_key).collect()
    )
    return partition_key.isin([value for (value,) in affected_partitions])


@contextmanager
def _prepare_merge_inputs(
    store: Store, table: Table, rows: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield existing rows in the affected partitions and the incoming `rows`, computed only once."""
    store.require_same_shape(table)
    if not store.folders(table.name):
        yield table.empty(store.spark), table.conform(rows)
        return
    with spooled(table.conform(rows)) as incoming:
        yield store.read(table.name).filter(
            build_partition_filter(table, incoming)
        ), incoming


def build_time_range_filter(table: Table, rows: DataFrame) -> Column:
    """Build a predicate that lets a scan of `table` skip row groups outside the hours in `rows`.

    The number of ranges is capped, so pruning is less effective for widely scattered timestamps.
    """
    time_col = col(table.timed_by)
    is_timestamp = table.columns[table.timed_by] == "timestamp"
    millis = unix_millis(time_col) if is_timestamp else time_col
    by_hour = rows.filter(time_col.isNotNull()).groupBy(floor_div(millis, HOUR))
    ranges = sorted(
        row[1:]
        for row in by_hour.agg(F.min(millis), F.max(millis)).take(_MAX_HOURS + 1)
    )
    if len(ranges) > _MAX_HOURS:
        return lit(True)
    splits_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    predicate = time_col.isNull()
    to_time = timestamp_millis if is_timestamp else lit
    for start, end in pairwise(
        sorted({0, *splits_by_gap[:_MAX_TIME_RANGES], len(ranges)})
    ):
        predicate |= time_col.between(
            to_time(lit(ranges[start][0])), to_time(lit(ranges[end - 1][1]))
        )
    return predicate


def append_new_keys(store: Store, table: Table, rows: DataFrame) -> str:
    """Append rows whose keys are not yet in a partitioned table. `rows` must be unique by key.

    A key must always map to the same partition, since only the partitions present in `rows` are
    scanned. Returns the load name, which can be used to read the inserted rows.
    """
    with _prepare_merge_inputs(store, table, rows) as (existing, incoming):
        if table.timed_by and store.loads(table.name):
            existing = existing.filter(build_time_range_filter(table, incoming))
        return store.append(table, unseen(incoming, existing, table.key))


def insert_if_absent(
    store: Store, table: Table, rows: DataFrame, order: Sequence[str]
) -> str:
    """Insert the first row by `order` for each new key, leaving existing rows unchanged."""
    deduped = first_per_key(rows, table.key, order, table.attributes)
    return store.append(
        table, deduped.join(read_or_empty(store, table), list(table.key), "left_anti")
    )


def upsert_by_key(
    store: Store, table: Table, rows: DataFrame, order: Sequence[str]
) -> None:
    """Upsert the last row by `order` for each key."""
    store.upsert(table, last_per_key(rows, table.key, order, table.attributes))


def merge_partitions(
    store: Store,
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> str:
    """Overwrite the partitions present in `rows` with `merge_fn(existing, incoming)`.

    No other partition is read or written. Returns the name of the load containing the merged rows.
    """
    with _prepare_merge_inputs(store, table, rows) as (existing, incoming):
        return store.replace_partitions(table, merge_fn(existing, incoming))


def compact(store: Store, table_name: str) -> None:
    """Compact a table's small files by rewriting it as a single load of well-sized files."""
    table = store.definition(table_name)
    rows = store.read(table_name)
    store.replace(
        table, rows if table.sort_by else rows.hint("rebalance", *table.partition_by)
    )
