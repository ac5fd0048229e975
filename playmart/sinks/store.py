"""A store of named tables under one root directory, with atomic commits.

Spark's overwrite deletes a table before writing it, and its append can expose partial results. So
every write here is a plain Spark write to a new directory, `<table>/load=<id>/`, which becomes
visible only once a manifest lists it. A job that fails at any point leaves the previous versions
readable. Use an `ExportFolder` instead for tables that other tools read from a fixed path.

Replaced data is retained for a number of table versions so that in-flight reads can finish. After
that, data written by this process is deleted, and `unused_folders` lists the rest for manual
cleanup. A store supports one writing job at a time.
"""

import copy
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, regexp_extract, struct, to_json

from playmart.files import Folder, escape_glob
from playmart.functions.text import url_to_path
from playmart.operators.joins import upsert_rows
from playmart.operators.ranking import last_per_key
from playmart.scratch import new_scratch_path
from playmart.session import session_settings, with_settings
from playmart.sinks.manifest import (
    Manifest,
    StoreError,
    read_latest_manifest,
    publish_manifest,
)
from playmart.sinks.retention import load_of, own_loads
from playmart.sinks.table import Table

KEEP_VERSIONS = 2
# `merge_small_loads` compacts a table only when it has more than this many loads.
MAX_LOADS = 8
# Upserted rows stay in a changes table until it exceeds this fraction of the base table's bytes.
_MAX_CHANGED_FRACTION = 0.25
# Lets a task write this many partitions concurrently before falling back to a sort-based write.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


class TableExistsError(StoreError):
    """A write-once table already exists."""


class NoSuchTableError(StoreError, KeyError):
    """The requested table does not exist in the store."""


class TableMismatchError(StoreError, ValueError):
    """Rows cannot be added to a table that was stored with other columns or folders."""


def _changes_table_name(name: str) -> str:
    return f"{name}__changes"


def _changes_table(table: Table) -> Table:
    return Table(
        _changes_table_name(table.name),
        {**table.columns, "change_no": "bigint"},
        table.key,
    )


def _extract_partition_path(folder: str) -> str:
    """Return the partition path, e.g. 'year=1999' for 'songs/load=1/year=1999'."""
    return "/".join(folder.split("/")[2:])


class Store:
    """A transactional collection of tables at one location."""

    def __init__(
        self, spark: SparkSession, location: str, keep_versions: int = KEEP_VERSIONS
    ):
        self.spark = spark
        self.keep_versions = keep_versions
        self._root = Folder(spark, location)
        self.location = self._root.location
        self._own = own_loads(self.location)
        self._committed = Manifest()
        self._pending: Manifest | None = None
        self._lock = threading.RLock()

    @classmethod
    def scratch(
        cls, spark: SparkSession, keep_versions: int = KEEP_VERSIONS
    ) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"), keep_versions)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it raises.

        The block sees its own uncommitted changes. Nested blocks, and threads started inside it,
        join the same transaction.
        """
        if self._pending is not None:
            yield
            return
        self._pending = copy.deepcopy(self._manifest())
        try:
            yield
            if self._pending != self._committed:
                self._commit(self._pending)
        finally:
            self._pending = None

    def _commit(self, manifest: Manifest) -> None:
        manifest.version += 1
        publish_manifest(self._root, manifest)
        previous, self._committed = self._committed, manifest
        for name, folders in previous.folders.items():
            active_folders = manifest.folders.get(name, [])
            if replaced := self._unlisted(
                previous.tables[name], folders, active_folders
            ):
                self._own.retire(name, replaced)
        self.expire(*previous.folders, keep_versions=self.keep_versions)

    def expire(self, *names: str, keep_versions: int) -> None:
        """Delete this process's data for old table versions, except the latest `keep_versions`."""
        for name in (*names, *map(_changes_table_name, names)):
            self._own.expire(self._root, name, keep_versions)

    def _unlisted(
        self, table: Table, folders: list[str], active_folders: list[str]
    ) -> list[str]:
        """Return the whole loads and single partitions in `folders` but not in `active_folders`."""
        active_loads = set(map(load_of, active_folders))
        candidates = set()
        for folder in set(folders) - set(active_folders):
            load = load_of(folder)
            candidates.update(
                self._partition_folders(table, folder)
                if load in active_loads
                else [load]
            )
        return sorted(candidates - set(active_folders) - active_loads)

    def _manifest(self) -> Manifest:
        with self._lock:
            if self._pending is not None:
                return self._pending
            self._committed = read_latest_manifest(self._root, self._committed)
            return self._committed

    @contextmanager
    def _editing(self) -> Iterator[Manifest]:
        with self._lock, self.transaction():
            yield self._pending

    def names(self) -> list[str]:
        """Return the names of the tables in the store."""
        tables = self._manifest().tables
        return sorted(tables.keys() - map(_changes_table_name, tables))

    def definition(self, name: str) -> Table:
        """Return a table's definition as recorded in the manifest."""
        tables = self._manifest().tables
        if name not in tables:
            raise NoSuchTableError(f"no table {name!r} in {self.location}")
        return tables[name]

    def require_same_shape(self, table: Table) -> None:
        """Raise TableMismatchError if the store has an incompatible table with the same name."""
        existing = self._manifest().tables.get(table.name, table)
        if not table.can_share_files_with(existing):
            raise TableMismatchError(
                f"stored table {table.name!r} has other columns or folders"
            )

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories. After an `upsert`, call `fold_changes` first."""
        return [f"{self.location}/{folder}" for folder in self._listed(name)]

    def _listed(self, name: str) -> list[str]:
        return self._manifest().folders.get(name, [])

    def stored_bytes(self, name: str) -> int:
        """Return the total size of the files in a table's `folders`."""
        return self._bytes(self._listed(name))

    def loads(self, name: str) -> list[str]:
        """Return the loads that contain a table's current rows, oldest first."""
        return list(dict.fromkeys(map(load_of, self._listed(name))))

    def unused_folders(self, *names: str) -> list[str]:
        """List unreferenced loads and partitions on disk for the given tables (default: all)."""
        tables, unused = self._manifest().tables, []
        for load in self._root.matching("*/load=*"):
            name = load.partition("/")[0]
            if not names or name in (*names, *map(_changes_table_name, names)):
                unused += self._unlisted(tables.get(name), [load], self._listed(name))
        return [f"{self.location}/{folder}" for folder in unused]

    def read(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """Read a table's current rows, using the store's session unless another is given."""
        with self._lock:
            table = self.definition(name)
            folders = dict(self._manifest().folders)
        base_df = self._scan(table, folders.get(name, []), session=session)
        changes_table = _changes_table(table)
        if changes_table.name not in folders:
            return base_df
        changes_df = self._scan(
            changes_table, folders[changes_table.name], session=session
        )
        latest_df = last_per_key(changes_df, table.key, ["change_no"], table.attributes)
        return upsert_rows(base_df, latest_df, table.key).select(*table.columns)

    def read_load(self, table: Table, load: str) -> DataFrame:
        """Read a single load, identified by the name its write returned."""
        return self._scan(table, [load])

    def read_files(self, name: str) -> DataFrame:
        """Read a table's base Parquet files with file metadata columns.

        Adds `_file` (path), `_bytes` (file size), `_row` (zero-based index in the file),
        `_partition` (partition path) and `_values` (partition values as JSON, usable for pruning).
        """
        table = self.definition(name)
        path = url_to_path("_metadata.file_path")
        partition_pattern = "/".join(["[^/]*"] * len(table.partition_by))
        values = (
            to_json(struct(*table.partition_by)) if table.partition_by else lit("{}")
        )
        metadata = {
            "_file": (path, "string"),
            "_bytes": (col("_metadata.file_size"), "bigint"),
            "_row": (col("_metadata.row_index"), "bigint"),
            "_partition": (
                regexp_extract(path, rf"({partition_pattern})/[^/]*\z", 1),
                "string",
            ),
            "_values": (values, "string"),
        }
        if not self._listed(name):
            return table.variant(
                {key: dtype for key, (_, dtype) in metadata.items()}
            ).empty(self.spark)
        extra_cols = (column.alias(key) for key, (column, _) in metadata.items())
        return self._scan(table, self._listed(name), *extra_cols)

    def _scan(
        self,
        table: Table,
        folders: list[str],
        *extra_cols: Column,
        session: SparkSession | None = None,
    ) -> DataFrame:
        spark = session or self.spark
        if not folders:
            return table.empty(spark)
        reader = table.reader(spark)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.location}/{table.name}")
        paths = [escape_glob(f"{self.location}/{folder}") for folder in folders]
        return reader.load(paths).select(*table.columns, *extra_cols)

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run SQL that refers to the store's tables by name."""
        self.register_views()
        return self.spark.sql(query)

    def mark(self, name: str) -> int | None:
        """Return a progress marker committed with a job's data, e.g. a stream's last batch ID."""
        return self._manifest().marks.get(name)

    def set_mark(self, name: str, value: int) -> None:
        """Set the progress marker returned by `mark`."""
        with self._editing() as manifest:
            manifest.marks[name] = value

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        with self._editing() as manifest:
            for table in tables:
                manifest.tables.setdefault(table.name, table)

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist."""
        with self._editing() as manifest:
            for table in tables:
                for name in (table.name, _changes_table_name(table.name)):
                    manifest.tables.pop(name, None)
                    manifest.folders.pop(name, None)

    def redeclare(self, table: Table) -> None:
        """Create a table, or change its layout or add columns, which are null in existing rows."""
        with self._editing() as manifest:
            existing = manifest.tables.get(table.name, table)
            if not table.can_share_files_with(
                existing.variant({**table.columns, **existing.columns})
            ):
                raise TableMismatchError(
                    f"stored table {table.name!r} has other columns"
                )
            manifest.tables[table.name] = table
            if _changes_table_name(table.name) in manifest.tables:
                self.redeclare(_changes_table(table))

    def reset(self, *tables: Table) -> None:
        """Drop the tables and recreate them empty."""
        with self._editing():
            self.drop(*tables)
            self.create(*tables)

    def append(self, table: Table, rows: DataFrame) -> str:
        """Append rows to a table, creating it if needed, and return the load name."""
        self.require_same_shape(table)
        load = self._write(table, rows)
        with self._editing() as manifest:
            self._list(table, [*manifest.folders.get(table.name, []), load])
        return load

    def append_apart(self, table: Table, rows: DataFrame, load_key: Column) -> None:
        """Append rows in a single pass and commit, with one load per distinct `load_key` string."""
        self.require_same_shape(table)
        staging_table = table.variant(
            {"_apart": "string"}, partition_by=["_apart", *table.partition_by]
        )
        with session_settings(self.spark, UNSORTED_WRITES):
            staging_load = self._write(
                staging_table, rows.withColumn("_apart", md5(load_key))
            )
        folders = self._root.matching(f"{staging_load}/_apart=*")
        loads = [self._own.new_load(table.name) for _ in folders]
        for folder, load in zip(folders, loads):
            self._root.move(folder, load)
        self._root.remove_own(staging_load)
        with self._editing() as manifest:
            self._list(table, [*manifest.folders.get(table.name, []), *loads])

    def replace(self, table: Table, rows: DataFrame) -> str:
        """Overwrite a table with `rows` and return the load name."""
        load = self._write(table, rows)
        with self._editing():
            self.drop(table)
            self._list(table, [load])
        return load

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows`, which must have unique keys, into a table.

        Uses merge-on-read: rows are appended to a changes table and applied at read time. The base
        table is rewritten only once the changes exceed `_MAX_CHANGED_FRACTION` of its size, so the
        amortized cost of an upsert is roughly proportional to its input.
        """
        self.require_same_shape(table)
        changes_table = _changes_table(table)
        with self.transaction():
            if not self._listed(table.name):
                self.replace(table, rows)
                return
            self.set_mark(
                changes_table.name,
                change_no := (self.mark(changes_table.name) or 0) + 1,
            )
            self.append(changes_table, rows.withColumn("change_no", lit(change_no)))
            changes_bytes, base_bytes = (
                self._bytes(self._listed(t.name)) for t in (changes_table, table)
            )
            if changes_bytes > _MAX_CHANGED_FRACTION * base_bytes:
                self.fold_changes(table.name)
            self.merge_small_loads(changes_table.name)

    def fold_changes(self, name: str) -> None:
        """Merge any pending upserts into the base table by rewriting it."""
        if self._listed(_changes_table_name(name)):
            self.replace(self.definition(name), self.read(name))

    def merge_small_loads(self, name: str) -> None:
        """Compact a table's latest loads if it exceeds `MAX_LOADS`, skipping much larger old ones.

        A row is rewritten only when its load grows by a significant factor, which limits write
        amplification.
        """
        if len(loads := self.loads(name)) <= MAX_LOADS:
            return
        active_folders, to_compact, total_bytes = self._listed(name), [], 0
        for index, load in enumerate(reversed(loads)):
            folders = [folder for folder in active_folders if load_of(folder) == load]
            if (load_bytes := self._bytes(folders)) > 2 * total_bytes and index:
                break
            to_compact, total_bytes = folders + to_compact, total_bytes + load_bytes
        if len(set(map(load_of, to_compact))) > 1:
            table = self.definition(name)
            df = self._scan(table, to_compact)
            if table.timed_by:
                compacted_df = df.repartitionByRange(
                    *table.partition_by, table.timed_by, *table.key
                )
            else:
                compacted_df = df.hint("rebalance", *table.partition_by)
            retained_folders = [
                folder for folder in active_folders if folder not in to_compact
            ]
            self._list(table, [*retained_folders, self._write(table, compacted_df)])

    def _bytes(self, folders: list[str]) -> int:
        return sum(map(self._root.size, folders))

    def write_once(self, table: Table, rows: DataFrame) -> str:
        """Write a new table, or raise TableExistsError and leave the existing one intact.

        Files written by another tool count as an existing table. Dropped loads, and uncommitted
        loads from an interrupted job, do not.
        """
        existing_paths = self._root.matching(f"{table.name}/*")
        has_external_files = any(
            not path.startswith(f"{table.name}/load=") for path in existing_paths
        )
        if table.name in self.names() or has_external_files:
            raise TableExistsError(f"table {table.name!r} exists in {self.location}")
        return self.replace(table, rows)

    def replace_partitions(
        self, table: Table, rows: DataFrame, emptied: Collection[str] = ()
    ) -> str:
        """Overwrite only the partitions present in `rows` or listed in `emptied`."""
        if not table.partition_by:
            raise ValueError(f"table {table.name!r} has no partitions")
        self.require_same_shape(table)
        load = self._write(table, rows)
        new_folders = self._partition_folders(table, load)
        replaced_partitions = {*map(_extract_partition_path, new_folders), *emptied}
        with self._editing() as manifest:
            retained_folders = [
                folder
                for active_folder in manifest.folders.get(table.name, [])
                for folder in self._partition_folders(table, active_folder)
                if _extract_partition_path(folder) not in replaced_partitions
            ]
            self._list(table, retained_folders + new_folders)
        return load

    def split(
        self, rows: DataFrame, main_table: Table, side_table: Table, condition: Column
    ) -> None:
        """Overwrite two unpartitioned tables in one pass, routing each row to exactly one of them.

        Rows matching `condition` go to `side_table` and the rest to `main_table`. Each task writes
        to both concurrently, which avoids buffering rows to sort them by table.
        """
        columns = {**main_table.columns, **side_table.columns, "aside": "boolean"}
        combined_table = Table(
            main_table.name, columns, partition_by=["aside"], options=main_table.options
        )
        flagged_df = rows.withColumn("aside", condition.eqNullSafe(True))
        # Scope the setting to this write so that it does not affect concurrent writes.
        load = self._write(combined_table, with_settings(flagged_df, UNSORTED_WRITES))
        side_load = self._own.new_load(side_table.name)
        if self._root.exists(f"{load}/aside=true"):
            self._root.move(f"{load}/aside=true", side_load)
        with self._editing():
            self.drop(main_table, side_table)
            self._list(main_table, self._root.matching(f"{load}/aside=false"))
            self._list(side_table, self._root.matching(side_load))

    def _write(self, table: Table, rows: DataFrame) -> str:
        load = self._own.new_load(table.name)
        table.write(rows, f"{self.location}/{load}")
        return load

    def _list(self, table: Table, folders: list[str]) -> None:
        with self._editing() as manifest:
            manifest.tables[table.name] = table
            manifest.folders[table.name] = folders

    def _partition_folders(self, table: Table, folder: str) -> list[str]:
        if _extract_partition_path(folder):
            return [folder]
        partition_globs = (f"{column}=*" for column in table.partition_by)
        return self._root.matching("/".join([folder, *partition_globs]))
