"""Store guarantees: atomic commits, snapshot reads, and deleting only files it owns."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from playmart import scratch
from playmart.sinks import load_modes
from playmart.sinks.manifest import ConcurrentWriteError
from playmart.sinks.store import Store, TableExistsError
from playmart.sinks.table import Table
from playmart.steps import run_in_parallel, with_retries
from tests.compare import collect_sorted

UNPARTITIONED_TABLE = Table("plain", {"id": "int", "value": "string"}, key=["id"])
PARTITIONED_TABLE = UNPARTITIONED_TABLE.variant(name="foldered", partition_by=["value"])


def table(spark, values: str, columns: str = "id, value"):
    return spark.sql(f"VALUES {values} AS rows({columns})")


def list_data_files(store: Store) -> set[Path]:
    return set(Path(store.location).rglob("*.parquet"))


def test_snapshots_and_files_survive_replace_and_drop(spark, store):
    store.append(UNPARTITIONED_TABLE, table(spark, "(1, 'a')"))
    snapshot_df = store.read("plain")
    files = list_data_files(store)
    store.replace(UNPARTITIONED_TABLE, table(spark, "(2, 'b')"))
    assert collect_sorted(Store(spark, store.location).read("plain")) == [(2, "b")]
    assert len(store.unused_folders()) == 1
    store.drop(UNPARTITIONED_TABLE)
    assert store.names() == [] and len(store.unused_folders()) == 2
    assert collect_sorted(snapshot_df) == [(1, "a")] and files <= list_data_files(store)


def test_transaction_is_atomic_and_isolated(spark, store):
    store.append(UNPARTITIONED_TABLE, table(spark, "(1, 'a')"))
    reader = Store(spark, store.location)
    failing_df = (
        table(spark, "(3, 'c')").repartition(2).withColumn("id", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"), store.transaction():
        store.append(UNPARTITIONED_TABLE, table(spark, "(2, 'b')"))
        assert store.read("plain").count() == 2 and reader.read("plain").count() == 1
        store.append(PARTITIONED_TABLE, failing_df)
    assert store.names() == ["plain"] and collect_sorted(store.read("plain")) == [
        (1, "a")
    ]


def test_later_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction():
        store.create(UNPARTITIONED_TABLE)
        Store(spark, store.location).create(PARTITIONED_TABLE)
    assert store.names() == ["foldered"]


def test_invalid_operations_raise_and_leave_table_unchanged(spark, store):
    df = table(spark, "(1, 'a')")
    store.write_once(UNPARTITIONED_TABLE, df)
    with pytest.raises(TableExistsError):
        store.write_once(UNPARTITIONED_TABLE, df)
    with pytest.raises(ValueError, match="other columns"):
        store.append(UNPARTITIONED_TABLE.variant({"id": "string"}), df)
    with pytest.raises(ValueError, match="unknown load mode"):
        load_modes.load_table(store, UNPARTITIONED_TABLE, df, "merge")
    with pytest.raises(KeyError, match="no table"):
        store.read("other")
    assert collect_sorted(store.read("plain")) == [(1, "a")]


def test_write_once_does_not_overwrite_external_data(spark, store):
    table(spark, "(7, 'theirs')").write.parquet(f"{store.location}/plain")
    with pytest.raises(TableExistsError):
        store.write_once(UNPARTITIONED_TABLE, table(spark, "(1, 'a')"))
    assert collect_sorted(spark.read.parquet(f"{store.location}/plain")) == [
        (7, "theirs")
    ]


def test_new_keys_are_appended_and_compacted(spark, store):
    for values in ("(1, 'a'), (2, NULL)", "(1, 'a'), (2, NULL), (3, 'a')"):
        last_load = load_modes.append_new_keys(
            store, PARTITIONED_TABLE, table(spark, values)
        )
    assert collect_sorted(store.read_load(PARTITIONED_TABLE, last_load)) == [(3, "a")]
    load_modes.compact(store, "foldered")
    assert collect_sorted(store.read("foldered")) == [(1, "a"), (2, None), (3, "a")]
    assert len(store.read("foldered").inputFiles()) == 2


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name] é"))
    store.append(
        PARTITIONED_TABLE, table(spark, "(1, '007'), (2, 'a/b %*'), (3, NULL)")
    )
    store.append(PARTITIONED_TABLE, table(spark, "(4, '007'), (5, NULL)"))
    unaffected_files = {
        path for path in store.read("foldered").inputFiles() if "value=007" in path
    }
    load_modes.merge_partitions(
        store,
        PARTITIONED_TABLE,
        table(spark, "(6, 'a/b %*'), (7, NULL)"),
        lambda existing_df, new_df: existing_df.filter("id <> 3").union(new_df),
    )
    assert collect_sorted(store.read("foldered")) == [
        *((1, "007"), (2, "a/b %*"), (4, "007")),
        *((5, None), (6, "a/b %*"), (7, None)),
    ]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        store.read("foldered").inputFiles()
    )


def test_split_routes_each_row_to_exactly_one_table(spark, store):
    rejects_table = UNPARTITIONED_TABLE.variant(name="aside")
    df = table(spark, "(1, 'a'), (2, 'b'), (3, NULL)")
    store.split(df, UNPARTITIONED_TABLE, rejects_table, col("value") == "b")
    assert collect_sorted(store.read("plain")) == [(1, "a"), (3, None)]
    assert collect_sorted(store.read("aside")) == [(2, "b")]
    assert spark.read.parquet(f"{store.location}/plain").count() == 2
    store.split(df, UNPARTITIONED_TABLE, rejects_table, lit(False))
    assert store.read("plain").count() == 3 and store.read("aside").count() == 0


def test_upsert_and_insert_if_absent_are_idempotent(spark, store):
    first_batch = table(spark, "(1, 'a', 1), (1, NULL, 2)", "id, value, place")
    second_batch = table(spark, "(1, 'c', 0), (2, 'd', 0)", "id, value, place")
    upsert_table = UNPARTITIONED_TABLE.variant(name="latest")
    load_modes.upsert_by_key(store, upsert_table, first_batch, ["place"])
    assert collect_sorted(store.read("latest")) == [(1, None)]
    for batch in (first_batch, second_batch, second_batch):
        load_modes.insert_if_absent(store, UNPARTITIONED_TABLE, batch, ["place"])
        load_modes.upsert_by_key(store, upsert_table, batch, ["place"])
    assert collect_sorted(store.read("plain")) == [(1, "a"), (2, "d")]
    assert collect_sorted(store.read("latest")) == [(1, "c"), (2, "d")]


def test_scratch_store_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Store.scratch(spark).location


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_temp_root("yarn")


def test_step_retries_until_limit_or_non_retryable_error(spark):
    attempts = []

    def flaky_step() -> int:
        attempts.append(1)
        if len(attempts) % 4:
            raise OSError("not yet")
        return len(attempts)

    assert run_in_parallel(spark, with_retries(flaky_step, 3, 0), lambda: "other") == [
        4,
        "other",
    ]
    with pytest.raises(OSError):
        run_in_parallel(spark, with_retries(flaky_step, 2, 0))
    attempts.clear()
    with pytest.raises(OSError):
        with_retries(flaky_step, 3, 0, final=(OSError,))()
    assert len(attempts) == 1
