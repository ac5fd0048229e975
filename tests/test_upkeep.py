"""Table maintenance: incremental loads, small batches, compaction, user erasure and disk usage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, to_json

from playmart.files import Folder
from playmart.functions.clock import HOUR
from playmart.plans import log_archive, upkeep
from playmart.plans.incremental_load import load_incremental_batch
from playmart.plans.landing import land_feeds
from playmart.quality.accounting import reconcile_row_counts
from playmart.sinks import load_modes
from playmart.sinks.retention import own_loads
from playmart.sinks.store import MAX_LOADS, Store
from playmart.sinks.table import Table
from playmart.sources.landed import read_landed
from playmart.streaming import queries as streams
from tests.compare import collect_sorted
from tests.feeds import (
    LOG_FILE,
    make_event,
    make_landed_df,
    make_log_line,
    to_epoch_millis,
    song,
)
from tests.test_streams import write_input_file

KEYED_TABLE = Table("keyed", {"id": "bigint", "value": "string"}, key=["id"])
MONTHS = [to_epoch_millis("2018-11-05"), to_epoch_millis("2018-12-05"), None]


def count_rows_by_file(location) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(location).rglob("*.parquet")
    }


def create_events_df(spark, *users_by_month: tuple):
    rows = [
        make_event(ts=ts, user_id=user)
        for ts, users in zip(MONTHS, users_by_month)
        for user in users
    ]
    return upkeep.with_event_month(make_landed_df(spark, "log_events", rows))


def test_small_upserts_have_bounded_write_amplification_and_file_count(spark, store):
    store.upsert(
        KEYED_TABLE, spark.range(20_000).withColumn("value", expr("md5(string(id))"))
    )
    prev_counts = count_rows_by_file(store.location)
    initial_file_count = len(prev_counts)
    for batch_id in range(20):
        updates_df = spark.range(batch_id % 3, 3, numPartitions=1).withColumn(
            "value", lit(batch_id)
        )
        store.upsert(KEYED_TABLE, updates_df)
        counts = count_rows_by_file(store.location)
        assert sum(counts[path] for path in counts.keys() - prev_counts) <= 3 * (
            batch_id + 2
        )
        assert len(store.read("keyed").inputFiles()) <= initial_file_count + MAX_LOADS
        prev_counts = counts
    assert collect_sorted(store.read("keyed").filter("id < 3")) == [
        (0, "18"),
        (1, "19"),
        (2, "19"),
    ]
    store.fold_changes("keyed")
    assert store.names() == ["keyed"] and store.read_files("keyed").count() == 20_000


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_users_upsert,
        streams.stream_event_dedup,
        streams.stream_listening_sessions,
        streams.stream_late_catalog_match,
    ],
    ids=lambda stream: stream.__name__,
)
def test_small_batch_writes_only_changed_rows(spark, tmp_path, stream):
    location, prev_counts = tmp_path / "store", {}
    write_input_file(tmp_path, "stored_users", [])
    for ids in (range(10_000), [5], [10_001]):
        plays = [
            make_event(user_id=i, song=f"t{i}", ts=MONTHS[0] + len(ids)) for i in ids
        ]
        write_input_file(
            tmp_path,
            "log_events",
            [{**play, "source_file": f"f{ids[0]}"} for play in plays],
        )
        records = [song(title=f"t{i}") for i in ids if i != 5 or prev_counts]
        write_input_file(tmp_path, "song_records", records)
        stream(spark, str(tmp_path), str(location))
        counts = count_rows_by_file(location)
        assert (
            not prev_counts
            or sum(counts[path] for path in counts.keys() - prev_counts) <= 3
        )
        prev_counts = counts


def test_time_range_filter_matches_only_batch_time_ranges(spark):
    timed_table = Table("timed", {"ts": "bigint"}, timed_by="ts")
    batch = spark.sql(f"VALUES ({3 * HOUR}L), ({90 * HOUR}L), (NULL) AS rows(ts)")
    existing_df = (
        spark.range(100).select((col("id") * HOUR).alias("ts")).union(batch).distinct()
    )
    assert collect_sorted(
        existing_df.filter(load_modes.build_time_range_filter(timed_table, batch))
    ) == collect_sorted(batch)


def test_compaction_sorts_partition_and_is_idempotent(spark, store):
    rows = [
        make_event(ts=MONTHS[0] + n * 7919 % 6000, song=f"{n**7}") for n in range(6000)
    ]
    events = [{**row, "source_file": f"f{n % 9}"} for n, row in enumerate(rows)]
    upkeep.append_by_file(
        store, make_landed_df(spark, "log_events", [*events, make_event(ts=MONTHS[1])])
    )
    before = collect_sorted(store.read("events"))
    assert upkeep.compact_partitions(store, "events", "ts", 80_000) == [
        '{"month":"2018-11"}'
    ]
    assert upkeep.compact_partitions(store, "events", "ts", 80_000) == []
    compacted_rows = collect_sorted(
        store.read_files("events").filter("month = '2018-11'"), "_file", "_row", "ts"
    )
    assert [ts for *_, ts in compacted_rows] == sorted(row["ts"] for row in rows)
    assert (
        1 < len({file for file, *_ in compacted_rows}) < 9
        and collect_sorted(store.read("events")) == before
    )


def test_erasure_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, store, monkeypatch
):
    store.replace(upkeep.EVENTS, create_events_df(spark, (1,), (1,)))
    store.replace(upkeep.EVENTS, create_events_df(spark, (1, 2, None), (2,), (1,)))
    unaffected_files = {
        path for path in store.read("events").inputFiles() if "2018-12" in path
    }
    users_to_erase = spark.range(1, 2).toDF("user_id")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "remove_own", lambda *_: 1 / 0)
        upkeep.erase_users(store, ["events"], users_to_erase)
    assert upkeep.erase_users(store, ["events"], users_to_erase) == []
    on_disk_df = spark.read.parquet(*map(str, count_rows_by_file(store.location)))
    assert collect_sorted(on_disk_df, "user_id") == [(None,), (2,), (2,)]
    assert unaffected_files < set(store.read("events").inputFiles())


def test_erasure_reports_files_from_previous_run_without_deleting_them(spark, store):
    store.replace(upkeep.EVENTS, create_events_df(spark, (1, 2), (2,)))
    files = count_rows_by_file(store.location)
    own_loads.cache_clear()
    reopened_store = Store(spark, store.location, keep_versions=0)
    (remaining_path,) = upkeep.erase_users(
        reopened_store, ["events"], spark.range(1, 2).toDF("user_id")
    )
    assert remaining_path.endswith("/month=2018-11") and all(
        path.exists() for path in files
    )
    assert collect_sorted(reopened_store.read("events"), "user_id") == [(2,), (2,)]


def test_incremental_load_is_idempotent_and_late_batch_keeps_latest_level(spark, store):
    records = make_landed_df(spark, "song_records", [song(), song(title=None)])
    newer_events = [make_event(ts=2000, level="paid")]
    late_events = [make_event(ts=1000), make_event(user_id=2)]
    first_counts = load_incremental_batch(
        store, 1, make_landed_df(spark, "log_events", newer_events), records
    )
    assert first_counts == dict.fromkeys(
        ["songs", "artists", "songplays", "users", "time"], 1
    )
    second_counts = load_incremental_batch(
        store, 2, make_landed_df(spark, "log_events", late_events), records
    )
    rerun_counts = load_incremental_batch(
        store, 2, make_landed_df(spark, "log_events", late_events), records
    )
    assert (
        second_counts["songs"],
        second_counts["songplays"],
        second_counts["users"],
        rerun_counts,
    ) == (0, 2, 1, {})
    assert collect_sorted(store.read("users"), "user_id", "level") == [
        (1, "paid"),
        (2, "free"),
    ]
    assert collect_sorted(store.read("songplays"), "songplay_id") == [(1,), (2,), (3,)]
    assert store.read("songs_rejects").count() == 1


def test_archive_schema_evolves_with_new_keys_and_types(spark, store):
    evolved_line = '{"a": {"b": [1, "x"]}, "A": true, "odd key`": null, "TS": 2}'
    # The second line is deliberately truncated.
    lines = make_landed_df(spark, "log_lines", ['{"ts": 1, "a": 5}', "{", evolved_line])
    first_changes = log_archive.archive_lines(store, lines.filter("line_no < 3"))
    assert first_changes == {"added_columns": ["a"], "retyped": []}
    files = set(store.read("log_archive").inputFiles())
    second_changes, rerun_changes = (
        log_archive.archive_lines(store, lines) for _ in range(2)
    )
    assert second_changes == {
        "added_columns": ["A_", "TS_", "odd_key_"],
        "retyped": ["a"],
    }
    assert rerun_changes == {"added_columns": [], "retyped": []}
    archive = store.read("log_archive")
    values = archive.select(
        "line_no", *map(to_json, log_archive.get_archive_columns(store, "a", "A"))
    )
    assert collect_sorted(values) == [(1, "5", None), (3, '{"b":[1,"x"]}', "true")]
    assert (
        files < set(archive.inputFiles())
        and store.read("log_archive_rejects").count() == 1
    )


def test_landing_resumes_partially_ingested_file(spark, tmp_path):
    lines = [make_log_line(user_id=user) for user in (1, 2, 3)]
    (tmp_path / LOG_FILE).parent.mkdir(parents=True)
    (tmp_path / LOG_FILE).write_text("\n".join(lines))
    write_input_file(tmp_path, "log_lines", lines[:1])
    land_feeds(spark, str(tmp_path), str(tmp_path))
    for name in ("log_lines", "log_events"):
        assert collect_sorted(read_landed(spark, str(tmp_path), name), "line_no") == [
            (1,),
            (2,),
            (3,),
        ]


@pytest.mark.parametrize("strict, stored", [(False, 1), (True, 0)])
def test_row_counts_reconcile_under_both_match_rules(spark, strict, stored):
    records = make_landed_df(spark, "song_records", [song(title="Defining"), song()])
    reconciliation = reconcile_row_counts(
        make_landed_df(spark, "log_events", [make_event()]), records, strict
    )
    assert collect_sorted(reconciliation, "stored", "unmatched") == [
        (stored, 1 - stored)
    ]
