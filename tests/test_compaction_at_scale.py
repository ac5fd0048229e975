"""Tests for appending and compacting events without unnecessary shuffles."""

from playmart.plans import upkeep
from playmart.session import session_settings
from playmart.sinks.table import Table
from tests.compare import NO_BROADCASTS, collect_sorted
from tests.feeds import make_event, make_landed_df, to_epoch_millis


def create_log_df(spark, num_rows: int, source_file_expr: str):
    varying_df = spark.range(num_rows, numPartitions=3).selectExpr(
        f"{to_epoch_millis('2018-11-05')} + id * 7919 % {num_rows} AS ts",
        f"{source_file_expr} AS source_file",
    )
    template_df = make_landed_df(spark, "log_events", [make_event()]).drop(
        *varying_df.columns
    )
    return varying_df.crossJoin(template_df.hint("broadcast")).localCheckpoint()


def test_whole_log_files_are_appended_without_shuffle(
    spark, store, monkeypatch, capsys
):
    original_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda *args: args[1].explain() or original_write(*args)
    )
    with session_settings(spark, NO_BROADCASTS):
        upkeep.append_by_file(store, create_log_df(spark, 600, "string(id DIV 100)"))
    assert "Exchange" not in capsys.readouterr().out
    counts_df = store.read_files("events").groupBy("_file", "source_file").count()
    assert (
        collect_sorted(counts_df, "count")
        == [(100,)] * len(set(collect_sorted(counts_df, "_file")))
        == [(100,)] * 6
    )


def test_compaction_with_chunked_sort_writes_complete_sorted_files(
    spark, store, monkeypatch
):
    upkeep.append_by_file(store, create_log_df(spark, 6000, "string(id % 4)"))
    rows_before = collect_sorted(store.read("events"))
    month_stats = upkeep.summarize_event_months(store).first()
    assert month_stats["files"] == 4
    monkeypatch.setattr(upkeep, "SORTED_PIECE_BYTES", month_stats["bytes"] // 7)
    assert upkeep.compact_partitions(store, "events", "ts", month_stats["bytes"] // 2)
    compacted_rows = collect_sorted(store.read_files("events"), "_file", "_row", "ts")
    assert [ts for *_, ts in compacted_rows] == sorted(ts for *_, ts in compacted_rows)
    assert (
        len({file for file, *_ in compacted_rows}) == 2
        and collect_sorted(store.read("events")) == rows_before
    )
