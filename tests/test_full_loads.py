"""End-to-end tests of the full load jobs: output tables, reruns and failure handling."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from playmart.plans import (
    csv_consolidation,
    hourly_refresh,
    lake_export,
    queries,
    serving,
)
from playmart.plans.star_load import load_star
from playmart.plans.warehouse_load import load_warehouse
from playmart.quality.checks import QualityError
from playmart.quality.inspection import describe_store
from playmart.sinks.store import Store, TableExistsError
from playmart.sources.event_csv import parse_event_csv
from playmart.star.tables import SONGS, STAR_TABLES, USERS
from tests.compare import collect_sorted
from tests.feeds import (
    CSV_HEADER,
    make_csv_line,
    make_landed_df,
    make_log_line,
    to_epoch_millis,
    make_song_file,
)

SUNDAY_TIMESTAMP = datetime(2018, 11, 4, 10, 0, 0, 250_000)
MONDAY_TIMESTAMP = datetime(2018, 12, 31, 23, 0)


@pytest.fixture(scope="module")
def feeds(spark):
    """Return song file and log line DataFrames, each with one deliberately truncated record."""
    songs = [
        make_song_file(song_id="S2"),
        make_song_file(artist_name="Ada & Band", artist_location="Elsewhere"),
        make_song_file(song_id="S2", title="Changed"),
        make_song_file(song_id="S3", duration=None),
        make_song_file()[:20],
        {
            "source_file": "song_data/A/B/C/resent/x.txt",
            "raw_text": make_song_file(song_id="S0"),
        },
    ]
    lines = [
        make_log_line(
            ts=to_epoch_millis(str(MONDAY_TIMESTAMP)),
            first_name="Kimberly",
            level="paid",
            length=200.1,
        ),
        make_log_line(),
        make_log_line(),
        {"source_file": "log_data/2018/11/b.json", "raw_text": make_log_line()},
        make_log_line(page="Home", artist=None, user_id=2),
        make_log_line()[:20],
    ]
    return make_landed_df(spark, "song_files", songs), make_landed_df(
        spark, "log_lines", lines
    )


def test_reset_truncates_only_star_schema_tables(spark, store):
    users = make_landed_df(spark, "stored_users", [{"user_id": 1}])
    store.replace(USERS, users)
    store.replace(USERS.variant(name="archive"), users)
    store.reset(*STAR_TABLES)
    after_first_reset = collect_sorted(describe_store(store))
    store.reset(*STAR_TABLES)
    assert (
        collect_sorted(describe_store(Store(spark, store.location)))
        == after_first_reset
    )
    counts_sql = """
        SELECT (SELECT count(*) FROM time), (SELECT count(*) FROM users), count(*) FROM archive"""
    assert tuple(store.sql(counts_sql).first()) == (0, 0, 1)


def test_reset_reports_declared_schemas(spark, data_root):
    schema_rows = collect_sorted(
        queries.star_schema_reset(spark, f"{data_root}/sf0.001")
    )
    assert len(schema_rows) == 31 and {row[-1] for row in schema_rows} == {0}
    assert ("songplays", "start_time", 2, "timestamp", False, True, 0) in schema_rows
    assert {(t, c) for t, c, _, _, is_key, _, _ in schema_rows if is_key} == {
        (table, f"{table[:-1]}_id")
        for table in ("songplays", "users", "songs", "artists")
    }
    assert [
        c for _, c, _, _, is_key, required, _ in schema_rows if required and not is_key
    ] == [*("name", "start_time", "user_id", "duration", "title")]


def test_star_load_deduplicates_by_key(store, feeds):
    load_star(store, *feeds)
    assert load_star(store, *feeds) == {"song_files": 5, "log_files": 2}
    assert collect_sorted(store.read("songs"), "song_id", "title") == [
        ("S1", "Tide"),
        ("S2", "Tide"),
    ]
    assert collect_sorted(store.read("artists")) == [("A1", "Ada", "Port", 1.5, -2.5)]
    assert collect_sorted(store.read("users")) == [(1, "Kim", "Roe", "F", "paid")]
    assert collect_sorted(store.read("time")) == [
        *[(SUNDAY_TIMESTAMP, 10, 4, 44, 11, 2018, 6)] * 2,
        (MONDAY_TIMESTAMP, 23, 31, 1, 12, 2018, 0),
    ]
    assert collect_sorted(store.read("songplays"), "songplay_id", "song_id") == [
        (1, "S1"),
        (2, "S1"),
    ]
    assert collect_sorted(store.read("json_quarantine"), "feed", "reason") == [
        *(("log", "not_json"), ("song", "incomplete"), ("song", "not_json"))
    ]


def test_warehouse_load_keeps_distinct_rows(store, feeds):
    load_warehouse(store, *feeds)
    load_warehouse(store, *feeds)
    assert collect_sorted(store.read("songplays"), "songplay_id", "start_time") == list(
        enumerate([SUNDAY_TIMESTAMP] * 3 + [MONDAY_TIMESTAMP] * 3)
    )
    levels = collect_sorted(store.read("users"), "user_id", "level")
    assert levels == [(1, "free"), (1, "paid"), (2, "free")]
    assert collect_sorted(store.read("songs"), "song_id") == [
        ("S0",),
        ("S1",),
        ("S2",),
        ("S2",),
    ]
    assert collect_sorted(store.read("artists")) == [
        ("A1", "Ada", "Town, QB", 2.0, -3.0)
    ]
    assert collect_sorted(store.read("time"), "start_time", "weekday") == [
        (SUNDAY_TIMESTAMP, 0),
        (MONDAY_TIMESTAMP, 1),
    ]
    sort_keys = [
        store.definition(name).sort_by for name in ("users", "songs", "artists", "time")
    ]
    assert sort_keys == [["first_name"], ["title"], ["name"], ["start_time"]]
    for staging_table in ("staging_events", "staging_songs"):
        assert (
            store.read(staging_table).count(),
            store.read(f"{staging_table}_rejects").count(),
        ) == (5, 1)


def test_refresh_retries_step_without_duplicating_rows(store, feeds, monkeypatch):
    original_write, failures = store._write, []

    def flaky_write(table, *args):
        load = original_write(table, *args)
        if table.name == "songplays" and len(failures) < 3:
            failures.append(load)
            raise OSError("lost after writing")
        return load

    monkeypatch.setattr(store, "_write", flaky_write)
    hourly_refresh.refresh_star(store, *feeds, retry_delay_seconds=0)
    assert len(failures) == 3 and store.read("songplays").count() == 8
    assert collect_sorted(store.read("time"), "start_time", "month", "weekday") == [
        *[(SUNDAY_TIMESTAMP.replace(microsecond=0), "11", "0")] * 6,
        *[(MONDAY_TIMESTAMP, "12", "1")] * 2,
    ]
    assert [store.read(name).count() for name in ("users", "songs", "artists")] == [
        2,
        5,
        2,
    ]


def test_refresh_preserves_previous_version_when_quality_checks_fail(store, feeds):
    songs, lines = feeds
    hourly_refresh.refresh_star(store, songs, lines)
    with pytest.raises(QualityError, match="users_present"):
        hourly_refresh.refresh_star(store, songs, lines.filter("line_no > 4"))
    assert store.read("songplays").count() == 8


def test_refresh_expires_old_versions_and_preserves_unmanaged_files(
    spark, tmp_path, feeds
):
    store = Store(spark, str(tmp_path), keep_versions=1)
    unmanaged_file = tmp_path / "songplays" / "load=theirs" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not written by the store")
    for _ in range(5):
        hourly_refresh.refresh_star(store, *feeds)
    assert [len(list(tmp_path.glob(f"{name}/load=2*"))) for name in store.names()] == [
        2
    ] * 9
    assert unmanaged_file.exists() and store.read("songplays").count() == 8


def read_exported_table(lake, name: str):
    """Read an exported table directly from Parquet, as an external consumer would."""
    return lake.spark.read.parquet(f"{lake.location}/{name}")


def test_lake_export_overwrites_songs_and_fails_if_artists_exist(lake, feeds):
    songs, _ = feeds
    lake_export.export_songs(lake, songs)
    with pytest.raises(lake_export.ExportError) as exc_info:
        lake_export.export_songs(lake, songs.limit(1), artist_folders=True)
    assert {name: type(e) for name, e in exc_info.value.failures.items()} == {
        "artists": TableExistsError
    }
    assert (
        read_exported_table(lake, "songs").count(),
        read_exported_table(lake, "artists").count(),
    ) == (1, 4)
    assert set(read_exported_table(lake, "songs").columns) == set(SONGS.columns)
    assert (
        "/songs/year=1999/artist_id=A1/"
        in read_exported_table(lake, "songs").inputFiles()[0]
    )


def test_lake_export_overwrites_time_and_plays_and_fails_if_users_exist(lake, feeds):
    songs, lines = feeds
    lake_export.export_logs(lake, songs, lines)
    with pytest.raises(lake_export.ExportError, match="users"):
        lake_export.export_logs(lake, songs, lines.filter("line_no < 3"))
    assert (
        read_exported_table(lake, "users").count() == 4
        and read_exported_table(lake, "songplays").count() == 6
    )
    assert collect_sorted(
        read_exported_table(lake, "time"), "start_time", "weekday"
    ) == [(SUNDAY_TIMESTAMP, 1), (MONDAY_TIMESTAMP, 2)]
    for name in ("time", "songplays"):
        files = read_exported_table(lake, name).inputFiles()
        assert any(f"/{name}/year=2018/month=12/" in path for path in files)
    assert lake_export.publish_lake(lake, songs, lines.filter("line_no = 2")) == [
        "users"
    ]
    assert collect_sorted(read_exported_table(lake, "time"), "month") == [(11,)]


def test_failed_export_preserves_previous_export(spark, lake):
    users = make_landed_df(spark, "stored_users", [{"user_id": 1}])
    lake.replace(USERS, users)
    with pytest.raises(Exception, match="lost"):
        lake.replace(
            USERS, users.repartition(2).withColumn("level", raise_error("lost"))
        )
    assert collect_sorted(read_exported_table(lake, "users"), "user_id") == [(1,)]


def parse_csv_lines(spark, *lines: str):
    return parse_event_csv(
        make_landed_df(spark, "event_csv_lines", [CSV_HEADER, *lines])
    )


def test_consolidated_csv_quotes_all_fields_and_preserves_special_characters(
    spark, lake
):
    title = ' a "b",\r\nc\\ null '
    records = parse_csv_lines(
        spark, make_csv_line(song=title, gender=None), make_csv_line(artist=None), "a,b"
    )
    csv_consolidation.consolidate_events(lake, records)
    report = csv_consolidation.consolidate_events(lake, records)
    assert report == {"files_read": 1, "records_read": 3, "records_written": 1}
    assert collect_sorted(
        csv_consolidation.read_consolidated(lake), "song", "gender"
    ) == [(title, None)]
    output_dir = f"{lake.location}/consolidated_events"
    csv_text = max(
        (path.read_bytes().decode() for path in Path(output_dir).glob("*.csv")), key=len
    )
    assert csv_text.startswith('"artist","firstName","gender","itemInSession",')
    assert '\n"Ada","Kim","","0","Roe","200.4",' in csv_text
    assert collect_sorted(
        read_exported_table(lake, "consolidated_events_rejects"), "raw_text"
    ) == [("a,b",)]


def test_serving_lookups_return_latest_write_per_key(spark, store):
    records = parse_csv_lines(
        spark,
        make_csv_line(song="First"),
        make_csv_line(user_id=5, session_id=2, first_name="Lee"),
        make_csv_line(item_in_session=1, song="Next"),
        make_csv_line(),
        make_csv_line(session_id="#VALUE!", first_name=None),
    )
    serving.rebuild_serving_tables(store, records, buckets=3)
    serving.load_serving_tables(store, records, serving.SERVING_TABLES)
    result_df = serving.run_point_lookups(store, serving.Questions(1, 0, 1, 1, "Tide"))
    assert collect_sorted(
        result_df, "question", "position", "song", "length", "first_name"
    ) == [
        (1, 1, "Tide", Decimal("200.4"), None),
        (2, 1, "Tide", None, "Kim"),
        (2, 2, "Next", None, "Kim"),
        (3, 1, None, None, None),
        (3, 2, None, None, "Lee"),
    ]
    assert collect_sorted(store.read("session_items_rejects"), "line_no", "reason") == [
        (6, "no_key")
    ]
    serving.drop_serving_tables(store)
    assert store.names() == []
