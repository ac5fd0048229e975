"""End-to-end tests for the CLI commands, run on real directories of raw files."""

import json

import pytest

from playmart.cli import main
from playmart.plans import expected_sql, queries
from playmart.plans.csv_consolidation import read_consolidated
from playmart.plans.lake_export import SONGPLAYS_BY_MONTH
from playmart.sources.expected_sql import EVENT_COLUMNS, READABLE_LOG, READABLE_SONGS
from playmart.sources.landed import read_landed
from playmart.streaming.expected_sql import LIVE_USERS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    run_duckdb_query,
)
from tests.feeds import (
    make_event,
    make_log_line,
    song,
    make_song_file,
    write_landed,
    write_raw_files,
)


@pytest.fixture(scope="module")
def landed(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def raw(tmp_path_factory, landed) -> str:
    raw_dir = tmp_path_factory.mktemp("raw")
    for table_name in ("log_lines", "song_files", "event_csv_lines"):
        write_raw_files(raw_dir, f"{landed}/{table_name}.parquet")
    return str(raw_dir)


@pytest.mark.parametrize(
    "command, expected, ignored",
    [
        ("load-star", expected_sql.STRICT_SONGPLAYS_WITHOUT_IDS, ["songplay_id"]),
        ("load-warehouse", expected_sql.WAREHOUSE_SONGPLAYS, []),
        ("refresh", expected_sql.HASH_KEYED_SONGPLAYS, []),
    ],
    ids=["star", "warehouse", "refresh"],
)
def test_loads_star_schema_from_raw_directories(
    store, raw, landed, command, expected, ignored
):
    assert main([command, f"{raw}/song_data", f"{raw}/log_data", store.location]) == 0
    assert_matches_sql(store.read("songplays").drop(*ignored), expected, landed)
    assert main(["check", store.location]) == 0


def test_lake_export_exits_nonzero_on_rejected_table_write(spark, lake, raw, landed):
    assert main(["export-logs", raw, lake.location]) == 0
    assert [main(["export-songs", raw, lake.location]) for _ in range(2)] == [0, 1]
    assert main(["publish", raw, lake.location]) == 0
    songplays_df = lake.read(SONGPLAYS_BY_MONTH).drop("songplay_id")
    assert_matches_sql(songplays_df, expected_sql.LAKE_SONGPLAYS_WITHOUT_IDS, landed)


def test_empty_and_hidden_files_are_counted_and_quarantined(store, tmp_path, capsys):
    song_dir = tmp_path / "song_data"
    log_dir = tmp_path / "log_data"
    song_files = {
        "A/a.json": make_song_file(),
        "A/e m.json": "",
        "A/_b.json": make_song_file(),
        "_SUCCESS": "",
    }
    (song_dir / "A").mkdir(parents=True)
    log_dir.mkdir()
    for name, text in song_files.items():
        (song_dir / name).write_text(text)
    for name in ("day.json", ".night.json"):
        (log_dir / name).write_text(make_log_line())
    assert main(["load-star", str(song_dir), str(log_dir), store.location]) == 0
    assert json.loads(capsys.readouterr().out) == {"song_files": 3, "log_files": 2}
    assert collect_sorted(store.read("json_quarantine"), "source_file", "reason") == [
        ("log_data/.night.json", "hidden"),
        ("song_data/A/_b.json", "hidden"),
        ("song_data/A/e m.json", "blank"),
    ]


def test_adds_and_inspects_delivery_then_erases_user(store, raw, landed, tmp_path):
    assert main(["add-delivery", "1", landed, store.location]) == 0
    assert main(["archive", f"{raw}/log_data", store.location]) == 0
    assert main(["resolved", store.location]) == 0
    user_id = store.read("songplays").first()["user_id"]
    (tmp_path / "ids.txt").write_text(f"{user_id}\n")
    assert main(["erase", str(tmp_path / "ids.txt"), store.location]) == 0
    assert store.read("songplays").filter(f"user_id = {user_id}").isEmpty()


def test_consolidates_and_serves_csv_directory(
    spark, store, lake, raw, landed, tmp_path, capsys
):
    assert main(["consolidate", f"{raw}/event_data", lake.location]) == 0
    expected_rows = run_duckdb_query(expected_sql.CONSOLIDATED_EVENTS, landed)
    assert json.loads(capsys.readouterr().out)["records_written"] == len(expected_rows)
    assert_matches_sql(
        read_consolidated(lake), expected_sql.CONSOLIDATED_EVENTS, landed
    )
    output_path = str(tmp_path / "answers")
    assert (
        main(["--output", output_path, "serve", f"{raw}/event_data", store.location])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), expected_sql.DEFAULT_LOOKUP_RESULTS, landed
    )
    commands = ("look-up", "drop-serving", "look-up")
    assert [main([command, store.location]) for command in commands] == [0, 0, 1]


def test_land_is_idempotent(spark, raw, landed, tmp_path):
    for _ in range(2):
        assert main(["land", raw, str(tmp_path)]) == 0
    events_df = read_landed(spark, str(tmp_path), "log_events").drop("landed_at")
    events_sql = f"SELECT source_file, line_no, {EVENT_COLUMNS} FROM {READABLE_LOG}"
    assert_matches_sql(events_df, events_sql, landed)
    songs_df = read_landed(spark, str(tmp_path), "song_records").select(
        "source_file", "title"
    )
    assert_matches_sql(
        songs_df, f"SELECT source_file, title FROM {READABLE_SONGS}", landed
    )
    staged_df = queries.stage_event_csv(spark, str(tmp_path))
    assert_matches_sql(staged_df, expected_sql.STAGED_CSV_EVENTS, landed)


def test_land_fails_when_source_root_has_no_feeds(spark, tmp_path):
    assert main(["land", str(tmp_path / "mistyped"), str(tmp_path / "landed")]) == 1
    assert not (tmp_path / "landed").exists()


def test_land_and_streaming_commands_ingest_new_files(spark, store, tmp_path):
    song_dir = tmp_path / "song_data"
    log_dir = tmp_path / "log_data"
    data_dir = str(tmp_path / "landed")
    song_dir.mkdir()
    log_dir.mkdir()
    (song_dir / "one.json").write_text(make_song_file())
    for user_id in (1, 2):
        (log_dir / f"{user_id}.json").write_text(make_log_line(user_id=user_id))
        assert main(["land", str(tmp_path), data_dir]) == 0
        assert main(["catch-up", "stream_users_upsert", data_dir, store.location]) == 0
        assert main(["follow-logs", str(song_dir), str(log_dir), store.location]) == 0
    assert_matches_sql(
        store.read("users").drop("names_from", "level_from"), LIVE_USERS, data_dir
    )
    assert collect_sorted(store.read("songplays"), "user_id") == [(1,), (2,)]


def test_star_schema_can_be_loaded_table_by_table(spark, store, landed, tmp_path):
    for command in ("merge-catalog", "upsert-users", "append-plays"):
        assert main([command, landed, store.location]) == 0
    assert_matches_sql(store.read("songplays"), expected_sql.SERIAL_SONGPLAYS, landed)
    report_path = str(tmp_path / "report")
    assert (
        main(["--output", report_path, "report", "songs_per_user", store.location]) == 0
    )
    user_ids = {
        user_id for (user_id,) in collect_sorted(store.read("users"), "user_id")
    }
    counts_sql = (
        f"SELECT user_id, count(*) FROM ({expected_sql.SERIAL_SONGPLAYS}) GROUP BY 1"
    )
    assert_same_rows(
        collect_sorted(spark.read.parquet(report_path), "user_id", "count_songs"),
        [
            (user_id, count)
            for user_id, count in run_duckdb_query(counts_sql, landed)
            if user_id in user_ids
        ],
    )


def test_load_fails_on_fact_table_schema_mismatch(store, landed, caplog):
    assert main(["resume", "--commits", "1", landed, store.location]) == 0
    count_before = store.read("songplays").count()
    assert main(["backfill", landed, store.location]) == 1
    assert (
        "other columns" in caplog.text
        and store.read("songplays").count() == count_before
    )


def test_late_arriving_song_repairs_fact_table(store, tmp_path_factory):
    events_dir = write_landed(
        tmp_path_factory.mktemp("first"), log_events=[make_event()]
    )
    late_songs_dir = write_landed(
        tmp_path_factory.mktemp("second"), song_records=[song()]
    )
    assert main(["load-plays", events_dir, store.location]) == 0
    assert collect_sorted(store.read("songplays")) == []
    assert main(["repair", late_songs_dir, store.location]) == 0
    assert collect_sorted(store.read("songplays"), "song_id") == [("S1",)]


@pytest.mark.parametrize("user, status", [(1, 0), (None, 1)])
def test_strict_commands_fail_on_null_user_id(store, tmp_path, user, status):
    tables = {"song_records": [song()], "stored_users": [{"user_id": 1}]}
    delivery_dir = write_landed(
        tmp_path, log_events=[make_event(user_id=user)], **tables
    )
    assert main(["gate", delivery_dir]) == status
    assert main(["enforce", "--strict", delivery_dir, store.location]) == status
    assert bool(store.names()) == (status == 0)


def test_listed_folders_are_readable_as_plain_parquet(spark, store, landed, capsys):
    main(["backfill", landed, store.location])
    main(["compact", store.location, "songplays"])
    main(["folders", store.location, "songplays"])
    folders = json.loads(capsys.readouterr().out)
    monthly_counts_sql = f"SELECT year, month, rows_after AS count FROM ({expected_sql.BACKFILLED_MONTHS})"
    songplays_df = spark.read.parquet(*folders)
    assert_matches_sql(
        songplays_df.groupBy("year", "month").count(), monthly_counts_sql, landed
    )
    main(["unused", store.location])
    assert len(set(json.loads(capsys.readouterr().out)) - set(folders)) == 1


def test_unknown_feed_is_listed_and_profiled(spark, tmp_path, capsys):
    (tmp_path / "new.json").write_text('{"a b": 1, "tags": ["x"]}\n{"a b": 3}\n')
    main(["files", str(tmp_path)])
    assert "new.json" in capsys.readouterr().out
    main(["--output", str(tmp_path / "profile"), "explore", str(tmp_path)])
    profile_df = spark.read.parquet(str(tmp_path / "profile"))
    assert collect_sorted(
        profile_df, "column_name", "data_type", "null_count", "max_value"
    ) == [
        ("a b", "bigint", 0, 3.0),
        ("tags", "array<string>", 1, None),
    ]


def test_store_is_queryable_after_reset(store, capsys):
    main(["reset", store.location])
    statement = (
        "SELECT count(*) + 42 AS answer FROM songplays JOIN time USING (start_time)"
    )
    main(["sql", store.location, statement])
    assert "|42 " in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, landed, capsys):
    main(["queries"])
    assert "weekly_retention: Retention of listeners" in capsys.readouterr().out
    main(["query", "weekly_retention", landed])
    assert "cohort_week" in capsys.readouterr().out
