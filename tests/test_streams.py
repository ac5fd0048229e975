"""Streams must end in the same table whatever the arrival order, batches and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.session import session_settings
from playmart.sinks.store import Store
from playmart.sources.folders import stream_lines
from playmart.streaming import expected_sql, loads, queries
from tests.compare import assert_matches_sql, collect_sorted
from tests.feeds import (
    make_arrow_table,
    make_event,
    make_landed_df,
    hostile_tables,
    make_log_line,
    to_epoch_millis,
    song,
)

STREAMING_TABLES = ("log_events", "log_lines", "song_records")
CASES = {
    queries.stream_songplays_load: expected_sql.LIVE_SONGPLAYS,
    queries.stream_users_upsert: expected_sql.LIVE_USERS,
    queries.stream_event_dedup: expected_sql.DEDUPLICATED_EVENTS,
    queries.stream_hourly_activity: expected_sql.HOURLY_ACTIVITY,
    queries.stream_file_quality: expected_sql.FILE_QUALITY,
    queries.stream_listening_sessions: expected_sql.LISTENING_SESSIONS,
    queries.stream_trending_artists: expected_sql.TRENDING_ARTISTS,
    queries.stream_late_catalog_match: expected_sql.CATALOG_MATCHES,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    table = folder / f"{name}.parquet"
    table.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table / f"{len(list(table.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_shuffled_arrivals_and_crashes_change_nothing(
    spark, tmp_path, monkeypatch, query
):
    tables = hostile_tables()
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        if name not in STREAMING_TABLES:
            write_input_file(tmp_path, name, rows)
    commit = Store._commit

    def run_with_part(part: int):
        for name in STREAMING_TABLES:
            write_input_file(tmp_path, name, tables[name][part::3])
        return query(spark, str(tmp_path), str(tmp_path / "store"))

    for part, after_commit in enumerate([False, True]):

        def crash_at_this_batch(store, state):
            is_due = part in (
                at for name, at in state.marks.items() if name.startswith("stream/")
            )
            if after_commit or not is_due:
                commit(store, state)
            if is_due:
                raise OSError("crashed")

        with monkeypatch.context() as patch:
            patch.setattr(Store, "_commit", crash_at_this_batch)
            with pytest.raises(StreamingQueryException, match="crashed"):
                run_with_part(part)
    assert_matches_sql(run_with_part(2), CASES[query], str(tmp_path))


def test_a_late_play_joins_two_sessions_across_a_week_boundary(spark, tmp_path):
    def sessions_after(*times: str) -> list[tuple]:
        write_input_file(
            tmp_path,
            "log_events",
            [make_event(ts=to_epoch_millis(time)) for time in times],
        )
        sessions = queries.stream_listening_sessions(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return collect_sorted(sessions, "first_play", "plays")

    first = datetime(2018, 11, 4, 23, 20)
    second = datetime(2018, 11, 5, 0, 20)
    assert sessions_after(str(first), str(second)) == [(first, 1), (second, 1)]
    assert sessions_after("2018-11-04 23:50", str(second)) == [(first, 3)]


def test_the_fact_loads_from_a_folder_of_raw_log_files(spark, store, tmp_path):
    folder = tmp_path / "log_data" / "2018"
    folder.mkdir(parents=True)
    catalog = make_landed_df(spark, "song_records", [song()])
    for user in (1, 2):
        (folder / f"{user}.json").write_text(
            f"{make_log_line()}\n{make_log_line(user_id=user)}\n{{\n{{\n"
        )
        lines = stream_lines(spark, str(folder.parent))
        loads.start_songplays_load(store, lines, catalog).awaitTermination()
    assert collect_sorted(store.read("songplays"), "user_id", "month") == [
        (1, 11),
        (2, 11),
    ]
    assert collect_sorted(
        store.read("songplays_rejects"), "source_file", "raw_text"
    ) == [(f"log_data/2018/{user}.json", "{") for user in (1, 1, 2, 2)]
    assert not list(
        Path(store.location).glob("_streams/*/state")
    ), "no state grows with the plays"
