"""Test incremental loads: idempotency, resuming after failure and strict validation."""

import pytest

from playmart.plans import checked_loads, dimension_loads, fact_loads, resumable_load
from playmart.sinks.constraints import ConstraintError
from playmart.sinks.store import Store
from playmart.sources.json_feeds import parse_songs
from playmart.star.tables import USERS
from tests.compare import collect_sorted
from tests.feeds import (
    make_event,
    make_landed_df,
    to_epoch_millis,
    song,
    make_song_file,
)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_landed_df(spark, "song_records", [song()])


def test_load_resumes_after_failure_between_data_and_checkpoint_writes(
    spark, store, catalog, monkeypatch
):
    files = [f"log_data/{name}.json" for name in "abcdef"]
    file_events = [
        make_event(),
        make_event(),
        make_event(song="Unlisted"),
        make_event(page="Home"),
    ]
    events = make_landed_df(
        spark,
        "log_events",
        [{**e, "source_file": f} for f in files for e in file_events],
    )
    assert (
        resumable_load.load_pending_files(store, events, catalog, 3, stop_after=1) == 1
    )
    original_append = store.append

    def fail_on_checkpoint_write(table, df):
        if table is resumable_load.LOADED_FILES:
            raise OSError("stopped")
        original_append(table, df)

    monkeypatch.setattr(store, "append", fail_on_checkpoint_write)
    with pytest.raises(OSError):
        resumable_load.load_pending_files(store, events, catalog, 2)
    reopened_store = Store(spark, store.location)
    assert collect_sorted(reopened_store.read("songplays"), "source_file") == [
        (files[0],),
        (files[1],),
    ]
    assert resumable_load.load_pending_files(reopened_store, events, catalog, 2) == 2
    assert resumable_load.load_pending_files(reopened_store, events, catalog) == 0
    assert collect_sorted(resumable_load.loaded_file_report(reopened_store)) == [
        (f, 4, 2, 1) for f in files
    ]


def test_sequential_ids_continue_after_empty_load(spark, store, catalog):
    fact_loads.append_with_sequential_ids(
        store,
        make_landed_df(spark, "log_events", [make_event(), make_event()]),
        catalog,
    )
    existing_files = set(store.read("songplays").inputFiles())
    for batch in ([], [make_event(user_id=2)]):
        fact_loads.append_with_sequential_ids(
            store, make_landed_df(spark, "log_events", batch), catalog
        )
    assert collect_sorted(store.read("songplays"), "songplay_id", "user_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert existing_files < set(store.read("songplays").inputFiles())


def test_backfill_is_idempotent_and_preserves_other_month_partitions(
    spark, store, catalog
):
    december_start_ms = to_epoch_millis("2018-12-01")
    initial_events = make_landed_df(
        spark, "log_events", [make_event(), make_event(ts=december_start_ms)]
    )
    late_events = make_landed_df(
        spark,
        "log_events",
        [make_event(), make_event(ts=december_start_ms - 1), make_event(auth="Other")],
    )
    fact_loads.backfill_months(store, initial_events, catalog)
    (december_file,) = [
        path for path in store.read("songplays").inputFiles() if "month=12" in path
    ]
    for _ in range(2):
        fact_loads.backfill_months(store, late_events, catalog)
        assert collect_sorted(store.read("songplays").groupBy("month").count()) == [
            (11, 3),
            (12, 1),
        ]
    assert december_file in store.read("songplays").inputFiles()


def test_reprocessing_unmatched_plays_is_idempotent(spark, store, catalog):
    events = make_landed_df(
        spark,
        "log_events",
        [make_event(), make_event(song="New"), make_event(song="Never")],
    )
    new_songs = make_landed_df(
        spark, "song_records", [song(song_id="S0"), song(song_id="S2", title="New")]
    )
    fact_loads.load_matched_and_unmatched(store, events, catalog)
    assert collect_sorted(
        fact_loads.reprocess_unmatched_plays(store, new_songs), "song_id"
    ) == [("S2",)]
    assert collect_sorted(fact_loads.reprocess_unmatched_plays(store, new_songs)) == []
    assert collect_sorted(store.read("songplays"), "song_id") == [("S1",), ("S2",)]
    assert collect_sorted(store.read("unmatched_plays"), "song") == [("Never",)]


def test_upsert_users_is_idempotent(spark, store):
    store.replace(
        USERS, make_landed_df(spark, "stored_users", [{"user_id": 1}, {"user_id": 3}])
    )
    events = make_landed_df(
        spark,
        "log_events",
        [make_event(ts=2, level="paid"), make_event(ts=1), make_event(user_id=2)],
    )
    users = [(1, None, "paid"), (2, "Kim", "free"), (3, None, None)]
    for actions in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        merged_df = dimension_loads.upsert_users(store, events)
        expected = [(*user, action) for user, action in zip(users, actions)]
        assert (
            collect_sorted(merged_df, "user_id", "first_name", "level", "action")
            == expected
        )


def test_merge_songs_is_idempotent_for_songs_and_rejects(spark, store, catalog):
    song_files = [
        make_song_file(year=2000),
        make_song_file(song_id="S2"),
        make_song_file(title=None),
        "",
    ]
    batch_df = parse_songs(make_landed_df(spark, "song_files", song_files))
    for records in (catalog, batch_df, batch_df):
        dimension_loads.merge_songs(store, records)
    assert collect_sorted(store.read("songs"), "song_id", "year") == [
        ("S1", 1999),
        ("S2", 1999),
    ]
    assert collect_sorted(store.read("songs_rejects"), "reason") == [
        ("blank",),
        ("incomplete",),
    ]


def test_strict_loads_write_nothing_if_a_row_is_rejected(spark, store, catalog):
    events = make_landed_df(
        spark, "log_events", [make_event(), make_event(user_agent="😀" * 251)]
    )
    with pytest.raises(ConstraintError, match="user_agent_too_long"):
        checked_loads.load_checked_plays(store, events, strict=True)
    with pytest.raises(ConstraintError, match="duplicate_key"):
        checked_loads.load_checked_songs(
            store, make_landed_df(spark, "song_records", [song()] * 2), True
        )
    assert store.names() == [] and store.unused_folders() == []

    checked_loads.load_checked_songs(store, catalog, strict=True)
    checked_loads.load_checked_plays(store, events)
    assert store.read("songs").count() == store.read("accepted_plays").count() == 1
    assert collect_sorted(store.read("accepted_plays_quarantine"), "user_agent") == [
        ("😀" * 251,)
    ]
