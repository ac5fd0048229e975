"""Tests comparing every query that has an exact result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from playmart.analytics import queries as analytics
from playmart.plans import expected_sql as plans_sql
from playmart.plans import queries as plans
from playmart.scratch import checkpoint_rows
from playmart.session import session_settings
from tests.compare import assert_matches_sql, collect_sorted


@pytest.fixture(scope="module")
def results(request, spark, data_dir, data_settings):
    """Yield a future per selected query, run concurrently since one query leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)

    def run_query(query):
        return checkpoint_rows(query(spark, data_dir))

    with session_settings(spark, data_settings), ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", [analytics.plays_per_user, analytics.song_plays_by_weekday]
)
def test_counts_are_sorted_descending(spark, data_root, query):
    counts = [row[-1] for row in query(spark, f"{data_root}/sf0.001").collect()]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]


def test_strict_load_assigns_consecutive_songplay_ids_from_one(spark, data_dir):
    songplays_df = plans.star_load_from_json(spark, data_dir)
    expected = plans_sql.STRICT_SONGPLAYS_WITHOUT_IDS
    assert_matches_sql(songplays_df.drop("songplay_id"), expected, data_dir)
    ids = [
        songplay_id for (songplay_id,) in collect_sorted(songplays_df, "songplay_id")
    ]
    assert ids == list(range(1, len(ids) + 1))


def test_space_reclaim_removes_replaced_rows_from_disk(spark, data_dir):
    metrics_df = plans.store_space_reclaim(spark, data_dir)
    assert_matches_sql(
        metrics_df.drop("disk_bytes"), plans_sql.RECLAIMED_ROWS, data_dir
    )
    assert metrics_df.filter("(disk_rows > 0) <> (disk_bytes > 0)").isEmpty()


def test_compaction_leaves_one_file_per_small_month_partition(spark, data_dir):
    months_df = plans.event_table_compaction(spark, data_dir)
    assert_matches_sql(
        months_df.select(months_df.columns[:5]), plans_sql.EVENT_MONTHS, data_dir
    )
    assert months_df.filter("files_before < source_files OR files_after <> 1").isEmpty()


@pytest.mark.parametrize(
    "load, expected",
    [
        (plans.lake_log_export, plans_sql.LAKE_SONGPLAYS_WITHOUT_IDS),
        (plans.songplays_resolved_preview, plans_sql.RESOLVED_SONGPLAYS_WITHOUT_IDS),
    ],
    ids=["lake", "resolved"],
)
def test_songplay_ids_are_unique_and_not_null(spark, data_dir, load, expected):
    songplays_df = load(spark, data_dir)
    assert_matches_sql(songplays_df.drop("songplay_id"), expected, data_dir)
    ids = [
        songplay_id for (songplay_id,) in collect_sorted(songplays_df, "songplay_id")
    ]
    assert len(set(ids) - {None}) == len(ids)
