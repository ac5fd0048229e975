"""Approximate results must stay within their error bounds of the exact values."""

import math
from datetime import date

import pytest

from playmart.analytics import estimates, expected_sql, queries
from tests.compare import collect_sorted, run_duckdb_query
from tests.feeds import make_event, make_landed_df


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert sorted(row[:-1] for row in estimated) == sorted(exact_counts)
    errors = [
        (abs(row[-1] - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in estimated
    ]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_rolling_listeners(spark, data_dir):
    estimated = collect_sorted(queries.approx_rolling_listeners(spark, data_dir))
    assert_counts_are_close(
        estimated, run_duckdb_query(expected_sql.EXACT_ROLLING_LISTENERS, data_dir)
    )


def test_artist_reach(spark, data_dir):
    estimated = collect_sorted(queries.approx_artist_reach(spark, data_dir))
    assert_counts_are_close(
        estimated, run_duckdb_query(expected_sql.EXACT_ARTIST_REACH, data_dir)
    )


def test_sketches_stay_small_and_ignore_duplicates_for_a_million_users(spark, store):
    events = spark.range(1_000_000).selectExpr(
        "id AS user_id",
        "id % 4 * 86400000 AS ts",
        "'NextSong' AS page",
        "'paid' AS level",
    )
    results = []
    for batch_df in (events, events.union(events).repartition(5)):
        estimates.update_daily_sketches(store, batch_df)
        results += collect_sorted(
            estimates.listeners_between(store, date(1970, 1, 2), date(1970, 1, 3))
        )
    assert results[:2] == results[2:] and results[0] == (
        "all",
        pytest.approx(500_000, rel=0.05),
    )
    sketches = store.read(estimates.DAILY_LISTENER_SKETCHES.name)
    assert sketches.selectExpr("max(length(users))").first()[0] < 70_000


def test_sketches_merge_incremental_batches(spark, store):
    for user_ids in ([1, 2], [2, 3]):
        batch_df = make_landed_df(
            spark, "log_events", [make_event(user_id=user_id) for user_id in user_ids]
        )
        estimates.update_daily_sketches(store, batch_df)
    rolling_df = estimates.rolling_listeners(store)
    assert collect_sorted(rolling_df, "segment", "listeners_28d") == [
        ("all", 3),
        ("free", 3),
    ]


def test_listening_quantiles(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_duckdb_query(expected_sql.EXACT_DAILY_TOTALS, data_dir)
    }
    estimated = collect_sorted(queries.approx_listening_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == sorted(
        (*key, len(exact[key])) for key in exact
    )
    for month, level, count, *quantiles in estimated:
        totals = exact[month, level]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = totals[max(math.floor((probability - 0.005) * count), 1) - 1]
            upper_bound = totals[
                min(math.ceil((probability + 0.005) * count), count) - 1
            ]
            assert lower_bound - 1e-6 <= quantile <= upper_bound + 1e-6
