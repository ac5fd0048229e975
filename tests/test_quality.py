"""Data quality checks must detect deliberately invalid data."""

import logging

import pytest

from playmart.quality.checks import Check, QualityError, run_checks
from playmart.quality.inspection import preview, build_sanity_report
from playmart.quality.profiling import discover_json_fields
from playmart.star.tables import SONGS, USERS
from tests.compare import collect_sorted
from tests.feeds import make_landed_df, song

CHECKS = [
    Check("above", "SELECT count(*) FROM {numbers}", "greater", 2),
    Check("below", "SELECT count(*) FROM {numbers}", "greater", 4),
    Check("equal", "SELECT count(*) FROM {numbers}", "greater", 3),
    Check("filled", "SELECT count(*) FROM {numbers} WHERE id IS NULL", "notnull"),
    Check("no_answer", "SELECT max(id) FROM {numbers} WHERE id < 0", "notnull"),
]


def test_every_check_is_reported(spark):
    report = run_checks(spark, {"numbers": spark.range(3)}, CHECKS)
    assert collect_sorted(report, "check_name", "actual", "passed") == [
        *(("above", 3, True), ("below", 3, False), ("equal", 3, False)),
        *(("filled", 0, True), ("no_answer", None, False)),
    ]
    assert collect_sorted(run_checks(spark, {}, [], strict=True)) == []


def test_strict_mode_error_lists_failed_checks(spark):
    with pytest.raises(
        QualityError, match="failed checks: below .*, equal .*, no_answer"
    ):
        run_checks(spark, {"numbers": spark.range(3)}, CHECKS, strict=True)


def test_unknown_check_kind_raises():
    with pytest.raises(ValueError, match="unknown kind"):
        Check("typo", "SELECT 1", "grater")


def test_sanity_report_warns_without_failing(spark, store, caplog):
    songs = [song(song_id=f"S{i}") for i in (6, 5, 4, 3, 2, 1)]
    store.replace(SONGS, make_landed_df(spark, "song_records", songs))
    users = make_landed_df(
        spark, "stored_users", [{"user_id": 1}, {"user_id": 1}, {}, {}]
    )
    store.replace(USERS.variant({"user_id": "string"}), users)
    store.replace(USERS.variant(name="keyless", key=[]), users)
    with caplog.at_level(logging.WARNING):
        report = build_sanity_report(store, store.names())
    assert collect_sorted(report) == [
        ("keyless", 4, 0, 0, 0, True, True),
        ("songs", 6, 0, 0, 0, True, True),
        ("users", 4, 2, 1, 0, False, False),
    ]
    assert len(caplog.messages) == 3 and all(
        "users" in message for message in caplog.messages
    )
    assert [
        row.song_id for row in preview(store, "songs").collect()
    ] == "S1 S2 S3 S4 S5".split()


def test_schema_discovery_counts_each_line_once_per_key_and_type(spark):
    lines = [
        '{"a": 1, "a": 2.5, "a": "x"}',
        '{"a": {"b": 1, "b": 2}, "": null}',
        '{"a": 1e400}',
        "[]",
    ]
    fields = discover_json_fields(
        make_landed_df(spark, "log_lines", lines), declared=["a"]
    )
    assert collect_sorted(fields, "field", "json_type", "line_count", "declared") == [
        *(("", "null", 1, False), ("a", "number", 2, True)),
        *(("a", "object", 1, True), ("a", "string", 1, True)),
    ]
