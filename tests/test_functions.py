"""Test column expressions against Python's datetime, hashlib and unicodedata results."""

import hashlib
import re
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from playmart.functions import clock, keys, numbers, text
from playmart.functions.clock import WeekdayNumbering
from playmart.functions.columns import all_not_null
from tests.compare import collect_sorted
from tests.feeds import to_epoch_millis

TIMESTAMPS = [
    "1969-12-31 23:59:59.999",
    "2017-01-01 00:00:00.000",
    "2018-03-11 02:30:00.007",
    "2018-11-04 03:59:59.500",
    "2018-12-31 23:00:00.090",
]


def evaluate(spark, values, *columns) -> list:
    """Evaluate the `columns` expressions over `values`, exposed as column `v`, in input order."""
    df = spark.createDataFrame(pa.table({"place": range(len(values)), "v": values}))
    aliased_columns = [
        column.alias(f"c{index}") for index, column in enumerate(columns)
    ]
    results = [row[1:] for row in collect_sorted(df.select("place", *aliased_columns))]
    return results if len(columns) > 1 else [value for (value,) in results]


def test_calendar_fields_use_utc_regardless_of_session_timezone(spark):
    fields = clock.calendar_fields("v")
    actual = evaluate(
        spark,
        [to_epoch_millis(timestamp) for timestamp in TIMESTAMPS],
        clock.millis_to_timestamp("v"),
        clock.millis_to_timestamp("v", cut_to=clock.SECOND),
        *(fields[name] for name in ("hour", "day", "week", "month", "year", "weekday")),
        clock.utc_week_start("v"),
        clock.utc_month("v"),
    )
    assert actual == [
        (
            *(
                t,
                t.replace(microsecond=0),
                t.hour,
                t.day,
                t.isocalendar().week,
                t.month,
                t.year,
            ),
            *(t.weekday(), t.date() - timedelta(t.weekday()), f"{t:%Y-%m}"),
        )
        for t in map(datetime.fromisoformat, TIMESTAMPS)
    ]


def test_sunday_and_monday_in_each_weekday_numbering(spark):
    days = [to_epoch_millis("2018-11-04"), to_epoch_millis("2018-11-05")]
    weekdays = evaluate(
        spark,
        days,
        *(clock.utc_weekday("v", numbering) for numbering in WeekdayNumbering),
    )
    assert weekdays == [(6, 0, 1), (0, 1, 2)]


def test_out_of_range_timestamps_become_null(spark):
    columns = (
        clock.millis_to_timestamp("v", clock.HOUR),
        clock.utc_week_start("v"),
        clock.format_utc("v"),
    )
    assert (
        evaluate(spark, [2**63 - 1, -(2**63), None], *columns)
        == [(None, None, None)] * 3
    )


def test_play_key_hashes_session_and_time(spark):
    columns = keys.play_key("place", "v"), keys.play_key("place", "v", with_millis=True)
    assert evaluate(
        spark, [to_epoch_millis(timestamp) for timestamp in TIMESTAMPS], *columns
    ) == [
        tuple(
            hashlib.md5(f"{session_id}{time}".encode()).hexdigest()
            for time in (timestamp[:-4], timestamp)
        )
        for session_id, timestamp in enumerate(TIMESTAMPS)
    ]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        [None, "a"],
        ["a", None],
        ["a", ""],
        ["", "a"],
        [None, None],
        ["", ""],
        [None, "a"],
    ]
    fingerprints = evaluate(
        spark, pairs, keys.fingerprint(["v[0]", "v[1]"]).cast("string")
    )
    assert len(set(fingerprints)) == 6 and fingerprints[0] == fingerprints[-1]


def test_invalid_numbers_become_null(spark):
    cases = {
        "007": (7, 7, 7.0, 7),
        "2147483648": (None, 2**31, 2.0**31, 2**31),
        "1" * 19: (None, None, float("1" * 19), int("1" * 19)),
        "1.54321E+12": (None, None, 1.54321e12, 1543210000000),
        "-1.9": (None, None, -1.9, -1),
        ".5": (None, None, 0.5, 0),
        "1e30": (None, None, 1e30, None),
        **dict.fromkeys(
            ["", " 1", "1\n", "1d", "NaN", "#VALUE!", "٣", None], (None,) * 4
        ),
    }
    columns = (
        numbers.parse_integer("v", "int"),
        numbers.parse_user_id("v"),
        numbers.parse_number("v"),
        numbers.parse_truncated_number("v"),
    )
    assert evaluate(spark, list(cases), *columns) == list(cases.values())


def test_rounds_half_away_from_zero(spark):
    values = [0.5, -0.5, 2.5, 2.49999, 1e30, float("nan")]
    rounded = evaluate(spark, values, numbers.round_to_integer("v"))
    assert rounded == [Decimal(1), Decimal(-1), Decimal(3), Decimal(2), None, None]


def test_nan_counts_as_not_null(spark):
    assert evaluate(spark, [float("nan"), None], all_not_null("v")) == [True, False]


def test_normalize_text_changes_only_case_spaces_and_unicode_composition(spark):
    texts = ["  A   b ", "CÉLINE", "Céline", "a\t\tb ", "が", ""]
    nfc_texts = (unicodedata.normalize("NFC", value) for value in texts)
    expected = [re.sub(" +", " ", value.lower().strip(" ")) for value in nfc_texts]
    assert evaluate(spark, [*texts, None], text.normalize_text("v")) == [
        *expected,
        None,
    ]


def test_path_parts(spark):
    paths = ["a/b.c/d.json.TMP", "a.b/plain", "top", "dot."]
    assert evaluate(spark, paths, *text.path_parts("v").values()) == [
        ("a/b.c", 2, "TMP"),
        ("a.b", 1, ""),
        ("", 0, ""),
        ("", 0, ""),
    ]
