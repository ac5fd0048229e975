"""Reading and parsing the raw feeds. The malformed inputs here are synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import datetime
from pathlib import Path

from playmart.schemas import CSV_FIELDS
from playmart.session import session_settings
from playmart.sources import folders
from playmart.sources.event_csv import parse_event_csv, read_event_csv
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.rejects import filter_rejected, filter_valid
from tests.compare import collect_sorted
from tests.feeds import (
    CSV_HEADER,
    make_csv_line,
    make_landed_df,
    make_log_line,
    to_epoch_millis,
    make_song_file,
)


def test_malformed_lines_get_expected_reject_reason(spark):
    lines_by_reason = {
        None: [
            *(
                make_log_line(),
                "{}",
                ' {"ts": null} ',
                '{"x": {"ts": "no"}}',
                '{"TS": "no"}',
            ),
            *('{"song": "]}"}', '{"tags": [[], {}]}'),
        ],
        "blank": ["", " \t\r\n"],
        "not_json": [
            *(
                "text",
                "null",
                "3",
                '""',
                "[{}]",
                '{"ts": 1',
                "{} x",
                "{}{}",
                "{},{}",
                "{}]}",
            ),
            *(
                "{'ts': 1}",
                '{"ts": 1,}',
                '{"length": NaN}',
                '{"ts": 01}',
                r'{"song": "\q"}',
            ),
            *(
                '{"ts": "soon", ',
                '{}],"x":[1',
                '{}],"whole":true} x',
                '],"records":[{}',
            ),
            *("{}}", "{}}]", "{}]", '{"tags": ['),
        ],
        "bad_type": [
            *(
                '{"ts": "1"}',
                '{"ts": ""}',
                '{"ts": 1.5}',
                '{"ts": true}',
                '{"ts": [1]}',
            ),
            *('{"status": 2147483648}', '{"length": "NaN"}', '{"length": 1e999}'),
        ],
    }
    cases = [
        (text, reason) for reason, lines in lines_by_reason.items() for text in lines
    ]
    parsed = parse_log(make_landed_df(spark, "log_lines", [text for text, _ in cases]))
    assert collect_sorted(parsed, "line_no", "raw_text", "reason") == [
        (line_no, text if reason else None, reason)
        for line_no, (text, reason) in enumerate(cases, start=1)
    ]


def test_user_id_parses_from_string_or_number(spark):
    values = [
        '"12"',
        "12",
        '""',
        '"guest"',
        "12.5",
        "-3",
        "[1]",
        '"1234567890123456789"',
    ]
    parsed = parse_log(
        make_landed_df(
            spark, "log_lines", [f'{{"userId": {value}}}' for value in values]
        )
    )
    user_ids = [
        user_id
        for _, user_id in collect_sorted(filter_valid(parsed), "line_no", "user_id")
    ]
    assert user_ids == [12, 12] + [None] * 6


def test_field_map_selects_json_keys(spark):
    lines = make_landed_df(
        spark, "log_lines", ['{"by.line": "A\\/\\u00e9", "at": 5, "song": "unmapped"}']
    )
    parsed = parse_log(lines, {"by.line": "artist", "at": "ts"})
    assert collect_sorted(parsed, "artist", "ts", "song") == [("A/é", 5, None)]


def test_parses_multiline_song_json(spark):
    files = make_landed_df(
        spark,
        "song_files",
        [make_song_file().replace(", ", ",\n"), make_song_file(year="soon")],
    )
    assert collect_sorted(filter_valid(parse_songs(files)), "song_id", "year") == [
        ("S1", 1999)
    ]
    assert collect_sorted(filter_rejected(parse_songs(files)), "line_no", "reason") == [
        (1, "bad_type")
    ]


def generate_edge_case_records(count: int) -> list[tuple[str, list[str]]]:
    rng = random.Random(3)
    tokens = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "null", "\0"]
    records = []
    for _ in range(count):
        num_fields = rng.choice([1, 16, 17, 17, 17, 18])
        fields = [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(num_fields)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        records.append((buffer.getvalue().removesuffix("\r\n"), fields))
    return records


def test_csv_parsing_matches_standard_library(spark):
    records = [*generate_edge_case_records(2000), ("", [])]
    lines = make_landed_df(spark, "event_csv_lines", [text for text, _ in records])
    parsed = parse_event_csv(lines, header_records=0)
    numbered_records = list(enumerate(records, start=1))
    assert collect_sorted(filter_valid(parsed), "line_no", *CSV_FIELDS) == [
        (n, *(field or None for field in fields))
        for n, (_, fields) in numbered_records
        if len(fields) == 17
    ]
    assert collect_sorted(filter_rejected(parsed), "line_no", "raw_text") == [
        (n, text) for n, (text, fields) in numbered_records if len(fields) != 17
    ]


def test_parses_csv_with_custom_delimiter_and_two_header_rows(spark, tmp_path):
    lines = [
        "title",
        CSV_HEADER,
        make_csv_line(song='Two\n"lines"', location=""),
        "a,b",
        make_csv_line(),
    ]
    lines = [line.replace(",", ";") for line in lines]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    from_files = read_event_csv(spark, str(tmp_path), ";", header_records=2)
    from_table = parse_event_csv(
        make_landed_df(spark, "event_csv_lines", lines), ";", header_records=2
    )
    for parsed in (from_files, from_table):
        assert collect_sorted(filter_valid(parsed), "line_no", "song") == [
            (3, 'Two\n"lines"'),
            (5, "Tide"),
        ]
        assert collect_sorted(filter_rejected(parsed), "line_no", "raw_text") == [
            (4, "a;b")
        ]


def test_reads_gzip_files_with_crlf_and_bom(spark, tmp_path):
    def write_gzip_file(folder: str, name: str, *lines: str) -> str:
        (tmp_path / folder).mkdir()
        content = "\r\n".join(lines).encode("utf-8-sig")
        (tmp_path / folder / name).write_bytes(gzip.compress(content))
        return str(tmp_path / folder)

    csv_dir = write_gzip_file(
        "event_data", "a.csv.gz", CSV_HEADER, make_csv_line(), make_csv_line(user_id=2)
    )
    log_dir = write_gzip_file(
        "log_data", "a.json.gz", make_log_line(), make_log_line(user_id=2)
    )
    assert collect_sorted(filter_valid(read_event_csv(spark, csv_dir)), "user_id") == [
        ("1",),
        ("2",),
    ]
    events = filter_valid(parse_log(folders.read_lines(spark, log_dir)))
    assert collect_sorted(events, "line_no", "user_id") == [(1, 1), (2, 2)]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    log_dir = tmp_path / "in [1] é" / "log_data"
    (log_dir / "a b+%41").mkdir(parents=True)
    (log_dir / "a b+%41" / "big.json").write_text("\n".join(map(str, range(1, 3001))))
    (log_dir / "small.json").write_text("1\n\n3\n")
    (log_dir / "other.txt").write_text("1\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = folders.read_lines(spark, str(log_dir), "*.json")
    assert collect_sorted(lines, "source_file", "line_no", "raw_text") == [
        *(("log_data/a b+%41/big.json", n, str(n)) for n in range(1, 3001)),
        *(
            ("log_data/small.json", n, text)
            for n, text in enumerate(["1", "", "3"], start=1)
        ),
    ]


def test_line_numbering_does_not_checkpoint_rows(spark, tmp_path):
    (tmp_path / "log.json").write_text("{}\n{}\n")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rows-*"))
    assert folders.read_lines(spark, str(tmp_path)).count() == 2
    assert set(checkpoint_dir.glob("*/rows-*")) == before


def test_files_at_other_depths_are_not_opened(spark, tmp_path):
    nested_dir = tmp_path / "log_data" / "2018" / "11" / "resent"
    nested_dir.mkdir(parents=True)
    (nested_dir.parent / "a.json").write_text("1\n2")
    for folder in (nested_dir, nested_dir.parent.parent):
        (folder / "broken.gz").write_text("reading this would fail")
    lines = folders.read_at_depth(spark, str(tmp_path / "log_data"), 2, whole=False)
    assert collect_sorted(lines.drop("landed_at")) == [
        ("log_data/2018/11/a.json", text) for text in "12"
    ]


def test_listing_and_whole_file_reads_include_metadata(spark, tmp_path):
    path = tmp_path / "song_data" / "A" / "one.json"
    path.parent.mkdir(parents=True)
    path.write_text("{\n}")
    os.utime(path, (0, to_epoch_millis("2018-10-09 04:04:48") / 1000))
    metadata = "song_data/A/one.json", datetime(2018, 10, 9, 4, 4, 48)
    listing = folders.list_files(spark, f"{tmp_path}/song_data/")
    assert collect_sorted(listing, "source_file", "landed_at", "byte_count") == [
        (*metadata, 3)
    ]
    contents = folders.read_whole_files(spark, f"file://{tmp_path}/song_data")
    assert collect_sorted(contents) == [(*metadata, "{\n}")]
