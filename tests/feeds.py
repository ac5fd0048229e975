"""Builders for small test feeds. All users, songs and malformed records are synthetic."""

import csv
import io
import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.schemas import CSV_FIELDS, EVENT_FIELDS, SONG_TYPES, camel_case, to_ddl
from playmart.sources.landed import LANDED_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOG_FILE = "log_data/2018/11/a.json"
CSV_HEADER = ",".join(map(camel_case, CSV_FIELDS))


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_event(**overrides) -> dict:
    """Build a fully populated play event that matches the default `song()` record."""
    return {
        "artist": "Ada",
        "auth": "Logged In",
        "first_name": "Kim",
        "gender": "F",
        "item_in_session": 0,
        "last_name": "Roe",
        "length": 200.4,
        "level": "free",
        "location": "Town, QB",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "session_id": 1,
        "song": "Tide",
        "status": 200,
        "ts": to_epoch_millis("2018-11-04 10:00:00.250"),
        "user_agent": '"Player/1.0"',
        "user_id": 1,
        **overrides,
    }


def song(**overrides) -> dict:
    """Build a fully populated song record."""
    return {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_name": "Ada",
        "artist_latitude": 1.5,
        "artist_longitude": -2.5,
        "artist_location": "Port",
        "song_id": "S1",
        "title": "Tide",
        "duration": 200.4,
        "year": 1999,
        **overrides,
    }


def make_log_line(**overrides) -> str:
    """Build an event and serialize it as a JSON log line."""
    fields = make_event(**overrides)
    fields["user_id"] = "" if fields["user_id"] is None else str(fields["user_id"])
    return json.dumps({camel_case(name): fields[name] for name in EVENT_FIELDS})


def make_song_file(**overrides) -> str:
    """Build the JSON contents of a song file."""
    fields = song(**overrides)
    return json.dumps({name: fields[name] for name in SONG_TYPES})


def make_csv_line(**overrides) -> str:
    """Build an event and serialize it as a CSV export record."""
    buffer = io.StringIO()
    fields = make_event(**overrides)
    csv.writer(buffer).writerow([fields[name] for name in CSV_FIELDS])
    return buffer.getvalue().removesuffix("\r\n")


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build a landed Arrow table from dicts or raw strings, filling in missing file metadata."""
    columns = LANDED_TABLES[table_name]
    records = [
        {
            "source_file": (
                LOG_FILE
                if "line_no" in columns
                else f"song_data/A/B/C/{row_number:04}.json"
            ),
            "line_no": row_number,
            "landed_at": datetime(2018, 11, 5),
            **({"raw_text": row} if isinstance(row, str) else row),
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(records, schema)


def make_landed_df(spark, table_name: str, rows):
    """Build a landed table as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(LANDED_TABLES[table_name])
    )


def write_landed(folder: Path, **tables) -> str:
    """Write all six landed tables as Parquet. Tables not provided are written empty."""
    for name in LANDED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_raw_files(root: Path, table_path: str) -> None:
    """Reconstruct the original source files from a landed raw-text table."""
    lines_by_file = defaultdict(list)
    for row in sorted(
        pq.read_table(table_path).to_pylist(), key=lambda r: r.get("line_no", 1)
    ):
        lines_by_file[row["source_file"]].append(row["raw_text"])
    for name, lines in lines_by_file.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())


_ARTISTS = [
    "Ada",
    "ada",
    " ADA ",
    "Bo  Bo",
    "bo bo",
    "Céline",
    "Céline",
    "",
    "😀",
    "￮",
]
_TITLES = [
    "Tide",
    "Tides",
    "tide ",
    "Tïde",
    'A, "b"\nc\\',
    "",
    "x",
    "null",
    "é" * 100,
    "😀" * 101,
]
_LENGTHS = [
    200.4,
    200.4,
    200.4,
    200.5,
    200.1,
    202.4,
    30.0,
    0.5,
    0.0,
    -0.5,
    -1.0,
    90000.0,
]
_LOCATIONS = ["Town, QB", "A, B, QB-XD ", "Nowhere", "Town, ", "", "é" * 100, "x" * 101]
_PAGES = ["NextSong"] * 9 + ["nextsong", "Home", "Upgrade", "Submit Upgrade"]
_EVENT_DATES = [
    "1970-01-01",
    "2017-01-01",
    "2018-11-05",
    "2018-12-01",
    "2018-12-31",
    "2019-01-01",
]
_TIME_OFFSETS_MS = [
    0,
    1,
    999,
    29_999,
    30_000,
    1_800_000,
    1_800_001,
    3_600_000,
    86_400_000,
    604_800_000,
]
_ARRIVAL_DATES = [
    "2018-10-20",
    "2018-11-24",
    "2018-12-01",
    "2018-12-08",
    "2019-01-01",
    "2019-01-15",
]
_MALFORMED_JSON = [
    "",
    " \t",
    "plain text",
    '{"artist": "Ad',
    "[]",
    "null",
    "{} {}",
    "{}x",
    "{}",
]
_WRONG_TYPE_VALUES = ['"200"', "true", "[1]", "3000000000", '""']
_EDGE_CASE_NUMBERS = [
    "#VALUE!",
    " 1",
    "-1",
    "1.0",
    "007",
    "9" * 19,
    "1" * 19,
    "NaN",
    "1.5E+2",
]


def hostile_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with frequent ties, duplicates, nulls and boundary values.

    The data is skewed: one user, one session and one artist each have over a third of the events.
    """
    rng = random.Random(seed)

    def choose_skewed(values):
        return values[0] if rng.random() < 0.35 else rng.choice(values)

    def inject_nulls(fields: dict) -> dict:
        return {
            name: None if rng.random() < 0.03 else value
            for name, value in fields.items()
        }

    def generate_event() -> dict:
        offset_ms = sum(
            rng.choice([-1, 0, 1]) * step for step in rng.sample(_TIME_OFFSETS_MS, 2)
        )
        fields = make_event(
            artist=choose_skewed(_ARTISTS),
            song=choose_skewed([*_TITLES, "Lanterns Over Quillmere"]),
            length=choose_skewed(_LENGTHS),
            first_name=choose_skewed(["Kim", "Lee", ""]),
            level=choose_skewed(["free", "paid", "paid", "Paid", "y" * 51]),
            location=choose_skewed(_LOCATIONS),
            page=rng.choice(_PAGES),
            session_id=choose_skewed([182, 338, *range(2**32, 2**32 + 30)]),
            item_in_session=choose_skewed([4, -1, 70_000, 140_001, *range(12)]),
            status=choose_skewed([200, 404]),
            ts=to_epoch_millis(rng.choice([*_EVENT_DATES, "2019-01-25"])) + offset_ms,
            user_agent=choose_skewed(["Player", "z" * 251]),
            user_id=choose_skewed([10, 2**40, *range(25)]),
        )
        return inject_nulls(fields)

    def generate_song() -> dict:
        fields = song(
            artist_id=rng.choice(["", "007", *(f"A{n}" for n in range(60))]),
            artist_name=(
                choose_skewed(_ARTISTS)
                if rng.random() < 0.8
                else f"N{rng.randrange(20)}"
            ),
            artist_location=choose_skewed(["", "Port"]),
            song_id=f"S{rng.randrange(70)}",
            title=choose_skewed(_TITLES),
            duration=choose_skewed(_LENGTHS),
            year=rng.choice([0, -5, 1999, 2000, 2009]),
        )
        return inject_nulls(fields)

    def maybe_corrupt_json(text: str, numeric_field: str) -> str:
        draw = rng.random()
        if draw < 0.03:
            return rng.choice(_MALFORMED_JSON)
        if draw < 0.06:
            return text.replace(
                f'"{numeric_field}": ',
                f'"{numeric_field}": {rng.choice(_WRONG_TYPE_VALUES)}, "was": ',
            )
        if draw < 0.10:
            return text.replace(
                "{", '{"Extra": {"ts": "x"}, "tags": [], "on": false, ', 1
            )
        return text.replace('"userId": "10"', '"userId": 10') if draw < 0.2 else text

    def generate_log_line() -> dict:
        overrides = (
            {"user_id": rng.choice(_EDGE_CASE_NUMBERS)} if rng.random() < 0.05 else {}
        )
        return {
            "raw_text": maybe_corrupt_json(
                make_log_line(**{**generate_event(), **overrides}), "status"
            )
        }

    def generate_csv_line() -> dict:
        numeric_fields = ["user_id", "session_id", "item_in_session", "length"]
        overrides = (
            {rng.choice(numeric_fields): rng.choice(_EDGE_CASE_NUMBERS)}
            if rng.random() < 0.2
            else {}
        )
        text = make_csv_line(**{**generate_event(), "ts": "1.54321E+12", **overrides})
        return {"raw_text": rng.choice(["", " ", "a,b", text + ","] + [text] * 60)}

    def generate_arrival_time() -> datetime:
        return datetime.fromisoformat(rng.choice(_ARRIVAL_DATES)) - timedelta(
            seconds=rng.randrange(2)
        )

    def generate_file_rows(
        row_factory, count: int, paths: list[str], first_line: int = 1
    ) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        arrival_times = {path: generate_arrival_time() for path in paths}
        line_counts = defaultdict(int)
        records = []
        for row in rows:
            path = choose_skewed(paths)
            metadata = {"source_file": path, "line_no": first_line + line_counts[path]}
            records.append({**row, **metadata, "landed_at": arrival_times[path]})
            line_counts[path] += 1
        return records

    def generate_song_file_metadata(index: int) -> dict:
        path = choose_skewed(
            ["A/B/C/{}.json"] * 6
            + ["A/B/C/resent/{}.json", "A/B/C/{}.txt", "A/{}.json"]
        )
        return {
            "source_file": "song_data/" + path.format(index),
            "landed_at": generate_arrival_time(),
        }

    log_paths = [
        f"log_data/2018/11/{name}.json" for name in [*"abcdefgh", "é +%20", "resent/a"]
    ]
    csv_paths = [f"event_data/{name}.csv" for name in "abcdef"]
    headers = [
        {"source_file": name, "line_no": 1, "raw_text": CSV_HEADER}
        for name in csv_paths
    ]
    return {
        "log_events": generate_file_rows(generate_event, 1500, log_paths),
        "log_lines": generate_file_rows(
            generate_log_line, 500, [*log_paths, "log_data/2018/11/a.json.tmp"]
        ),
        "event_csv_lines": headers
        + generate_file_rows(generate_csv_line, 500, csv_paths, first_line=2),
        "song_records": [
            {**generate_song(), **generate_song_file_metadata(index)}
            for index in range(120)
        ],
        "song_files": [
            {
                "raw_text": maybe_corrupt_json(
                    make_song_file(**generate_song()), "year"
                ),
                **generate_song_file_metadata(index),
            }
            for index in range(120)
        ],
        "stored_users": [
            {
                "user_id": n,
                "first_name": choose_skewed([None, "Old"]),
                "level": choose_skewed([None, "free", "paid"]),
            }
            for n in range(0, 40, 2)
        ],
    }
