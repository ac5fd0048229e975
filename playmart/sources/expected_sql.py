"""Reference DuckDB SQL for parsing the feeds from the landed tables.

Each package's `expected_sql` module defines the expected results of its queries in simple SQL that
is not meant to scale. The tests compare the Spark jobs against these statements; no job uses them.
"""

from collections.abc import Mapping

from playmart.schemas import (
    CSV_FIELDS,
    EVENT_FIELDS,
    EVENT_KEYS,
    EVENT_TYPES,
    SONG_TYPES,
)


def _cast_if_matches_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"IF(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {sql_type}), NULL)"


def parse_digits_sql(expr: str, sql_type: str, count: str = "+") -> str:
    """Return SQL that parses a digit string whose length matches the regex quantifier `count`."""
    return _cast_if_matches_sql(expr, f"[0-9]{count}", sql_type)


def parse_number_sql(expr: str, sql_type: str) -> str:
    """Return SQL that parses a string in decimal or scientific notation."""
    return _cast_if_matches_sql(
        expr, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", sql_type
    )


def _parse_json_sql(
    table: str, field_map: Mapping[str, str], types: Mapping[str, str]
) -> str:
    select_exprs, bad_type_conditions = [], []
    for key, column in field_map.items():
        expr = f"(doc ->> '{key}')"
        sql_type = types[column]
        if column == "user_id":
            select_exprs.append(
                f"{parse_digits_sql(expr, 'bigint', '{1,18}')} AS user_id"
            )
            continue
        select_exprs.append(f'TRY_CAST({expr} AS {sql_type}) AS "{column}"')
        if sql_type != "string":
            allowed_types = "'BIGINT', 'UBIGINT'" + (
                ", 'DOUBLE'" if sql_type == "double" else ""
            )
            bad_type_conditions.append(
                f"{expr} IS NOT NULL AND (json_type(doc, '{key}') NOT IN ({allowed_types})"
                f" OR TRY_CAST({expr} AS {sql_type}) IS NULL)"
            )
    return f"""(
    SELECT * EXCLUDE (doc), {", ".join(select_exprs)},
           CASE WHEN regexp_full_match(raw_text, '[ \\t\\r\\n]*') THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN {" OR ".join(bad_type_conditions)} THEN 'bad_type' END AS reason
    FROM (SELECT *, TRY_CAST(raw_text AS JSON) AS doc FROM {table}))"""


PARSED_LOG = _parse_json_sql("log_lines", EVENT_KEYS, EVENT_TYPES)
PARSED_SONGS = _parse_json_sql(
    "song_files", {name: name for name in SONG_TYPES}, SONG_TYPES
)
READABLE_LOG = f"(SELECT * FROM {PARSED_LOG} WHERE reason IS NULL)"
READABLE_SONGS = f"(SELECT * FROM {PARSED_SONGS} WHERE reason IS NULL)"

_CSV_TEXTS = ", ".join(
    f'fields[{i}] AS "{name}"' for i, name in enumerate(CSV_FIELDS, start=1)
)
CSV_RECORDS = f"""(
    SELECT source_file, line_no, landed_at, {_CSV_TEXTS}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM event_csv_lines WHERE line_no > 1)
    WHERE len(fields) = 17)"""

EVENT_COLUMNS = ", ".join(EVENT_FIELDS)
IS_COMPLETE_PLAY = "page = 'NextSong' AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in EVENT_FIELDS
)
DISTINCT_EVENTS = f"(SELECT DISTINCT {EVENT_COLUMNS} FROM log_events)"
IS_USER_PLAY = "page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL"
IS_EXACT_MATCH = "song = title AND artist = artist_name AND length = duration"


def first_record_per_key_sql(relation: str = "song_records") -> str:
    """Return SQL that selects the record with the smallest (song_id, source_file) per join key."""
    return f"""(
    SELECT title, artist_name, duration, song_id, artist_id, year FROM {relation}
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY title, artist_name, duration ORDER BY song_id, source_file) = 1)"""
