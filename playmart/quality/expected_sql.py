"""DuckDB reference queries over the landed tables, used by tests to verify the quality reports."""

from playmart.plans.expected_sql import LOADED_FILES, WAREHOUSE_SONGPLAYS
from playmart.schemas import EVENT_KEYS, EVENT_TYPES
from playmart.sources.expected_sql import (
    CSV_RECORDS,
    DISTINCT_EVENTS,
    EVENT_COLUMNS,
    IS_COMPLETE_PLAY,
    IS_EXACT_MATCH,
    IS_USER_PLAY,
    READABLE_LOG,
    READABLE_SONGS,
    parse_digits_sql,
)


def _table_violations_sql(
    name: str, query: str, key: list[str], null_required: str
) -> str:
    null_key = " OR ".join(f"{column} IS NULL" for column in key)
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER ({null_key}) AS null_keys,
           count(*) FILTER (holder = 2 AND NOT ({null_key})) AS repeated_keys,
           count(*) FILTER ({null_required}) AS null_required
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(key)}) AS holder FROM ({query}))"""


_UNCHECKED_USERS = """
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM log_events
    WHERE page = 'NextSong'"""
_UNCHECKED_SONGS = (
    "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"
)
_UNCHECKED_ARTISTS = "SELECT DISTINCT COLUMNS('artist_.*') FROM song_records"
_UNCHECKED_PLAYS = f"""
    SELECT session_id, ts, user_id FROM log_events JOIN song_records ON {IS_EXACT_MATCH}
    WHERE page = 'NextSong' AND song_id IS NOT NULL"""
_STAR_VIOLATIONS = (
    _table_violations_sql("users", _UNCHECKED_USERS, ["user_id"], "false"),
    _table_violations_sql(
        "songs", _UNCHECKED_SONGS, ["song_id"], "title IS NULL OR duration IS NULL"
    ),
    _table_violations_sql(
        "artists", _UNCHECKED_ARTISTS, ["artist_id"], "artist_name IS NULL"
    ),
    _table_violations_sql(
        "songplays",
        _UNCHECKED_PLAYS,
        ["session_id", "ts"],
        "ts IS NULL OR user_id IS NULL",
    ),
)

STAR_SANITY = f"""
SELECT *, true AS types_ok, null_keys + repeated_keys + null_required = 0 AS passed
FROM ({" UNION ALL ".join(_STAR_VIOLATIONS)})"""

CHECK_OUTCOMES = """
SELECT *, 0::bigint AS expected, IF(kind = 'greater', actual > 0, actual = 0) AS passed
FROM (
    SELECT 'users_present' AS check_name, 'greater' AS kind, count(*) AS actual FROM stored_users
    UNION ALL SELECT 'plays_present', 'greater', count(*) FROM log_events WHERE page = 'NextSong'
    UNION ALL SELECT 'songs_present', 'greater', count(*) FROM song_records
    UNION ALL SELECT 'user_id_filled', 'notnull', count(*) FROM stored_users WHERE user_id IS NULL
    UNION ALL SELECT 'play_user_filled', 'notnull', count(*) FROM log_events
              WHERE page = 'NextSong' AND user_id IS NULL
    UNION ALL SELECT 'song_id_filled', 'notnull', count(*) FROM song_records WHERE song_id IS NULL
)"""


def _column_profile_sql(column: str, sql_type: str) -> str:
    string_expr, numeric_expr = (
        (column, "NULL::double") if sql_type == "string" else ("NULL", column)
    )
    return f"""
SELECT '{column}' AS column_name, '{sql_type}' AS data_type, count({column}) AS non_null_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       IF('{sql_type}' = 'string', count(*) FILTER ({string_expr} = ''), NULL) AS empty_count,
       max(length({string_expr}::varchar))::int AS max_chars,
       min({numeric_expr})::double AS min_value, max({numeric_expr})::double AS max_value
FROM log_events"""


EVENT_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*field) for field in EVENT_TYPES.items()
)

LOG_JSON_FIELDS = f"""
SELECT member.key AS field,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       count(DISTINCT (source_file, line_no)) AS line_count,
       count(DISTINCT source_file) AS file_count, min(landed_at)::date AS first_landed,
       member.key IN {tuple(EVENT_KEYS)} AS declared
FROM (SELECT *, TRY_CAST(raw_text AS JSON) AS doc FROM log_lines), json_each(doc) AS member
WHERE json_type(doc) = 'OBJECT' GROUP BY 1, 2"""

FEED_FILES = r"""
SELECT feed, source_file, array_to_string(string_split(source_file, '/')[:-2], '/') AS folder,
       len(string_split(source_file, '/'))::int - 1 AS depth,
       regexp_extract(string_split(source_file, '/')[-1], '.*\.(.*)', 1) AS extension,
       count(*) AS record_count, sum(strlen(raw_text))::bigint AS byte_count,
       max(landed_at) AS landed_at
FROM (SELECT 'log' AS feed, * FROM log_lines
      UNION ALL BY NAME SELECT 'csv' AS feed, * FROM event_csv_lines
      UNION ALL BY NAME SELECT 'song' AS feed, * FROM song_files)
GROUP BY feed, source_file"""

DELIVERED_PLAYS = f"""
SELECT * RENAME (ts AS start_time)
FROM (
    SELECT {EVENT_COLUMNS}, count(*) AS copies, count(DISTINCT source_file) AS files
    FROM (SELECT * REPLACE (epoch_ms(ts) AS ts) FROM log_events)
    WHERE {IS_COMPLETE_PLAY} GROUP BY ALL)"""


def _latest_plays_sql(feed: str, events_query: str) -> str:
    return f"""(
    SELECT session_id, item_in_session, true AS in_{feed},
           nullif(artist, '') AS {feed}_artist, nullif(song, '') AS {feed}_song
    FROM ({events_query}) WHERE page = 'NextSong' AND session_id >= 0 AND item_in_session >= 0
    QUALIFY row_number() OVER (
        PARTITION BY session_id, item_in_session ORDER BY source_file DESC, line_no DESC) = 1)"""


_JSON_EVENTS = f"SELECT * FROM {READABLE_LOG} WHERE source_file LIKE '%.json'"
_CSV_EVENTS = f"""
    SELECT * REPLACE ({parse_digits_sql("session_id", "bigint")} AS session_id,
                      {parse_digits_sql("item_in_session", "int")} AS item_in_session)
    FROM {CSV_RECORDS}"""

FEED_MISMATCHES = f"""
SELECT session_id, item_in_session,
       CASE WHEN in_json AND in_csv THEN 'different' WHEN in_json THEN 'json_only'
            ELSE 'csv_only' END AS status,
       json_artist, json_song, csv_artist, csv_song
FROM {_latest_plays_sql("json", _JSON_EVENTS)}
FULL JOIN {_latest_plays_sql("csv", _CSV_EVENTS)} USING (session_id, item_in_session)
WHERE in_json IS NULL OR in_csv IS NULL OR json_artist IS DISTINCT FROM csv_artist
   OR json_song IS DISTINCT FROM csv_song"""

LATE_ARRIVALS = """
SELECT landed_date, count(*) AS row_count, count(*) FILTER (delay BETWEEN 0 AND 1) AS on_time,
       count(*) FILTER (delay > 1) AS late, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (event_date IS NULL) AS undated, max(delay)::int AS max_delay_days,
       count(DISTINCT event_date) FILTER (delay > 1) AS days_reopened
FROM (SELECT landed_at::date AS landed_date, epoch_ms(ts)::date AS event_date,
             landed_date - event_date AS delay
      FROM log_events)
GROUP BY 1"""

SESSION_ITEM_GAPS = """
SELECT session_id, earlier + 1 AS first_missing, item - 1 AS last_missing,
       item - 1 - earlier AS missing_count
FROM (SELECT session_id, item_in_session AS item,
             lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) AS earlier
      FROM log_events WHERE session_id IS NOT NULL AND item_in_session >= 0)
WHERE item - 1 > earlier"""

USER_PROFILES = """
SELECT user_id, first_name, last_name, gender, level,
       count(*) FILTER (page = 'NextSong') > 0 AS in_plays,
       count(*) OVER (PARTITION BY user_id) AS profile_count
FROM log_events WHERE user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

SONG_VERSIONS = """
SELECT song_id, title, artist_id, year, duration,
       song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL AS complete,
       count(*) AS record_count
FROM song_records GROUP BY ALL"""


def _key_conflicts_sql(entity: str, attributes: list[str]) -> str:
    conflict_exprs = (
        f"CASE WHEN count(DISTINCT [{a}]) > 1 THEN '{a}' END" for a in attributes
    )
    return f"""
SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS record_count,
       count(DISTINCT ({", ".join(attributes)})) AS version_count,
       concat_ws(',', {", ".join(conflict_exprs)}) AS differing
FROM song_records WHERE {entity}_id IS NOT NULL GROUP BY 2 HAVING version_count > 1"""


KEY_CONFLICTS = f"""
{_key_conflicts_sql("song", ["artist_id", "duration", "title", "year"])}
UNION ALL
{_key_conflicts_sql("artist", ["artist_latitude", "artist_location", "artist_longitude", "artist_name"])}"""

DUPLICATE_SONGS = """
SELECT *, min(song_id) OVER recording AS kept_song_id, count(*) OVER recording AS id_count
FROM (SELECT DISTINCT artist_name, title, round(duration)::bigint AS seconds, song_id
      FROM song_records)
WHERE COLUMNS(*) IS NOT NULL
WINDOW recording AS (PARTITION BY artist_name, title, seconds) QUALIFY id_count > 1"""


def _key_collisions_sql(precision: str, time_format: str) -> str:
    return f"""
SELECT '{precision}' AS time_precision,
       md5(session_id || strftime(epoch_ms(ts), '{time_format}')) AS play_key, session_id,
       date_trunc('{precision}', epoch_ms(ts)) AS start_time, count(*) AS play_count,
       count(DISTINCT song) AS song_count
FROM {DISTINCT_EVENTS} WHERE page = 'NextSong' AND ts IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL HAVING play_count > 1"""


COLLIDING_PLAY_KEYS = f"""
{_key_collisions_sql("second", "%Y-%m-%d %H:%M:%S")}
UNION ALL
{_key_collisions_sql("millisecond", "%Y-%m-%d %H:%M:%S.%g")}"""

ROWS_BY_MATCH_RULE = f"""
SELECT epoch_ms(ts)::date AS play_date, count(DISTINCT (e.source_file, line_no)) AS plays,
       count(DISTINCT (e.source_file, line_no)) FILTER ({IS_EXACT_MATCH}) AS exact_first,
       count(*) FILTER ({IS_EXACT_MATCH}) AS exact_all,
       count(*) FILTER (song = title AND round(length) = round(duration)) AS rounded_all,
       count(*) FILTER (song = title AND floor(length) = floor(duration)) AS floored_all,
       count(song_id) AS artist_all,
       count(DISTINCT (ts, user_id, level, song_id, artist_id, session_id, location, user_agent))
           FILTER (song_id IS NOT NULL) AS artist_distinct
FROM log_events e LEFT JOIN song_records ON artist = artist_name AND song_id IS NOT NULL
WHERE {IS_USER_PLAY} GROUP BY 1"""

UNMATCHED_SONGS = f"""
WITH records AS (SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT artist, song,
       CASE WHEN NOT EXISTS (FROM records WHERE artist_name = artist) THEN 'unknown_artist'
            WHEN NOT EXISTS (FROM records WHERE artist_name = artist AND title = song)
            THEN 'unknown_title' ELSE 'other_length' END AS reason,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {DISTINCT_EVENTS} ANTI JOIN records ON {IS_EXACT_MATCH}
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song"""


def _normalize_text_sql(column: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({column})), ' '), ' +', ' ', 'g')"


# DuckDB's levenshtein counts bytes, so check for a single edit at each code point instead.
FUZZY_MATCHES = f"""
WITH records AS (
    SELECT *, {_normalize_text_sql("artist_name")} AS name, {_normalize_text_sql("title")} AS b FROM song_records
    WHERE song_id IS NOT NULL),
missed AS (
    SELECT DISTINCT artist, song, length, {_normalize_text_sql("artist")} AS name, {_normalize_text_sql("song")} AS a
    FROM log_events ANTI JOIN records ON {IS_EXACT_MATCH} WHERE page = 'NextSong')
SELECT artist, song, length, song_id, (a <> b)::int AS title_edits,
       abs(length - duration) AS length_gap
FROM missed JOIN records USING (name)
WHERE length_gap <= 2 AND list_bool_or(list_transform(
    range(1, length(a) + 2),
    lambda i: left(a, i - 1) = left(b, i - 1) AND (substr(a, i + 1) = substr(b, i + 1)
        OR substr(a, i + 1) = substr(b, i) OR substr(a, i) = substr(b, i + 1))))
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length ORDER BY title_edits, length_gap, song_id) = 1"""

ROW_COUNT_RECONCILIATION = f"""
SELECT source_file, line_count, line_count - plays AS other_pages, plays - complete AS incomplete,
       complete - play_count AS copies, play_count - stored_count AS unmatched,
       stored_count AS stored
FROM ({LOADED_FILES})
JOIN (SELECT source_file, count(*) FILTER (page = 'NextSong') AS plays,
             count(*) FILTER ({IS_COMPLETE_PLAY}) AS complete
      FROM log_events GROUP BY 1) USING (source_file)"""


def _song_attributes_sql(relation: str) -> str:
    return f"""(
    SELECT song_id, source_file, unnest(['title', 'artist_id', 'year', 'duration']) AS attribute,
           unnest([title, artist_id, nullif(year, 0)::varchar, duration::varchar]) AS value
    FROM (SELECT * FROM {relation}
          WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1))"""


IGNORED_SONG_CHANGES = f"""
SELECT song_id, later.source_file, attribute,
       CASE WHEN kept.value IS NULL THEN 'filled' WHEN later.value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change
FROM {_song_attributes_sql("song_records")} kept
JOIN {_song_attributes_sql(READABLE_SONGS)} later USING (song_id, attribute)
WHERE kept.value IS DISTINCT FROM later.value"""


def _foreign_key_check_sql(dimension: str, join_key: str) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, count(*) AS fact_rows,
           count(*) FILTER (partners = 0) AS orphans, count(*) FILTER (partners > 1) AS ambiguous,
           coalesce(sum(partners), 0)::bigint AS joined_rows
    FROM (SELECT (SELECT count(*) FROM "{dimension}" d WHERE d.{join_key} = f.{join_key}) AS partners
          FROM songplays f)"""


WAREHOUSE_FOREIGN_KEY_CHECKS = f"""
WITH events AS MATERIALIZED {READABLE_LOG},
records AS MATERIALIZED {READABLE_SONGS},
songplays AS MATERIALIZED ({WAREHOUSE_SONGPLAYS}),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events),
songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, round(duration) FROM records
    WHERE title IS NOT NULL AND duration IS NOT NULL),
artists AS (
    SELECT DISTINCT artist_id, artist, location, round(artist_latitude), round(artist_longitude)
    FROM records JOIN events ON artist = artist_name),
"time" AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM events)
SELECT *, orphans + ambiguous = 0 AS safe_to_join
FROM ({_foreign_key_check_sql("users", "user_id")}
      UNION ALL {_foreign_key_check_sql("songs", "song_id")}
      UNION ALL {_foreign_key_check_sql("artists", "artist_id")}
      UNION ALL {_foreign_key_check_sql("time", "start_time")})"""
