"""Expected output of the load jobs, as DuckDB SQL over the landed tables, for use in tests."""

from playmart.sources.expected_sql import (
    CSV_RECORDS,
    DISTINCT_EVENTS,
    EVENT_COLUMNS,
    IS_COMPLETE_PLAY,
    IS_EXACT_MATCH,
    IS_USER_PLAY,
    PARSED_LOG,
    PARSED_SONGS,
    READABLE_LOG,
    READABLE_SONGS,
    parse_digits_sql,
    parse_number_sql,
    first_record_per_key_sql,
)

_FACT_DETAILS = "user_id, level, song_id, artist_id, session_id, location, user_agent"
FACT_COLUMNS = f"epoch_ms(ts) AS start_time, {_FACT_DETAILS}"
_ARTIST_COLUMNS = """artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude"""


def _rounded_songplays(events: str, records: str) -> str:
    return f"""(
    SELECT date_trunc('second', epoch_ms(ts)) AS start_time, {_FACT_DETAILS}
    FROM {events} JOIN {records}
      ON song = title AND artist = artist_name AND round(length) = round(duration)
    WHERE {IS_USER_PLAY} AND session_id IS NOT NULL AND song_id IS NOT NULL)"""


def strict_star_ctes(events: str, records: str) -> str:
    """Return a WITH clause defining the strict load's `songs`, `artists`, `plays` and `matched`."""
    return f"""
WITH records AS (
    SELECT * FROM {records}
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
      AND artist_id IS NOT NULL AND artist_name IS NOT NULL),
songs AS (
    SELECT song_id, title, artist_id, duration FROM records
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1),
artists AS (
    SELECT artist_id, arg_min(artist_name, source_file) AS artist_name FROM records GROUP BY 1),
winners AS (
    SELECT * FROM songs JOIN artists USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) = 1),
plays AS (
    SELECT source_file, {EVENT_COLUMNS}, min(line_no) AS line_no FROM {events}
    WHERE {IS_COMPLETE_PLAY} GROUP BY ALL),
matched AS (SELECT * FROM plays JOIN winners ON {IS_EXACT_MATCH})"""


def _json_files(feed: str) -> str:
    return f"(SELECT * FROM {feed} WHERE source_file LIKE '%.json')"


STRICT_SONGPLAYS_WITHOUT_IDS = f"""
{strict_star_ctes(_json_files(READABLE_LOG), _json_files(READABLE_SONGS))}
SELECT {FACT_COLUMNS} FROM matched"""

LOADED_FILES = f"""
WITH plays AS (
    SELECT source_file, count(*) AS play_count, count(song_id) AS stored_count
    FROM (SELECT DISTINCT source_file, {EVENT_COLUMNS} FROM log_events WHERE {IS_COMPLETE_PLAY})
    LEFT JOIN {first_record_per_key_sql()} ON {IS_EXACT_MATCH} GROUP BY 1)
SELECT source_file, line_count, coalesce(play_count, 0) AS play_count,
       coalesce(stored_count, 0) AS stored_count
FROM (SELECT source_file, count(*) AS line_count FROM log_events GROUP BY 1)
LEFT JOIN plays USING (source_file)"""

WAREHOUSE_SONGPLAYS = f"""
SELECT row_number() OVER (
           ORDER BY start_time, user_id, level NULLS FIRST, song_id, artist_id, session_id,
                    location NULLS FIRST, user_agent NULLS FIRST) - 1 AS songplay_id, *
FROM (
    SELECT DISTINCT {FACT_COLUMNS} FROM {READABLE_LOG} JOIN {READABLE_SONGS} ON artist = artist_name
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL)"""

HASH_KEYED_SONGPLAYS = f"""
SELECT md5(session_id || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, *
FROM {_rounded_songplays(READABLE_LOG, READABLE_SONGS)}"""

_LAKE_SONGS = f"""(
    SELECT * EXCLUDE (source_file) FROM {READABLE_SONGS}
    WHERE regexp_full_match(source_file, 'song_data(/[^/]*){{4}}'))"""

LAKE_SONGS_AND_ARTISTS = f"""
WITH records AS (SELECT * REPLACE (nullif(artist_id, '') AS artist_id) FROM {_LAKE_SONGS})
SELECT 'songs' AS table_name, song_id, title, artist_id, year, duration FROM records
UNION ALL BY NAME
SELECT 'artists' AS table_name, {_ARTIST_COLUMNS} FROM records"""

LAKE_SONGPLAYS_WITHOUT_IDS = f"""
SELECT {FACT_COLUMNS}, year(epoch_ms(ts))::int AS year, month(epoch_ms(ts))::int AS month
FROM {READABLE_LOG} JOIN {_LAKE_SONGS} ON artist = artist_name
WHERE page = 'NextSong' AND user_id IS NOT NULL
  AND regexp_full_match(source_file, 'log_data(/[^/]*){{3}}')"""

CONSOLIDATED_EVENTS = f"""
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location,
       session_id, song, user_id
FROM {CSV_RECORDS} WHERE artist IS NOT NULL"""

STAGED_EVENTS = f"""
SELECT * REPLACE (round(length)::decimal(18,0) AS length, epoch_ms(ts) AS ts,
                  epoch_ms(floor(registration)::bigint) AS registration)
FROM (SELECT {EVENT_COLUMNS} FROM {READABLE_LOG})"""

STAGED_SONGS = f"""
SELECT num_songs, artist_id, artist_name, round(artist_latitude)::decimal(18,0) AS artist_latitude,
       round(artist_longitude)::decimal(18,0) AS artist_longitude, artist_location, song_id, title,
       round(duration)::decimal(18,0) AS duration, year
FROM {READABLE_SONGS}"""


def _typed_csv(length_type: str) -> str:
    return f"""(
    SELECT * REPLACE (
        {parse_digits_sql("item_in_session", "int")} AS item_in_session, {parse_digits_sql("status", "int")} AS status,
        {parse_digits_sql("session_id", "bigint")} AS session_id, {parse_digits_sql("user_id", "bigint")} AS user_id,
        {parse_number_sql("length", length_type)} AS length,
        TRY_CAST(trunc({parse_number_sql("registration", "double")}) AS bigint) AS registration,
        TRY_CAST(trunc({parse_number_sql("ts", "double")}) AS bigint) AS ts)
    FROM {CSV_RECORDS})"""


STAGED_CSV_EVENTS = f"""
SELECT * EXCLUDE (source_file, line_no, landed_at) FROM {_typed_csv("double")}"""

UNREADABLE_JSON = f"""
SELECT 'log' AS feed, source_file, line_no, reason, raw_text FROM {PARSED_LOG}
WHERE reason IS NOT NULL
UNION ALL
SELECT 'song', source_file, 1, reason, raw_text FROM {PARSED_SONGS} WHERE reason IS NOT NULL"""

_LAST_WRITE_ORDER = "source_file DESC, line_no DESC"


def _latest_per_key_sql(key_columns: list[str], value_columns: str) -> str:
    return f"""
SELECT {", ".join(key_columns)}, {value_columns} FROM {_typed_csv("decimal(18,5)")}
WHERE artist IS NOT NULL AND {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}
QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)} ORDER BY {_LAST_WRITE_ORDER}) = 1"""


SESSION_ITEMS = _latest_per_key_sql(
    ["session_id", "item_in_session"], "artist, song, length"
)

USER_SESSIONS = _latest_per_key_sql(
    ["user_id", "session_id", "item_in_session"], "artist, song, first_name, last_name"
)

SONG_LISTENERS_AFTER_TWO_LOADS = f"""
SELECT song, user_id, first_name, last_name
FROM (SELECT * REPLACE ({parse_digits_sql("user_id", "bigint", "{1,18}")} AS user_id) FROM {CSV_RECORDS})
WHERE artist IS NOT NULL AND song IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song, user_id ORDER BY landed_at >= '2019-01-01' DESC, {_LAST_WRITE_ORDER}) = 1"""

DEFAULT_LOOKUP_RESULTS = f"""
SELECT 1 AS question, 1::bigint AS position, artist, song, length FROM ({SESSION_ITEMS})
WHERE session_id = 338 AND item_in_session = 4
UNION ALL BY NAME
SELECT 2 AS question, row_number() OVER (ORDER BY item_in_session) AS position,
       artist, song, first_name, last_name
FROM ({USER_SESSIONS}) WHERE user_id = 10 AND session_id = 182
UNION ALL BY NAME
SELECT 3 AS question, row_number() OVER (ORDER BY user_id) AS position, first_name, last_name
FROM ({_latest_per_key_sql(["song", "user_id"], "first_name, last_name")})
WHERE song = 'Lanterns Over Quillmere'"""

UPSERTED_USERS = f"""
WITH seen AS (
    SELECT DISTINCT user_id, first(first_name) OVER plays AS first_name,
           first(last_name) OVER plays AS last_name, first(gender) OVER plays AS gender,
           last(level) OVER plays AS level
    FROM log_events WHERE {IS_COMPLETE_PLAY}
    WINDOW plays AS (PARTITION BY user_id ORDER BY ts, item_in_session, source_file, line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT *, 'inserted' AS action FROM seen ANTI JOIN stored_users USING (user_id)
UNION ALL
SELECT user_id, u.first_name, u.last_name, u.gender, coalesce(seen.level, u.level),
       IF(coalesce(seen.level, u.level) IS DISTINCT FROM u.level, 'updated', 'unchanged')
FROM stored_users u LEFT JOIN seen USING (user_id)"""

LEVEL_HISTORY = f"""
WITH instants AS (
    SELECT user_id, ts, level FROM log_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY {_LAST_WRITE_ORDER}) = 1),
changes AS (
    SELECT * FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, row_number() OVER w AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER w) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)"""


def _insert_if_absent_sql(columns: str, key_column: str, predicate: str) -> str:
    return f"""
SELECT {columns}, origin
FROM (SELECT *, 'stored' AS origin FROM song_records
      UNION ALL BY NAME SELECT *, 'inserted' AS origin FROM {READABLE_SONGS})
WHERE {key_column} IS NOT NULL AND {predicate}
QUALIFY row_number() OVER (PARTITION BY {key_column} ORDER BY origin = 'inserted', source_file) = 1"""


MERGED_SONGS = _insert_if_absent_sql(
    "song_id, title, artist_id, year, duration",
    "song_id",
    "title IS NOT NULL AND duration IS NOT NULL",
)

MERGED_ARTISTS = _insert_if_absent_sql(
    _ARTIST_COLUMNS, "artist_id", "artist_name IS NOT NULL"
)

ARTISTS_BY_LOAD_MODE = f"""
WITH records AS (SELECT * FROM song_records WHERE artist_id IS NOT NULL)
SELECT DISTINCT 'append' AS load_mode, {_ARTIST_COLUMNS} FROM records WHERE landed_at < '2018-12-01'
UNION ALL SELECT DISTINCT 'append', {_ARTIST_COLUMNS} FROM records
UNION ALL SELECT DISTINCT 'truncate', {_ARTIST_COLUMNS} FROM records"""

ARTISTS_BY_LISTENER_LOCATION = """
SELECT DISTINCT artist_id, artist_name AS name, location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_records JOIN log_events ON artist = artist_name WHERE artist_id IS NOT NULL"""

EVENT_TIMES = """
SELECT start_time, hour(start_time)::int AS hour, day(start_time)::int AS day,
       week(start_time)::int AS week, month(start_time)::int AS month,
       year(start_time)::int AS year, isodow(start_time)::int - 1 AS weekday_mon0,
       dayofweek(start_time)::int AS weekday_sun0, dayofweek(start_time)::int + 1 AS weekday_sun1,
       count(*) FILTER (page = 'NextSong') AS play_rows
FROM (SELECT epoch_ms(ts) AS start_time, page FROM log_events WHERE ts IS NOT NULL)
GROUP BY start_time"""

SONGPLAY_TIMES = f"""
SELECT start_time, hour(start_time)::int AS hour, day(start_time)::int AS day,
       week(start_time)::int AS week, month(start_time)::varchar AS month,
       year(start_time)::int AS year, dayofweek(start_time)::varchar AS weekday
FROM {_rounded_songplays("log_events", "song_records")}"""

SERIAL_SONGPLAYS = f"""
SELECT row_number() OVER (ORDER BY landed_at, source_file, line_no) AS songplay_id, {FACT_COLUMNS}
FROM log_events JOIN {first_record_per_key_sql()} ON {IS_EXACT_MATCH} WHERE {IS_USER_PLAY}"""

BACKFILLED_MONTHS = f"""
WITH plays AS (
    SELECT epoch_ms(ts) AS start_time, min(landed_at) < '2019-01-15' AS early,
           max(landed_at) >= '2019-01-15' AS late
    FROM log_events SEMI JOIN {first_record_per_key_sql()} ON {IS_EXACT_MATCH}
    WHERE {IS_USER_PLAY} GROUP BY {EVENT_COLUMNS})
SELECT year(start_time)::int AS year, month(start_time)::int AS month,
       count(*) FILTER (early) AS rows_before, count(*) AS rows_after, bool_or(late) AS rewritten
FROM plays GROUP BY 1, 2"""

REPAIRED_SONGPLAYS = f"""
SELECT {FACT_COLUMNS}
FROM (SELECT * FROM {DISTINCT_EVENTS} ANTI JOIN {first_record_per_key_sql()} ON {IS_EXACT_MATCH})
JOIN {first_record_per_key_sql(READABLE_SONGS)} ON {IS_EXACT_MATCH}
WHERE {IS_USER_PLAY}"""

PLAY_VALIDATION_RESULTS = """
SELECT source_file, line_no, reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE WHEN ts IS NULL THEN 'null_start_time' WHEN user_id IS NULL THEN 'null_user_id'
                   WHEN length(level) > 50 THEN 'level_too_long'
                   WHEN length(location) > 100 THEN 'location_too_long'
                   WHEN length(user_agent) > 250 THEN 'user_agent_too_long' END AS reason
    FROM log_events WHERE page = 'NextSong')"""

SONG_VALIDATION_RESULTS = """
WITH faults AS (
    SELECT *, CASE WHEN song_id IS NULL THEN 'null_song_id' WHEN title IS NULL THEN 'null_title'
                   WHEN duration IS NULL THEN 'null_duration'
                   WHEN greatest(length(song_id), length(title), length(artist_id)) > 100
                   THEN 'too_long' END AS fault
    FROM song_records),
verdicts AS (
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY song_id, fault ORDER BY source_file) > 1
        THEN 'duplicate_key' END) AS reason
    FROM faults)
SELECT source_file, song_id, reason IS NULL AS accepted, reason FROM verdicts"""

_BATCH_NUMBER = (
    "1 + (landed_at >= '2018-12-01')::int + (landed_at >= '2019-01-01')::int"
)

INCREMENTAL_STAR = f"""
WITH records AS (
    SELECT *, {_BATCH_NUMBER} AS known_from FROM song_records
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
      AND artist_id IS NOT NULL AND artist_name IS NOT NULL),
songs AS (
    SELECT song_id, title, artist_id, year, duration, known_from FROM records
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY known_from, source_file) = 1),
artists AS (
    SELECT artist_id, first(artist_name ORDER BY known_from, source_file) AS artist_name
    FROM records GROUP BY 1),
logged AS (SELECT *, {_BATCH_NUMBER} AS delivery FROM log_events WHERE {IS_COMPLETE_PLAY}),
plays AS (
    SELECT *, row_number() OVER () AS play
    FROM (SELECT DISTINCT delivery, source_file, {EVENT_COLUMNS} FROM logged)),
seen AS (
    SELECT user_id, last(level ORDER BY ts, item_in_session, source_file, line_no) AS current_level,
           first(last_name ORDER BY delivery, ts, item_in_session, source_file, line_no) AS name
    FROM logged GROUP BY 1)
SELECT delivery, epoch_ms(ts) AS start_time, user_id, session_id, plays.level, song_id, artist_id,
       year, IF(kept.user_id IS NULL, name, kept.last_name) AS last_name, current_level
FROM plays JOIN (FROM songs JOIN artists USING (artist_id))
       ON {IS_EXACT_MATCH} AND known_from <= delivery
     JOIN seen USING (user_id) LEFT JOIN stored_users AS kept USING (user_id)
QUALIFY row_number() OVER (PARTITION BY play ORDER BY song_id) = 1"""

REPUBLISHED_LAKE = f"""
WITH songs AS {_LAKE_SONGS},
plays AS (
    SELECT *, year(epoch_ms(ts))::int AS y, month(epoch_ms(ts))::int AS m FROM {READABLE_LOG}
    WHERE page = 'NextSong' AND regexp_full_match(source_file, 'log_data(/[^/]*){{3}}'))
SELECT *, count(*) AS row_count FROM (
    SELECT 'time' AS table_name, y AS year, m AS month FROM plays
    UNION ALL SELECT 'songplays', y, m FROM plays JOIN songs ON artist = artist_name
              WHERE user_id IS NOT NULL
    UNION ALL SELECT 'songs', year, NULL FROM songs
    UNION ALL SELECT 'artists', NULL, NULL FROM songs WHERE landed_at < '2018-12-01'
    UNION ALL SELECT 'users', NULL, NULL FROM plays WHERE landed_at < '2018-12-01')
GROUP BY ALL"""

ARCHIVED_LINES = f"""
SELECT source_file, line_no, page, ts,
    IF(json_type(doc, 'appVersion') = 'VARCHAR', doc ->> 'appVersion', NULL) AS app_version,
    IF(json_type(doc, 'offline') = 'BOOLEAN', (doc ->> 'offline') = 'true', NULL) AS offline,
    IF(json_type(doc, '$.trial.page') = 'VARCHAR', doc ->> '$.trial.page', NULL) AS trial_page,
    IF(json_type(doc, '$.trial.arm') LIKE '%BIGINT',
       TRY_CAST(doc ->> '$.trial.arm' AS bigint), NULL) AS trial_arm,
    IF(json_type(doc, 'tags') = 'ARRAY', list_transform(
        json_extract(doc, '$.tags[*]'),
        lambda tag: IF(json_type(tag) = 'VARCHAR', tag ->> '$', NULL)), NULL) AS tags
FROM (SELECT *, TRY_CAST(raw_text AS JSON) AS doc FROM {READABLE_LOG})"""

_EVENT_MONTH = "coalesce(strftime(epoch_ms(ts), '%Y-%m'), 'undated')"

ERASURE_RECEIPT = f"""
WITH active AS (
    SELECT user_id FROM log_events WHERE epoch_ms(ts) >= '2019-01-01' AND user_id IS NOT NULL),
marked AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (FROM active) AS erased FROM (
        SELECT 'users' AS table_name, 'all' AS period, user_id FROM stored_users
        UNION ALL SELECT 'events', {_EVENT_MONTH}, user_id FROM log_events))
SELECT table_name, period, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
       count(DISTINCT user_id) FILTER (erased) AS users_erased
FROM marked GROUP BY ALL"""

RECLAIMED_ROWS = f"""
WITH plays AS (
    SELECT {EVENT_COLUMNS}, count(*) AS copies FROM log_events
    WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY ALL)
SELECT position, action, action <> 'drop' AS table_exists,
       coalesce(n, 0)::bigint AS live_rows, live_rows AS disk_rows
FROM (
    SELECT 1 AS position, 'load' AS action, sum(copies) AS n FROM plays
    UNION ALL SELECT 2, 'replace_month', sum(IF({_EVENT_MONTH} = '2018-12', 1, copies)) FROM plays
    UNION ALL SELECT 3, 'truncate', 0
    UNION ALL SELECT 4, 'reload', count(*) FROM plays
    UNION ALL SELECT 5, 'drop', 0)"""

EVENT_MONTHS = f"""
SELECT {_EVENT_MONTH} AS month, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
       epoch_ms(min(ts)) AS first_event, epoch_ms(max(ts)) AS last_event
FROM log_events GROUP BY 1"""

SORT_KEY_RANGES = f"""
WITH keyed AS (
    SELECT 'users' AS table_name, first_name AS sort_value FROM (
        SELECT DISTINCT user_id, first_name, last_name, gender, level FROM log_events
        WHERE user_id IS NOT NULL)
    UNION ALL SELECT DISTINCT 'time', strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g')
              FROM log_events WHERE ts IS NOT NULL
    UNION ALL SELECT 'songs', title FROM (
        SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
        WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL)
    UNION ALL SELECT 'artists', name FROM (
        SELECT DISTINCT {_ARTIST_COLUMNS} FROM song_records
        WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL))
SELECT table_name, sort_value, last_position - n + 1 AS first_position, last_position FROM (
    SELECT *, (sum(n) OVER (PARTITION BY table_name ORDER BY sort_value NULLS LAST))::bigint
              AS last_position
    FROM (SELECT *, count(*) AS n FROM keyed GROUP BY ALL))"""

RESOLVED_SONGPLAYS_WITHOUT_IDS = f"""
SELECT {FACT_COLUMNS} FROM {DISTINCT_EVENTS} JOIN (
    FROM song_records QUALIFY row_number() OVER (
        PARTITION BY title, artist_name, duration ORDER BY song_id NULLS LAST, source_file) = 1)
    ON {IS_EXACT_MATCH}
WHERE {IS_USER_PLAY} AND song_id IS NOT NULL AND artist_id IS NOT NULL"""
