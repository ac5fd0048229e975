"""DuckDB queries over the landed tables that compute each stream's expected output for tests."""

from playmart.plans.expected_sql import FACT_COLUMNS
from playmart.sources.expected_sql import (
    DISTINCT_EVENTS,
    EVENT_COLUMNS,
    IS_EXACT_MATCH,
    IS_USER_PLAY,
    PARSED_LOG,
    READABLE_LOG,
    READABLE_SONGS,
    first_record_per_key_sql,
)

LIVE_SONGPLAYS = f"""
SELECT {FACT_COLUMNS}
FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM {READABLE_LOG} WHERE {IS_USER_PLAY})
JOIN {first_record_per_key_sql(READABLE_SONGS)} ON {IS_EXACT_MATCH}"""

LIVE_USERS = """
WITH seen AS (
    SELECT DISTINCT user_id, first(first_name) OVER events AS first_name,
           first(last_name) OVER events AS last_name, first(gender) OVER events AS gender,
           last(level) OVER events AS level, epoch_ms(last(ts) OVER events) AS level_as_of
    FROM log_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    WINDOW events AS (PARTITION BY user_id ORDER BY ts, source_file, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT * FROM seen ANTI JOIN stored_users USING (user_id)
UNION ALL
SELECT user_id, u.first_name, u.last_name, u.gender, coalesce(seen.level, u.level), level_as_of
FROM stored_users u LEFT JOIN seen USING (user_id)"""

DEDUPLICATED_EVENTS = f"SELECT * FROM {DISTINCT_EVENTS}"

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, coalesce(level, 'unknown') AS level,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (status >= 400) AS errors,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listening_seconds
FROM log_events WHERE ts IS NOT NULL GROUP BY 1, 2"""

FILE_QUALITY = f"""
SELECT source_file, count(*) AS line_count, count(reason) AS unreadable,
       count(*) FILTER (is_play) AS plays,
       count(*) FILTER (is_play AND (ts IS NULL OR session_id IS NULL OR user_id IS NULL))
           AS incomplete,
       plays > 0 AND unreadable + incomplete <= line_count // 100 AS passed
FROM (SELECT *, reason IS NULL AND page = 'NextSong' AS is_play FROM {PARSED_LOG}) GROUP BY 1"""

LISTENING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM {DISTINCT_EVENTS} WHERE {IS_USER_PLAY}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS cuts
    FROM pauses)
SELECT user_id, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play, count(*) AS plays,
       coalesce(sum(length), 0) AS listening_seconds
FROM numbered GROUP BY user_id, cuts"""

TRENDING_ARTISTS = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(back) AS window_start, artist,
           count(DISTINCT user_id) AS listeners
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM log_events)
    WHERE {IS_USER_PLAY} AND artist <> '' GROUP BY ALL)
SELECT window_start, (row_number() OVER (
           PARTITION BY window_start ORDER BY listeners DESC, artist))::int AS position,
       artist, listeners
FROM counts QUALIFY position <= 10"""

CATALOG_MATCHES = f"""
SELECT e.source_file, line_no, song_id, artist_id,
       CASE WHEN r.landed_at <= e.landed_at THEN 'ready' WHEN song_id IS NOT NULL THEN 'waited'
            ELSE 'unmatched' END AS outcome
FROM log_events e LEFT JOIN song_records r
  ON {IS_EXACT_MATCH} AND song_id IS NOT NULL AND artist_id IS NOT NULL
 AND r.landed_at <= e.landed_at + INTERVAL 7 DAY
WHERE page = 'NextSong'
QUALIFY row_number() OVER (
    PARTITION BY e.source_file, line_no ORDER BY r.landed_at, r.source_file) = 1"""
