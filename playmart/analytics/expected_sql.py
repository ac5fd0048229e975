"""DuckDB reference queries over the landed tables, used as expected results in analytics tests.

The `EXACT_*` queries return the exact values that approximate results are checked against.
"""

from playmart.plans.expected_sql import strict_star_ctes
from playmart.sources.expected_sql import (
    DISTINCT_EVENTS,
    IS_EXACT_MATCH,
    IS_USER_PLAY,
    first_record_per_key_sql,
)

_MATCHED_PLAYS = f"""(
    SELECT *, isodow(epoch_ms(ts))::int - 1 AS weekday
    FROM {DISTINCT_EVENTS} JOIN {first_record_per_key_sql()} ON {IS_EXACT_MATCH} WHERE {IS_USER_PLAY})"""
_SONG_TITLES = "(SELECT song_id, arg_min(title, source_file) AS song_title FROM song_records GROUP BY 1)"
_ARTIST_NAMES = """(
    SELECT artist_id, arg_min(artist_name, source_file) AS name FROM song_records GROUP BY 1)"""
_TIMED_PLAYS = f"""(
    SELECT *, epoch_ms(ts) AS start_time FROM {DISTINCT_EVENTS}
    WHERE page = 'NextSong' AND ts IS NOT NULL)"""
_USER_DAYS = f"""(
    SELECT DISTINCT user_id, epoch_ms(ts)::date AS day, level
    FROM log_events WHERE {IS_USER_PLAY})"""
_SESSION_ARTISTS = """(
    SELECT DISTINCT session_id, artist FROM log_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND artist <> '')"""

PLAYS_PER_USER = f"""
WITH logged AS (
    SELECT user_id, first_name, last_name FROM log_events ANTI JOIN stored_users USING (user_id)
    WHERE {IS_USER_PLAY}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, source_file, line_no) = 1),
users AS (SELECT * FROM logged UNION ALL SELECT user_id, first_name, last_name FROM stored_users)
SELECT users.*, count(*) AS count_songs FROM {_MATCHED_PLAYS} JOIN users USING (user_id)
GROUP BY ALL ORDER BY count_songs DESC"""

SONG_PLAYS_BY_WEEKDAY = f"""
SELECT song_title, name AS artist_name, weekday, count(*) AS count_plays
FROM {_MATCHED_PLAYS} JOIN {_SONG_TITLES} USING (song_id) JOIN {_ARTIST_NAMES} USING (artist_id)
GROUP BY ALL ORDER BY count_plays DESC"""

TOP_SONG_PER_ARTIST_WEEKDAY = f"""
SELECT artist_id, weekday, name AS artist_name, song_id, song_title, count(*) AS count_plays
FROM {_MATCHED_PLAYS} JOIN {_SONG_TITLES} USING (song_id) JOIN {_ARTIST_NAMES} USING (artist_id)
GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY artist_id, weekday ORDER BY count_plays DESC, song_id) = 1
"""

STAR_SONGS_PER_USER = f"""
{strict_star_ctes("log_events", "song_records")},
users AS (
    SELECT user_id, first_name, last_name FROM plays
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts, item_in_session, source_file, line_no) = 1)
SELECT users.*, count(*) AS count_songs FROM matched JOIN users USING (user_id)
GROUP BY ALL ORDER BY count_songs DESC"""

STAR_TOP_SONGS_BY_WEEKDAY = f"""
{strict_star_ctes("log_events", "song_records")}
SELECT artist_id, isodow(epoch_ms(ts))::int - 1 AS weekday, artist_name, song_id,
       title AS song_title, count(*) AS count_plays
FROM matched GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY artist_id, weekday ORDER BY count_plays DESC, song_id) = 1
"""

LISTENING_TIME_PER_ARTIST = f"""
SELECT user_id, artist_id, count(*) AS plays, sum(length) AS listening_seconds
FROM {_MATCHED_PLAYS} GROUP BY ALL"""

FAVOURITE_ARTISTS = f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id))::int AS position,
       artist_id, name AS artist_name, plays,
       plays / sum(plays) OVER (PARTITION BY user_id) AS share
FROM ({LISTENING_TIME_PER_ARTIST}) JOIN {_ARTIST_NAMES} USING (artist_id) QUALIFY position <= 3"""

LISTENING_BY_DECADE = f"""
SELECT IF(year > 0, year // 10 * 10, 0) AS decade, coalesce(level, 'unknown') AS level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
       sum(length) AS listening_seconds
FROM {_MATCHED_PLAYS} GROUP BY 1, 2"""

LISTENING_TOTALS = f"""
SELECT coalesce(day, month, 'all') AS period, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS listening_seconds
FROM (SELECT *, strftime(start_time, '%Y-%m') AS month, strftime(start_time, '%Y-%m-%d') AS day
      FROM {_TIMED_PLAYS})
GROUP BY ROLLUP (month, day) HAVING plays > 0"""

WEEKLY_HEATMAP = f"""
SELECT (slot // 24)::int AS weekday, (slot % 24)::int AS hour, count(ts) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS listening_seconds,
       count(*) FILTER (level = 'paid') / nullif(plays, 0) AS paid_share
FROM range(168) AS week(slot)
LEFT JOIN {_TIMED_PLAYS} ON slot = 24 * (isodow(start_time) - 1) + hour(start_time) GROUP BY slot"""

SESSION_SUMMARIES = f"""
SELECT session_id, arg_min(user_id, (ts, user_id)) AS user_id,
       count(DISTINCT user_id) AS user_count, epoch_ms(min(ts)) AS started_at,
       epoch_ms(max(ts)) AS ended_at, count(*) AS event_count, count(*) FILTER (is_play) AS plays,
       coalesce(sum(length) FILTER (is_play), 0) AS listening_seconds,
       count(*) FILTER (is_play AND play_follows) AS skips
FROM (
    SELECT *, page = 'NextSong' AS is_play, bool_or(page = 'NextSong') OVER (
        PARTITION BY session_id ORDER BY ts
        RANGE BETWEEN 1 FOLLOWING AND 29999 FOLLOWING) AS play_follows
    FROM {DISTINCT_EVENTS} WHERE session_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1"""

PEAK_CONCURRENCY = f"""
WITH plays AS (SELECT ts, floor(length)::bigint AS seconds FROM {_TIMED_PLAYS} WHERE length >= 1),
changes AS (SELECT ts, 1 AS change FROM plays UNION ALL SELECT ts + 1000 * seconds, -1 FROM plays),
loads AS (SELECT *, sum(change) OVER (ORDER BY ts) AS running FROM changes)
SELECT epoch_ms(ts)::date AS play_date, count(*) AS plays, max(running)::bigint AS peak_plays,
       epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_at
FROM loads WHERE change = 1 GROUP BY 1"""

DAILY_LISTENERS = f"""
WITH visits AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM {_USER_DAYS})
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS listeners,
       count(DISTINCT user_id) FILTER (day = play_date AND level = 'paid') AS paid_listeners,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners,
       count(DISTINCT user_id) AS listeners_7d
FROM (SELECT DISTINCT day AS play_date FROM visits)
JOIN visits ON day BETWEEN play_date - 6 AND play_date GROUP BY 1"""

WEEKLY_RETENTION = f"""
WITH visits AS (SELECT user_id, date_trunc('week', day)::date AS week FROM {_USER_DAYS}),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM visits JOIN members USING (user_id) GROUP BY 1, 2, 3"""


def _funnel_step_sql(
    previous_cte: str, previous_ts: str, step_ts: str, condition: str
) -> str:
    return f"""(
    SELECT *, (SELECT min(ts) FROM log_events e
               WHERE e.user_id = r.user_id AND ts > {previous_ts} AND {condition}) AS {step_ts}
    FROM {previous_cte} r)"""


UPGRADE_FUNNEL = f"""
WITH listened AS (
    SELECT user_id, min(ts) AS t1 FROM log_events WHERE {IS_USER_PLAY} AND level = 'free'
    GROUP BY 1),
viewed AS {_funnel_step_sql("listened", "t1", "t2", "page = 'Upgrade'")},
submitted AS {_funnel_step_sql("viewed", "t2", "t3", "page = 'Submit Upgrade'")},
paid AS {_funnel_step_sql("submitted", "t3", "t4", "page = 'NextSong' AND level = 'paid'")}
SELECT date_trunc('week', epoch_ms(t1))::date AS start_week, count(*) AS free_listeners,
       count(t2) AS viewed, count(t3) AS submitted, count(t4) AS paid_listeners,
       avg(t3 - t1) / 3600000 AS mean_hours_to_upgrade
FROM paid GROUP BY 1"""

WEEKLY_SONG_CHART = f"""
WITH ranking AS (
    SELECT date_trunc('week', start_time)::date AS week_start, artist, song,
           count(DISTINCT user_id) AS listeners, count(*) AS plays,
           row_number() OVER (
               PARTITION BY week_start ORDER BY listeners DESC, plays DESC, artist, song) AS place
    FROM {_TIMED_PLAYS} WHERE user_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT this.week_start, this.place::int AS position, this.artist, this.song, this.listeners,
       this.plays, prior.place AS previous_position
FROM ranking this LEFT JOIN ranking prior
  ON prior.week_start = this.week_start - 7 AND prior.artist = this.artist
 AND prior.song = this.song
WHERE this.place <= 20"""

TOP_ARTISTS_BY_REGION = """
WITH plays AS (
    SELECT coalesce(nullif(trim(regexp_extract(location, ',([^,]*)$', 1), ' '), ''), 'unknown')
               AS region,
           artist, user_id, count(DISTINCT user_id) OVER (PARTITION BY region) AS audience
    FROM log_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND artist IS NOT NULL),
counts AS (SELECT region, artist, audience, count(DISTINCT user_id) AS listeners FROM plays
           GROUP BY ALL)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY listeners DESC, artist))::int AS position,
       artist, listeners, listeners / audience AS reach
FROM counts QUALIFY position <= 5"""

ARTIST_IDENTITY_CLUSTERS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name FROM song_records
    WHERE artist_id IS NOT NULL),
reach(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN names a ON a.artist_id = other JOIN names b ON a.name = b.name)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1"""

RELATED_ARTISTS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY artist) AS total FROM {_SESSION_ARTISTS}),
pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.total + b.total - count(*)) AS similarity
    FROM members a JOIN members b USING (session_id) WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.total, b.total HAVING shared_sessions >= 2)
SELECT artist, (row_number() OVER (
           PARTITION BY artist ORDER BY similarity DESC, related_artist))::int AS position,
       related_artist, shared_sessions, similarity
FROM pairs QUALIFY position <= 5"""


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""(
    SELECT session_id, list_append(s.artists, m.artist) AS artists
    FROM {itemsets_cte} s JOIN {_SESSION_ARTISTS} m USING (session_id) WHERE m.artist > s.artists[-1]
    QUALIFY count(*) OVER (PARTITION BY s.artists, m.artist) >= 10)"""


FREQUENT_ARTIST_SETS = f"""
WITH singles AS (SELECT session_id, [artist] AS artists FROM {_SESSION_ARTISTS}),
pairs AS {_extend_itemsets_sql("singles")},
triples AS {_extend_itemsets_sql("pairs")},
quadruples AS {_extend_itemsets_sql("triples")}
SELECT artists, len(artists)::int AS set_size, count(*) AS sessions
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY 1"""

TRANSITION_RANK = """
WITH RECURSIVE plays AS (
    SELECT artist, lag(artist) OVER (
        PARTITION BY session_id ORDER BY ts, item_in_session, artist) AS earlier
    FROM log_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL
      AND item_in_session IS NOT NULL AND artist <> ''),
nodes AS (SELECT artist, count(*) OVER () AS n FROM plays GROUP BY artist),
links AS (
    SELECT earlier, artist, count(*) / sum(count(*)) OVER (PARTITION BY earlier) AS share
    FROM plays WHERE earlier <> artist GROUP BY 1, 2),
flows AS (
    SELECT * FROM links
    UNION ALL SELECT artist, artist, 0 FROM nodes
    UNION ALL SELECT stuck.artist, nodes.artist, 1 / nodes.n FROM nodes stuck, nodes
              WHERE stuck.artist NOT IN (SELECT earlier FROM links)),
ranks(step, artist, n, score) AS (
    SELECT 0, artist, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, flows.artist, n, 0.15 / n + 0.85 * sum(score * share)
    FROM ranks JOIN flows ON earlier = ranks.artist WHERE step < 20 GROUP BY 1, 2, 3)
SELECT artist, score FROM ranks WHERE step = 20"""

HEAVY_HITTER_SONGS = """
SELECT artist, song, count(*) AS estimated_plays, (sum(count(*)) OVER ())::bigint AS total_plays
FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY 1, 2 QUALIFY estimated_plays * 1000 >= total_plays"""

EXACT_ROLLING_LISTENERS = f"""
WITH visits AS (
    SELECT user_id, day, 'all' AS segment FROM {_USER_DAYS}
    UNION ALL SELECT * FROM {_USER_DAYS} WHERE level IN ('free', 'paid'))
SELECT play_date, segment, count(DISTINCT user_id) AS listeners_28d
FROM (SELECT DISTINCT day AS play_date, segment FROM visits) JOIN visits USING (segment)
WHERE day BETWEEN play_date - 27 AND play_date GROUP BY ALL"""

EXACT_ARTIST_REACH = f"""
SELECT artist, period, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, unnest([strftime(epoch_ms(ts), '%Y-%m'), 'all']) AS period FROM log_events)
WHERE {IS_USER_PLAY} AND artist <> '' GROUP BY ALL"""

EXACT_DAILY_TOTALS = f"""
SELECT strftime(day, '%Y-%m') AS month, level, list(seconds ORDER BY seconds) AS totals
FROM (SELECT user_id, start_time::date AS day, level, sum(length) AS seconds FROM {_TIMED_PLAYS}
      WHERE user_id IS NOT NULL AND level IS NOT NULL AND length IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

EXACT_SIMILAR_LISTENERS = """
WITH members AS (
    SELECT user_id, artist, count(*) OVER (PARTITION BY user_id) AS total FROM log_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND artist <> ''
    GROUP BY 1, 2 QUALIFY total >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_artists,
       count(*) / (a.total + b.total - count(*)) AS similarity
FROM members a JOIN members b USING (artist) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.total, b.total HAVING similarity >= 0.4"""
