"""DuckDB reference queries for testing the features and labels returned with model predictions."""

from playmart.sources.expected_sql import DISTINCT_EVENTS, IS_USER_PLAY

_USER_EVENTS = f"""(
    SELECT *, epoch_ms(ts)::date AS day, strftime(epoch_ms(ts), '%Y-%m') AS month
    FROM {DISTINCT_EVENTS} WHERE user_id IS NOT NULL)"""

FREE_USERS_OF_DECEMBER = f"""
SELECT user_id, count(*) FILTER (month = '2018-12' AND page = 'NextSong') AS plays,
       count(*) FILTER (month = '2018-12' AND page = 'Upgrade') AS upgrade_views,
       count(*) FILTER (month = '2019-01' AND page = 'Submit Upgrade') > 0 AS upgraded
FROM {_USER_EVENTS} GROUP BY 1
HAVING count(*) FILTER (month = '2018-12' AND level = 'free') > 0
   AND count(*) FILTER (month = '2018-12' AND level = 'paid') = 0"""

ACTIVE_USERS_OF_DECEMBER = f"""
SELECT user_id, (count(DISTINCT day) FILTER (month = '2018-12'))::int AS active_days,
       (DATE '2018-12-31' - max(day) FILTER (month = '2018-12'))::int AS idle_days,
       count(*) FILTER (month = '2019-01') = 0 AS churned
FROM {_USER_EVENTS} GROUP BY 1 HAVING active_days > 0"""

DAY_PART_SHARES = f"""
SELECT user_id, count(*) FILTER (hour < 6) / count(*) AS night,
       count(*) FILTER (hour BETWEEN 6 AND 11) / count(*) AS morning,
       count(*) FILTER (hour BETWEEN 12 AND 17) / count(*) AS afternoon,
       count(*) FILTER (hour > 17) / count(*) AS evening
FROM (SELECT user_id, hour(epoch_ms(ts)) AS hour FROM {DISTINCT_EVENTS} WHERE {IS_USER_PLAY})
GROUP BY 1"""

SONG_YEARS = """
SELECT song_id, IF(year > 0, year, NULL) AS known_year,
       coalesce(year > 0 AND landed_at < '2018-11-01', false) AS is_training
FROM song_records WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1"""

HOURLY_PLAYS = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS plays
FROM {DISTINCT_EVENTS} WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1"""

ARTISTS_HEARD = f"""
SELECT user_id, artist, epoch_ms(min(ts)) < '2019-01-01' AS in_training
FROM log_events WHERE {IS_USER_PLAY} AND artist <> '' GROUP BY 1, 2"""
