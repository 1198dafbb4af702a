"""The clickstream queries in DuckDB SQL, run against views named after the source tables."""

from starlathe.sources.datasets import EVENT_COLUMNS

_PLAYS = "listen_events WHERE page = 'NextSong'"
_IS_DOWNGRADE = "(page IS NOT DISTINCT FROM 'Submit Downgrade')::INT"


def _column_profile_sql(name: str, is_string: bool) -> str:
    number, text = (
        ("NULL::DOUBLE", name) if is_string else (f"{name}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""
SELECT '{name}' AS column_name, count({name}) AS value_count, avg({number}) AS mean, stddev_samp({number}) AS stddev,
       min({number}) AS min_number, max({number}) AS max_number, min({text}) AS min_text, max({text}) AS max_text
FROM listen_events
"""


EVENT_LOG_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, dtype == "string")
    for name, dtype in EVENT_COLUMNS.items()
)

DISTINCT_PAGES_AND_USERS = """
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS sort_position, value
FROM (SELECT 'page' AS column_name, page AS value FROM listen_events UNION SELECT 'user_id', user_id FROM listen_events)
"""

USER_ACTIVITY = """
SELECT user_id, first_name, ts, page, level, song, rank() OVER (ORDER BY ts NULLS FIRST) AS time_rank
FROM listen_events WHERE user_id = '1046'
"""

PLAYS_BY_HOUR = f"""
SELECT hour(epoch_ms(ts))::INT AS hour, count(*) AS plays FROM {_PLAYS} AND ts IS NOT NULL GROUP BY ALL
"""

SONG_TITLE_COUNTS = f"""
SELECT song AS title, lower(song) AS title_lower, count(*) AS plays FROM {_PLAYS} AND song IS NOT NULL GROUP BY ALL
"""

TOP_ARTIST = f"""
SELECT * FROM (SELECT artist, count(*) AS plays FROM {_PLAYS} AND artist IS NOT NULL GROUP BY ALL)
QUALIFY plays = max(plays) OVER ()
"""

PAGES_NOT_VISITED = """
SELECT page FROM listen_events WHERE page IS NOT NULL EXCEPT SELECT page FROM listen_events WHERE user_id = ''
"""

USERS_BY_GENDER = """
SELECT gender, count(DISTINCT user_id) AS users FROM listen_events WHERE gender IS NOT NULL GROUP BY ALL
"""

USER_DOWNGRADE_PHASES = f"""
SELECT user_id, session_id, item_in_session, ts, page, level, {_IS_DOWNGRADE} AS downgraded,
       sum({_IS_DOWNGRADE}) OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST)::BIGINT AS phase
FROM listen_events WHERE user_id <> '' AND session_id IS NOT NULL
"""

LISTENING_STRETCHES = """
SELECT user_id, stretch, count(*) AS plays
FROM (SELECT user_id, page, count(*) FILTER (page = 'Home') OVER (
          PARTITION BY user_id
          ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST, page
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS stretch
      FROM listen_events WHERE page IN ('NextSong', 'Home'))
WHERE page = 'NextSong' GROUP BY ALL
"""

PLAYS_BETWEEN_HOME_VISITS = """
WITH numbered AS (
    SELECT user_id, page,
           count(*) FILTER (page = 'Home') OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS stretch
    FROM listen_events WHERE page IN ('NextSong', 'Home'))
SELECT count(*) AS stretches, coalesce(sum(songs), 0)::BIGINT AS plays, avg(songs) AS average_plays
FROM (SELECT count(*) AS songs FROM numbered WHERE page = 'NextSong' GROUP BY user_id, stretch)
"""

CUSTOM_EVENT_COLUMNS = f"""
SELECT ts, page, song, hour(epoch_ms(ts))::VARCHAR AS hour_text, hour(epoch_ms(ts))::INT AS hour_number,
       {_IS_DOWNGRADE} AS downgraded, lower(song) AS song_lower
FROM listen_events
"""

# Exact counts for validating the active user estimates.
EXACT_ACTIVE_USERS = """
WITH seen AS (SELECT epoch_ms(ts)::DATE AS day, user_id FROM listen_events WHERE user_id <> '' AND ts IS NOT NULL)
SELECT day AS event_date, count(*) AS events, count(DISTINCT user_id) AS daily_users,
       (SELECT count(DISTINCT user_id) FROM seen WHERE seen.day BETWEEN today.day - 29 AND today.day) AS users_30_days
FROM seen today GROUP BY day
"""
