"""DuckDB SQL versions of the song-play queries, run against views named after the source tables."""

NUMERIC_USER = (
    "CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END"
)
TYPED_EVENTS = f"(SELECT * REPLACE ({NUMERIC_USER} AS user_id) FROM listen_events)"
TYPED_PLAYS = f"(SELECT * FROM {TYPED_EVENTS} WHERE page = 'NextSong')"
DISTINCT_PLAYS = (
    "(SELECT DISTINCT * EXCLUDE (file_date) FROM listen_events WHERE page = 'NextSong')"
)
DISTINCT_RECORDS = "(SELECT DISTINCT * EXCLUDE (file_path) FROM song_catalog)"
TS_TRUNCATED_TO_SECOND = "date_trunc('second', epoch_ms(ts))"

_CLEANED_TEXT = ", ".join(
    f"CASE WHEN trim({name}, ' ') <> '' THEN left({name}, 256) END AS {name}"
    for name in (
        "artist",
        "song",
        "level",
        "first_name",
        "last_name",
        "gender",
        "location",
        "user_agent",
    )
)
CLEANED_PLAYS = f"(SELECT * REPLACE ({_CLEANED_TEXT}) FROM {TYPED_PLAYS})"
COMPLETE_PLAYS = f"(FROM {CLEANED_PLAYS} WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id IS NOT NULL)"

_USER_COLUMNS = "user_id, first_name, last_name, gender, level"
_ARTIST_COLUMNS = """artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
artist_longitude AS longitude"""
_CALENDAR_COLUMNS = """start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
month(start_time)::INT AS month, year(start_time)::INT AS year"""
_EVENT_TIMES = "(SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events WHERE ts IS NOT NULL)"


def _users_with_latest_level_sql(condition: str) -> str:
    return f"""
SELECT user_id, first_name, last_name, gender,
       first_value(level) OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST) AS level
FROM {TYPED_PLAYS} WHERE {condition}
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST) = 1
"""


def _match_coverage_sql(rule: str, condition: str) -> str:
    return f"""
SELECT '{rule}' AS match_rule, count(*) AS plays, count(*) FILTER (matches > 0) AS matched_plays,
       count(*) FILTER (matches > 1) AS ambiguous_plays, coalesce(sum(matches), 0)::BIGINT AS matched_pairs
FROM (SELECT (SELECT count(*) FROM song_catalog WHERE title = song AND artist_name = artist AND {condition}) AS matches
      FROM listen_events WHERE page = 'NextSong')
"""


TOP_SONGS_BY_MONTH = """
WITH ids AS (SELECT title AS song, artist_name AS artist, min(song_id) AS song_id FROM song_catalog GROUP BY ALL),
counts AS (
    SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, level, song_id,
           count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM listen_events JOIN ids USING (song, artist)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL)
SELECT year, month, level,
       row_number() OVER (PARTITION BY year, month, level ORDER BY plays DESC, song_id)::INT AS place,
       song_id, plays, listeners
FROM counts QUALIFY place <= 10
"""

PLAY_MATCH_COVERAGE = " UNION ALL ".join(
    [
        _match_coverage_sql("title_artist", "true"),
        _match_coverage_sql("rounded_duration", "round(duration) = round(length)"),
        _match_coverage_sql("exact_duration", "duration = length"),
    ]
)

SONGS_MISSING_FROM_CATALOG = """
SELECT song, artist, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
FROM listen_events ANTI JOIN song_catalog ON title = song AND artist_name = artist
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
"""

USERS_UPSERT_LEVEL = _users_with_latest_level_sql(
    "user_id IS NOT NULL AND ts IS NOT NULL"
)

ARTISTS_INSERT_IGNORE = f"""
SELECT {_ARTIST_COLUMNS} FROM song_catalog QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
"""

SESSION_PLAYLISTS_UPSERT = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name || ' ' || last_name AS user_name
FROM {TYPED_PLAYS} WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_id, item_in_session
    ORDER BY file_date DESC, ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
"""

LAKE_SONGS_PARTITIONED = (
    f"SELECT song_id, title, artist_id, year, duration FROM {DISTINCT_RECORDS}"
)

DIM_TIME = f"""
SELECT {_CALENDAR_COLUMNS}, isodow(start_time)::INT - 1 AS weekday_mon0, dayofweek(start_time)::INT AS weekday_sun0,
       dayofweek(start_time)::INT + 1 AS weekday_sun1, isodow(start_time)::INT AS weekday_mon1
FROM {_EVENT_TIMES}
"""

DIM_USERS_UPSERT = _users_with_latest_level_sql("user_id IS NOT NULL")

DIM_SONGS_UPSERT = """
SELECT song_id, title, artist_id, year, duration
FROM song_catalog QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
"""

DIM_ARTISTS_UPSERT = ARTISTS_INSERT_IGNORE

DIM_TIME_UPSERT = f"""
SELECT {_CALENDAR_COLUMNS}, isodow(start_time)::INT - 1 AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM {TYPED_PLAYS} WHERE ts IS NOT NULL)
"""

DIM_USERS_STAGED = (
    f"SELECT DISTINCT {_USER_COLUMNS} FROM {TYPED_EVENTS} WHERE user_id IS NOT NULL"
)

DIM_SONGS_STAGED = """
SELECT DISTINCT song_id, title, artist_id, year, round(duration)::DECIMAL(18,0) AS duration FROM song_catalog
"""

DIM_ARTISTS_STAGED = f"SELECT DISTINCT {_ARTIST_COLUMNS} FROM song_catalog"

DIM_TIME_STAGED = f"SELECT {_CALENDAR_COLUMNS}, dayofweek(start_time)::INT AS weekday FROM {_EVENT_TIMES}"

DIM_USERS_LAKE = f"SELECT {_USER_COLUMNS} FROM {DISTINCT_PLAYS}"

DIM_ARTISTS_LAKE = f"SELECT {_ARTIST_COLUMNS} FROM {DISTINCT_RECORDS}"

DIM_TIME_LAKE = f"""
SELECT {_CALENDAR_COLUMNS}, dayofweek(start_time)::INT + 1 AS weekday
FROM (SELECT {TS_TRUNCATED_TO_SECOND} AS start_time FROM {DISTINCT_PLAYS})
"""

DIM_USERS_REFRESH = (
    f"SELECT DISTINCT {_USER_COLUMNS} FROM {CLEANED_PLAYS} WHERE user_id IS NOT NULL"
)

DIM_ARTISTS_REFRESH = f"""
SELECT DISTINCT * REPLACE (round(latitude)::DECIMAL(18,0) AS latitude, round(longitude)::DECIMAL(18,0) AS longitude)
FROM (SELECT {_ARTIST_COLUMNS} FROM song_catalog)
"""

DIM_TIME_REFRESH = f"""
SELECT {_CALENDAR_COLUMNS}, dayofweek(start_time)::INT AS weekday
FROM (SELECT DISTINCT {TS_TRUNCATED_TO_SECOND} AS start_time FROM {COMPLETE_PLAYS})
"""

FIRST_MATCHES = f"""(
    SELECT title, name, duration, song_id, artist_id
    FROM (FROM song_catalog QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1)
    JOIN ({DIM_ARTISTS_UPSERT}) USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY file_path) = 1)"""

STORED_WAREHOUSE_SQL = f"""
SELECT epoch_ms(ts) AS start_time, (isodow(start_time) - 1)::INT AS weekday, user_id, plays.level,
       users.level AS current_level, song_id, title, name AS artist_name
FROM {TYPED_PLAYS} plays JOIN {FIRST_MATCHES} ON title = song AND name = artist AND duration = length
LEFT JOIN ({DIM_USERS_UPSERT}) users USING (user_id)
"""

USER_LEVEL_HISTORY = f"""
WITH instants AS (
    SELECT user_id, ts, max(level) AS level FROM {TYPED_PLAYS}
    WHERE user_id IS NOT NULL AND level IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL),
changes AS (FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER own)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER own) AS valid_to
FROM changes WINDOW own AS (PARTITION BY user_id ORDER BY ts)
"""
