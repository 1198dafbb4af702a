"""DuckDB reference queries for the audits, run against views named after the source tables."""


def _row_count_sql(name: str, rows: str | None = None) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {rows or name}"


def _column_rule_sql(table: str, column: str, max_len: int | None = None) -> str:
    name, is_violation = (
        ("width", f"length({column}) > {max_len}")
        if max_len
        else ("required", f"{column} IS NULL")
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS rule_name, count(*) AS rows_checked,
       count(*) FILTER ({is_violation}) AS violations, violations = 0 AS passed
FROM {table}
"""


def _orphan_keys_sql(child: str, column: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, child.{column} AS missing_id, count(*) AS orphan_rows
FROM {child} child ANTI JOIN {parent} parent ON parent.{parent_key} = child.{column}
WHERE child.{column} IS NOT NULL GROUP BY ALL
"""


CHECK_TABLES_HAVE_ROWS = " UNION ALL ".join(
    [
        *map(
            _row_count_sql,
            [
                "listen_events",
                "song_catalog",
                "bike_trips",
                "bike_stations",
                "film_payments",
            ],
        ),
        *map(
            _row_count_sql,
            [
                "film_rentals",
                "film_customers",
                "film_addresses",
                "films",
                "film_stores",
            ],
        ),
        _row_count_sql(
            "trips_2019_02",
            "bike_trips WHERE strftime(start_time, '%Y-%m') = '2019-02'",
        ),
    ]
)

CHECK_UNIQUE_KEYS = """
SELECT key_name, key_value, count(*) AS occurrences
FROM (SELECT 'trips' AS key_name, trip_id::VARCHAR AS key_value FROM bike_trips
      UNION ALL SELECT 'songs', song_id FROM song_catalog
      UNION ALL SELECT 'session_items', session_id || '/' || item_in_session FROM listen_events
      UNION ALL SELECT 'users', nullif(user_id, '')
                FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events))
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_REQUIRED_AND_WIDTH = " UNION ALL ".join(
    [
        _column_rule_sql("listen_events", "ts"),
        _column_rule_sql("listen_events", "session_id"),
        _column_rule_sql("listen_events", "user_id"),
        _column_rule_sql("song_catalog", "title"),
        _column_rule_sql("song_catalog", "artist_name"),
        _column_rule_sql("films", "rating"),
        _column_rule_sql("films", "special_features"),
        _column_rule_sql("listen_events", "song", 256),
        _column_rule_sql("listen_events", "user_agent", 256),
        _column_rule_sql("song_catalog", "title", 256),
        _column_rule_sql("film_customers", "email", 50),
        _column_rule_sql("film_addresses", "address", 50),
        _column_rule_sql("bike_trips", "from_station_name", 100),
    ]
)

CHECK_REFERENCES = " UNION ALL ".join(
    [
        _orphan_keys_sql("film_payments", "rental_id", "film_rentals", "rental_id"),
        _orphan_keys_sql(
            "film_payments", "customer_id", "film_customers", "customer_id"
        ),
        _orphan_keys_sql("film_rentals", "film_id", "films", "film_id"),
        _orphan_keys_sql("film_rentals", "store_id", "film_stores", "store_id"),
        _orphan_keys_sql(
            "film_customers", "address_id", "film_addresses", "address_id"
        ),
        _orphan_keys_sql(
            "bike_trips", "from_station_id", "bike_stations", "station_id"
        ),
        _orphan_keys_sql("bike_trips", "to_station_id", "bike_stations", "station_id"),
    ]
)
