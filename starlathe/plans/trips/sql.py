"""DuckDB SQL equivalents of the trip queries, run against views named after the source tables."""

TRIPS_WITH_STATIONS = """
SELECT trip_id, from_station_id, origin.name AS from_name, origin.city AS from_city,
       to_station_id, destination.name AS to_name, destination.city AS to_city
FROM bike_trips
JOIN bike_stations origin ON origin.station_id = from_station_id
LEFT JOIN bike_stations destination ON destination.station_id = to_station_id
"""

LIFETIME_RIDES = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY ALL"

CITY_STATION_COUNTS = (
    "SELECT city, count(*) AS stations FROM bike_stations GROUP BY ALL"
)

RIDER_COHORT_TABLES = """
SELECT 'younger' AS cohort, trip_id, start_time, bikeid, birthyear, max(birthyear) OVER () AS extreme_birthyear
FROM bike_trips WHERE birthyear > 2000
UNION ALL
SELECT 'older', trip_id, start_time, bikeid, birthyear, min(birthyear) OVER ()
FROM bike_trips WHERE birthyear BETWEEN 1 AND 1945
"""
