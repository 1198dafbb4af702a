"""Full loads of trips and stations, and their derived tables. A failed rebuild leaves the existing table intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.rows import union_with_label
from starlathe.operators.summaries import compute_group_stats
from starlathe.plans.trips import reports
from starlathe.session import run_concurrently
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import SOURCE_TABLES
from starlathe.sources.delimited import CsvFormat, read_csv
from starlathe.sources.lines import Source

TRIPS = Table("trips", SOURCE_TABLES["bike_trips"])
STATIONS = Table("stations", SOURCE_TABLES["bike_stations"], key=["station_id"])
STATION_TRAFFIC = Table(
    "station_traffic",
    {
        "station_id": "bigint",
        "station_name": "string",
        "num_departures": "bigint",
        "num_arrivals": "bigint",
    },
    key=["station_id", "station_name"],
)
LIFETIME_RIDES = Table(
    "lifetime_rides", {"bikeid": "bigint", "rides": "bigint"}, key=["bikeid"]
)
CITY_STATION_COUNTS = Table(
    "city_station_counts", {"city": "string", "stations": "bigint"}, key=["city"]
)
YOUNGER_RIDERS = Table("younger_riders", TRIPS.columns)
OLDER_RIDERS = Table("older_riders", TRIPS.columns)

# Birth year cutoffs for the two cohorts. A birth year of 0 means unknown.
YOUNGER_BIRTH_YEAR_CUTOFF = 2000
OLDER_BIRTH_YEAR_CUTOFF = 1945


def load_csv(
    source: Source,
    table: Table,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Create and load a table from CSV files, validate that it is not empty, and return the stored table."""
    return warehouse.replace_checked(
        table, read_csv(warehouse.spark, source, table.columns, csv_format)
    )


def load_station_traffic(
    trips_source: Source,
    stations_source: Source,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load and validate trips and stations, then rebuild the station traffic table only if both succeed."""
    trips, _ = run_concurrently(
        warehouse.spark,
        lambda: load_csv(trips_source, TRIPS, warehouse, csv_format),
        lambda: load_csv(stations_source, STATIONS, warehouse, csv_format),
    )
    return warehouse.replace(STATION_TRAFFIC, reports.station_traffic(trips))


def write_group_stats(
    warehouse: Warehouse,
    source: Table,
    destination: str,
    group_column: str,
    measure_column: str,
) -> DataFrame:
    """Overwrite ``destination`` with the max, min and mean of ``measure_column`` per ``group_column`` in ``source``."""
    stats = compute_group_stats(warehouse.read(source), group_column, measure_column)
    return warehouse.replace(
        Table(destination, dict(stats.dtypes), key=[group_column]), stats
    )


def load_trip_facts(
    trips_source: Source,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
    group_column: str = "bikeid",
    measure_column: str = "tripduration",
) -> DataFrame:
    """Load and validate trips, then write ``trip_facts``: by default the max, min and mean trip duration per bike."""
    load_csv(trips_source, TRIPS, warehouse, csv_format)
    return write_group_stats(
        warehouse, TRIPS, "trip_facts", group_column, measure_column
    )


def write_rider_cohorts(trips: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the trip tables for the younger and older rider cohorts."""
    birth_year = F.col("birthyear")
    younger_rider_trips = trips.where(birth_year > YOUNGER_BIRTH_YEAR_CUTOFF)
    older_rider_trips = trips.where(birth_year.between(1, OLDER_BIRTH_YEAR_CUTOFF))
    warehouse.replace_all(
        {YOUNGER_RIDERS: younger_rider_trips, OLDER_RIDERS: older_rider_trips}
    )


def read_rider_cohorts(warehouse: Warehouse) -> DataFrame:
    """Union both cohort tables, adding the maximum birth year for younger riders and the minimum for older riders."""
    cohorts = {}
    for name, table, agg_func in (
        ("younger", YOUNGER_RIDERS, F.max),
        ("older", OLDER_RIDERS, F.min),
    ):
        trips = warehouse.read(table)
        cohorts[name] = trips.withColumn(
            "extreme_birthyear", trips.agg(agg_func("birthyear")).scalar()
        )
    return union_with_label(cohorts, "cohort")
