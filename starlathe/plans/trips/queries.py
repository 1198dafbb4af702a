"""Trip reports and jobs over a directory of source tables. Jobs write to a temporary warehouse by default."""

from pyspark.sql import DataFrame, SparkSession

from starlathe.plans.trips import jobs, reports
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_table


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with their origin station (inner join) and destination station (left join)."""
    return reports.join_stations(
        _read_trips(spark, data_dir), _read_stations(spark, data_dir)
    )


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles per start station, since outliers from lost bikes skew the mean."""
    return reports.approx_duration_quantiles(_read_trips(spark, data_dir))


def lifetime_rides(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the total ride count per bike to the warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark, "trips")
    return warehouse.replace(
        jobs.LIFETIME_RIDES, reports.count_rides_per_bike(_read_trips(spark, data_dir))
    )


def city_station_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the station count per city to the warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark, "trips")
    return warehouse.replace(
        jobs.CITY_STATION_COUNTS,
        reports.count_stations_per_city(_read_stations(spark, data_dir)),
    )


def rider_cohort_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the younger and older cohorts' trips and return them with their max and min birth year, respectively."""
    warehouse = warehouse or Warehouse.scratch(spark, "trips")
    jobs.write_rider_cohorts(_read_trips(spark, data_dir), warehouse)
    cohorts = jobs.read_rider_cohorts(warehouse)
    return cohorts.select(
        "cohort", "trip_id", "start_time", "bikeid", "birthyear", "extreme_birthyear"
    )


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations")
