"""Reports on trips and stations. Trip rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.joins import Dimension, join_dimensions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each station's quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into a departure row and an arrival row, each with its own ``station_id``."""

    def build_endpoint(station_id_col: str, is_departure: bool) -> Column:
        return F.struct(
            F.col(station_id_col).alias("station_id"),
            F.lit(is_departure).alias("is_departure"),
        )

    return trips.select(
        "*",
        F.inline(
            F.array(
                build_endpoint("from_station_id", True),
                build_endpoint("to_station_id", False),
            )
        ),
    )


def traffic_count_aggregates() -> tuple[Column, Column]:
    """Return the departure and arrival count aggregates for the output of :func:`explode_trip_endpoints`."""
    return F.count_if("is_departure").alias("num_departures"), F.count_if(
        ~F.col("is_departure")
    ).alias("num_arrivals")


def station_traffic(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals for stations that have both. A renamed station's counts repeat for each name."""
    names = (
        trips.select("from_station_id", "from_station_name")
        .distinct()
        .toDF("station_id", "station_name")
    )
    counts = (
        explode_trip_endpoints(trips)
        .groupBy("station_id")
        .agg(*traffic_count_aggregates())
        .where(F.col("num_arrivals") > 0)
    )
    return names.join(counts, "station_id")


def join_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up the name and city of each trip's origin (inner join) and destination (left join)."""
    station_dim = Dimension(stations.select("station_id", "name", "city"), "station_id")
    origin = station_dim.in_role("from_")
    destination = station_dim.in_role("to_", optional=True)
    enriched_df = join_dimensions(
        trips.select("trip_id", origin.key, destination.key), [origin, destination]
    )
    return enriched_df.select(
        "trip_id", *origin.rows.columns, *destination.rows.columns
    )


def count_rides_per_bike(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count("*").alias("rides"))


def count_stations_per_city(stations: DataFrame) -> DataFrame:
    return stations.groupBy("city").agg(F.count("*").alias("stations"))


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate duration quantiles per start station, using mergeable sketches to avoid a sort."""
    quantiles = F.percentile_approx(
        "tripduration", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count("*").alias("trips"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def compute_monthly_totals(monthly_trips: DataFrame) -> DataFrame:
    """Compute control totals for each loaded month, for reconciliation against the source delivery."""
    return monthly_trips.groupBy("year", "month").agg(
        F.count("*").alias("trips"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.sum("tripduration").alias("total_duration"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
