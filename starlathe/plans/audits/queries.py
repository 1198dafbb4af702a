"""Validate the source tables against the constraints that the warehouse relies on."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators import quality
from starlathe.operators.rows import union_by_name, union_with_label
from starlathe.plans.plays.model import select_user_columns
from starlathe.sources.datasets import read_table

LOADED_TABLES = (
    "listen_events",
    "song_catalog",
    "bike_trips",
    "bike_stations",
    "film_payments",
    "film_rentals",
    "film_customers",
    "film_addresses",
    "films",
    "film_stores",
)

REQUIRED_COLUMNS = {
    "listen_events": ("ts", "session_id", "user_id"),
    "song_catalog": ("title", "artist_name"),
    "films": ("rating", "special_features"),
}

# Maximum length of each string column, in code points.
TEXT_WIDTHS = {
    "listen_events": {"song": 256, "user_agent": 256},
    "song_catalog": {"title": 256},
    "film_customers": {"email": 50},
    "film_addresses": {"address": 50},
    "bike_trips": {"from_station_name": 100},
}

# (child table, foreign key column, parent table). The parent's first column is its primary key.
FOREIGN_KEYS = (
    ("film_payments", "rental_id", "film_rentals"),
    ("film_payments", "customer_id", "film_customers"),
    ("film_rentals", "film_id", "films"),
    ("film_rentals", "store_id", "film_stores"),
    ("film_customers", "address_id", "film_addresses"),
    ("bike_trips", "from_station_id", "bike_stations"),
    ("bike_trips", "to_station_id", "bike_stations"),
)


def check_tables_have_rows(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = LOADED_TABLES,
    trip_months: Sequence[date] = (date(2019, 2, 1),),
    gate: bool = False,
) -> DataFrame:
    """Return row counts for the given tables and monthly trip loads.

    If ``gate`` is true, raise ``EmptyTableError`` listing any that are empty.
    """
    dfs = {name: read_table(spark, data_dir, name) for name in tables}
    for month in trip_months:
        starts_in_month = (
            F.col("start_time")
            .cast("date")
            .between(month.replace(day=1), F.last_day(F.lit(month)))
        )
        dfs[f"trips_{month:%Y_%m}"] = read_table(spark, data_dir, "bike_trips").where(
            starts_in_month
        )
    if gate:
        quality.require_rows(dfs)
    return quality.check_row_counts(dfs)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary key values for trips, songs, session items and users."""
    events = read_table(spark, data_dir, "listen_events")
    users = select_user_columns(events.where(F.col("user_id") != "")).distinct()
    duplicates = {
        "trips": quality.find_duplicate_keys(
            read_table(spark, data_dir, "bike_trips"), ["trip_id"]
        ),
        "songs": quality.find_duplicate_keys(
            read_table(spark, data_dir, "song_catalog"), ["song_id"]
        ),
        "session_items": quality.find_duplicate_keys(
            events, ["session_id", "item_in_session"]
        ),
        "users": quality.find_duplicate_keys(users, ["user_id"]),
    }
    return union_with_label(duplicates, "key_name")


def check_required_and_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that violate the warehouse's not-null and maximum length constraints."""
    violations = {
        name: quality.count_column_violations(
            read_table(spark, data_dir, name),
            REQUIRED_COLUMNS.get(name, ()),
            TEXT_WIDTHS.get(name),
        )
        for name in REQUIRED_COLUMNS | TEXT_WIDTHS
    }
    return union_with_label(violations, "table_name")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, returning the foreign key values that have no parent row."""

    def check_foreign_key(child: str, column: str, parent: str) -> DataFrame:
        parent_df = read_table(spark, data_dir, parent)
        orphans = quality.find_orphans(
            read_table(spark, data_dir, child), column, parent_df, parent_df.columns[0]
        )
        return orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )

    return union_by_name(
        check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
    )
