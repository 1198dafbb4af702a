"""Schemas and readers for the source tables, each stored as a ``<name>.parquet`` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import folders
from starlathe.schemas import Columns, to_ddl

# One request to the music service. Timestamps are epoch milliseconds; user_id is empty for anonymous visitors.
EVENT_COLUMNS = {
    "user_id": "string",
    "session_id": "bigint",
    "item_in_session": "int",
    "ts": "bigint",
    "page": "string",
    "artist": "string",
    "song": "string",
    "length": "double",
    "level": "string",
    "auth": "string",
    "method": "string",
    "status": "int",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "location": "string",
    "user_agent": "string",
    "registration": "double",
}

# One record of the song catalog. The year is 0 if unknown.
SONG_RECORD_COLUMNS = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
}

SOURCE_TABLES: dict[str, Columns] = {
    "listen_events": {**EVENT_COLUMNS, "file_date": "date"},
    "song_catalog": {"file_path": "string", **SONG_RECORD_COLUMNS},
    "landing_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "feed": "string",
        "line": "string",
    },
    "bike_trips": {
        "trip_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "bikeid": "bigint",
        "tripduration": "decimal(16,2)",
        "from_station_id": "bigint",
        "from_station_name": "string",
        "to_station_id": "bigint",
        "to_station_name": "string",
        "usertype": "string",
        "gender": "string",
        "birthyear": "int",
    },
    "bike_stations": {
        "station_id": "bigint",
        "name": "string",
        "city": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "dpcapacity": "int",
        "online_date": "timestamp_ntz",
    },
    "film_payments": {
        "payment_id": "bigint",
        "customer_id": "bigint",
        "rental_id": "bigint",
        "amount": "decimal(5,2)",
        "payment_date": "timestamp_ntz",
    },
    "film_rentals": {
        "rental_id": "bigint",
        "rental_date": "timestamp_ntz",
        "inventory_id": "bigint",
        "film_id": "bigint",
        "store_id": "bigint",
        "customer_id": "bigint",
        "return_date": "date",
    },
    "film_customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "address_id": "bigint",
        "active": "int",
        "create_date": "timestamp_ntz",
    },
    "film_addresses": {
        "address_id": "bigint",
        "address": "string",
        "address2": "string",
        "district": "string",
        "city_id": "bigint",
        "city": "string",
        "country": "string",
        "postal_code": "string",
        "phone": "string",
    },
    "films": {
        "film_id": "bigint",
        "title": "string",
        "description": "string",
        "release_year": "int",
        "language_name": "string",
        "original_language_name": "string",
        "rental_duration": "int",
        "rental_rate": "decimal(4,2)",
        "length": "int",
        "rating": "string",
        "special_features": "array<string>",
    },
    "film_stores": {
        "store_id": "bigint",
        "manager_first_name": "string",
        "manager_last_name": "string",
        "address_id": "bigint",
    },
    "product_reviews": {
        "customer_id": "string",
        "review_date": "date",
        "review_rating": "int",
        "review_votes": "int",
        "review_helpful_votes": "int",
        "product_id": "string",
        "product_title": "string",
        "product_sales_rank": "bigint",
        "product_group": "string",
        "product_category": "string",
        "product_subcategory": "string",
        "similar_product_ids": "array<string>",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "part": {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
    },
    "supplier": {"s_suppkey": "bigint", "s_name": "string", "s_nationkey": "int"},
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_mktsegment": "string",
    },
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed's raw lines from the table that indexes the landing folder."""
    return read_table(spark, data_dir, "landing_lines").where(F.col("feed") == feed)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each source table found in ``data_dir`` as a temporary view, and return the view names."""
    table_names = [
        name
        for name in SOURCE_TABLES
        if folders.exists(spark, f"{data_dir}/{name}.parquet")
    ]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return table_names
