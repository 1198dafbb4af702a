"""Normalised rental tables, the star schema derived from them, and a common sales view over either model."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import full_name
from starlathe.functions.times import calendar_fields, date_key, is_weekend
from starlathe.operators.joins import Dimension, join_skewed
from starlathe.operators.keys import with_dense_key
from starlathe.operators.star import Star
from starlathe.schemas import conform_to_schema, select_columns
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import SOURCE_TABLES, read_table

_ADDRESS_COLUMNS = select_columns(
    SOURCE_TABLES["film_addresses"],
    "address",
    "address2",
    "district",
    "city",
    "country",
    "postal_code",
)
_VALIDITY_COLUMNS = {"start_date": "date", "end_date": "date"}
_DATE_LEVELS = ("year", "quarter", "month", "day", "week")

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "date": "date",
        **dict.fromkeys(_DATE_LEVELS, "int"),
        "is_weekend": "boolean",
    },
    key=["date_key"],
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        **select_columns(
            SOURCE_TABLES["film_customers"],
            "customer_id",
            "first_name",
            "last_name",
            "email",
        ),
        **_ADDRESS_COLUMNS,
        "phone": "string",
        **select_columns(SOURCE_TABLES["film_customers"], "active", "create_date"),
        **_VALIDITY_COLUMNS,
    },
    key=["customer_key"],
)
DIM_MOVIE = Table(
    "dim_movie",
    {
        "movie_key": "bigint",
        **select_columns(
            SOURCE_TABLES["films"], "film_id", "title", "description", "release_year"
        ),
        "language": "string",
        "original_language": "string",
        **select_columns(
            SOURCE_TABLES["films"],
            "rental_duration",
            "length",
            "rating",
            "special_features",
        ),
    },
    key=["movie_key"],
)
DIM_STORE = Table(
    "dim_store",
    {
        "store_key": "bigint",
        "store_id": "bigint",
        **_ADDRESS_COLUMNS,
        **select_columns(
            SOURCE_TABLES["film_stores"], "manager_first_name", "manager_last_name"
        ),
        **_VALIDITY_COLUMNS,
    },
    key=["store_key"],
)
FACT_SALES = Table(
    "fact_sales",
    {
        "sales_key": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "movie_key": "bigint",
        "store_key": "bigint",
        "sales_amount": "decimal(5,2)",
    },
    key=["sales_key"],
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_MOVIE, DIM_STORE)


@dataclass(frozen=True)
class RentalTables:
    """The normalised rental source tables. Each has a unique ID, but referential integrity is not guaranteed."""

    payments: DataFrame
    rentals: DataFrame
    customers: DataFrame
    addresses: DataFrame
    films: DataFrame
    stores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RentalTables":
        table_names = (
            "film_payments",
            "film_rentals",
            "film_customers",
            "film_addresses",
            "films",
            "film_stores",
        )
        return cls(*(read_table(spark, data_dir, name) for name in table_names))


def build_date_dimension(payments: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct payment date."""
    date_col = F.col("date")
    payment_dates = payments.select(
        F.col("payment_date").cast("date").alias("date")
    ).distinct()
    return payment_dates.select(
        date_key(date_col).alias("date_key"),
        date_col,
        *calendar_fields(date_col, *_DATE_LEVELS),
        is_weekend(date_col).alias("is_weekend"),
    )


def build_customer_dimension(
    tables: RentalTables, load_date: date | None = None
) -> DataFrame:
    """Return one row per customer with a known address. No history is kept: both validity dates are the load date."""
    customers_with_address = join_skewed(
        tables.customers, tables.addresses, ["address_id"]
    )
    return conform_to_schema(
        customers_with_address.withColumns(
            {"customer_key": "customer_id", **_validity_dates(load_date)}
        ),
        DIM_CUSTOMER.columns,
    )


def build_movie_dimension(films: DataFrame) -> DataFrame:
    """Build the movie dimension with one row per film, including its language and optional original language."""
    column_mapping = {
        "movie_key": "film_id",
        "language": "language_name",
        "original_language": "original_language_name",
    }
    return conform_to_schema(films.withColumns(column_mapping), DIM_MOVIE.columns)


def build_store_dimension(
    tables: RentalTables, load_date: date | None = None
) -> DataFrame:
    """Build the store dimension with one row per store that has a known address."""
    stores_with_address = tables.stores.join(tables.addresses, "address_id")
    return conform_to_schema(
        stores_with_address.withColumns(
            {"store_key": "store_id", **_validity_dates(load_date)}
        ),
        DIM_STORE.columns,
    )


def build_sales_fact(tables: RentalTables, scratch: str | None = None) -> DataFrame:
    """Return one row per payment with a matching rental. Dimension keys are natural keys, so no lookup is needed."""
    surrogate_key, *columns = FACT_SALES.columns
    return with_dense_key(
        sales(tables).select(*columns), surrogate_key, scratch=scratch
    )


def sales(tables: RentalTables, *dimensions: str) -> Star:
    """Build a sales view over the normalised tables, keeping payments that match a rental and every named dimension.

    Supported dimensions are ``movie``, ``customer`` and ``store``, as in the star schema, plus ``payer`` (customer
    name) and ``cashier`` (store manager name), which do not require a matching address.
    """
    paid_at = F.col("payment_date")
    facts = tables.payments.select(
        "payment_id",
        "rental_id",
        F.col("customer_id").alias("customer_key"),
        F.col("amount").alias("sales_amount"),
        paid_at,
        date_key(paid_at).alias("date_key"),
        *calendar_fields(paid_at, *_DATE_LEVELS),
    )
    dimension_names = ("rental", *dimensions)
    return Star(
        facts,
        {name: _build_source_dimension(tables, name) for name in dimension_names},
        required=dimension_names,
    )


def read_stored_sales(warehouse: Warehouse) -> Star:
    """Read the sales star schema from the warehouse, using the same attribute names as :func:`sales`."""
    dimensions = {
        "date": Dimension(warehouse.read(DIM_DATE), "date_key"),
        "movie": Dimension(warehouse.read(DIM_MOVIE), "movie_key"),
        "customer": Dimension(warehouse.read(DIM_CUSTOMER), "customer_key"),
        "store": _build_store_location_dimension(warehouse.read(DIM_STORE)),
    }
    return Star(warehouse.read(FACT_SALES), dimensions)


def _build_source_dimension(tables: RentalTables, name: str) -> Dimension:
    store_key = F.col("store_id").alias("store_key")
    match name:
        case "rental":
            rentals = tables.rentals.select(
                "rental_id", F.col("film_id").alias("movie_key"), store_key
            )
            return Dimension(rentals, "rental_id")
        case "movie":
            return Dimension(build_movie_dimension(tables.films), "movie_key")
        case "customer":
            return Dimension(
                build_customer_dimension(tables), "customer_key", base=tables.customers
            )
        case "store":
            return replace(
                _build_store_location_dimension(build_store_dimension(tables)),
                base=tables.stores,
            )
        case "payer":
            payers = tables.customers.select(
                "customer_id", full_name("first_name", "last_name"), "active"
            )
            return Dimension(
                payers.toDF("customer_key", "customer_name", "active"), "customer_key"
            )
        case "cashier":
            cashier_name = full_name("manager_first_name", "manager_last_name").alias(
                "cashier_name"
            )
            return Dimension(tables.stores.select(store_key, cashier_name), "store_key")
    raise KeyError(f"Sales have no dimension {name!r}.")


def _build_store_location_dimension(stores: DataFrame) -> Dimension:
    """Prefix store address columns (e.g. ``store_country``) to distinguish them from customer address columns."""
    return Dimension(
        stores.select(F.col("store_key").alias("key"), *_ADDRESS_COLUMNS), "key"
    ).in_role("store_")


def _validity_dates(load_date: date | None) -> dict[str, Column]:
    return dict.fromkeys(
        _VALIDITY_COLUMNS, F.lit(load_date) if load_date else F.current_date()
    )
