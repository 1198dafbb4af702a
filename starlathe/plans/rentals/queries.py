"""Rental reports and jobs over a directory of source tables. Without a ``warehouse``, results go to scratch space.

Reports with a ``star`` parameter accept the path to a stored star schema. When it is set, they read only that path.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.keys import with_sequence_key
from starlathe.operators.ordering import SortOrder, descending, to_sort_keys
from starlathe.operators.ranking import top_k
from starlathe.operators.star import (
    Grouping,
    Star,
    get_cube_groupings,
    stacked_subtotals,
)
from starlathe.plans.rentals import model, reports
from starlathe.plans.rentals.model import RentalTables
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_table

LOAD_DATE = date(2018, 3, 1)
CUBE_LEVELS = ("day", "rating", "city")
DICE_FILTERS = {
    "rating": ("PG", "PG-13"),
    "city": ("Bellevue", "Lancaster"),
    "day": (1, 15, 30),
}
PAYMENT_ORDER = ("payment_date", descending("amount"), "payment_id")
REPORT_LEVELS = ("year", "quarter", "language", "customer_country", "store_country")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per distinct payment date."""
    return model.build_date_dimension(read_table(spark, data_dir, "film_payments"))


def dim_customer(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build the customer dimension, denormalised with address, city and country."""
    return model.build_customer_dimension(RentalTables.read(spark, data_dir), load_date)


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie dimension, including each film's language and optional original language."""
    return model.build_movie_dimension(read_table(spark, data_dir, "films"))


def dim_store(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build the store dimension, denormalised with manager and address."""
    return model.build_store_dimension(RentalTables.read(spark, data_dir), load_date)


def payment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, date range and total revenue."""
    return reports.payment_overview(read_table(spark, data_dir, "film_payments"))


def payment_sequence_keys(
    spark: SparkSession,
    data_dir: str,
    order_by: SortOrder = PAYMENT_ORDER,
    start: int = 1,
) -> DataFrame:
    """Assign each payment a deterministic, dense surrogate key in sort order, breaking ties by payment ID."""
    sort_order = (
        order_by
        if any(key.name == "payment_id" for key in to_sort_keys(order_by))
        else [*order_by, "payment_id"]
    )
    keyed_payments = with_sequence_key(
        read_table(spark, data_dir, "film_payments"), "sequence_key", sort_order, start
    )
    return keyed_payments.select("payment_id", "sequence_key", "payment_date", "amount")


def payment_details(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the earliest payments with their film title, customer city and month."""
    return reports.earliest_payments(RentalTables.read(spark, data_dir), k)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer."""
    return reports.customer_spend(read_table(spark, data_dir, "film_payments"))


def big_spenders(
    spark: SparkSession, data_dir: str, amount_threshold: Decimal = Decimal(30)
) -> DataFrame:
    """Return customers with a payment above the threshold, along with the store and every title they have rented."""
    return reports.big_spenders(RentalTables.read(spark, data_dir), amount_threshold)


def sales_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by cashier name."""
    totals = reports.revenue_by(_read_sales(spark, data_dir, "cashier"), "cashier_name")
    return totals.withColumnRenamed("revenue", "amount_spent")


def top_districts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top districts by address count."""
    return reports.top_districts(read_table(spark, data_dir, "film_addresses"), k)


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top film titles by revenue."""
    return reports.top_cells_by_revenue(
        _read_sales(spark, data_dir, "movie"), ["title"], k
    )


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top customer cities by revenue."""
    return reports.top_cities(RentalTables.read(spark, data_dir), k)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by revenue."""
    return reports.rank_months_by_revenue(read_table(spark, data_dir, "film_payments"))


def revenue_by_country(
    spark: SparkSession, data_dir: str, star: str | None = None
) -> DataFrame:
    """Aggregate revenue by customer country."""
    return reports.revenue_by(
        _read_sales(spark, data_dir, "customer", star=star), "country"
    )


def revenue_movie_city_month(
    spark: SparkSession, data_dir: str, star: str | None = None
) -> DataFrame:
    """Aggregate revenue by film title, customer city and month. Source tables and star schema give the same result."""
    return reports.revenue_by(
        _read_cube_sales(spark, data_dir, star), "title", "city", "month"
    )


def revenue_movie_city_first_months(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the first rows of revenue by title, city and month, ordered by month and then by descending revenue."""
    return top_k(
        revenue_movie_city_month(spark, data_dir),
        ["month", F.desc("revenue"), "title", "city"],
        k,
    )


def olap_base(
    spark: SparkSession, data_dir: str, k: int = 20, star: str | None = None
) -> DataFrame:
    """Return the top cells of the revenue cube by day of the month, film rating and customer city."""
    return reports.top_cells_by_revenue(
        _read_cube_sales(spark, data_dir, star), CUBE_LEVELS, k
    )


def olap_roll_up(
    spark: SparkSession, data_dir: str, k: int = 20, star: str | None = None
) -> DataFrame:
    """Return the top cells of the revenue cube, rolled up from city to country."""
    return reports.top_cells_by_revenue(
        _read_cube_sales(spark, data_dir, star), ["day", "rating", "country"], k
    )


def olap_drill_down(
    spark: SparkSession, data_dir: str, k: int = 20, star: str | None = None
) -> DataFrame:
    """Return the top cells of the revenue cube, drilled down from city to district."""
    return reports.top_cells_by_revenue(
        _read_cube_sales(spark, data_dir, star), ["day", "rating", "district"], k
    )


def olap_slice(
    spark: SparkSession,
    data_dir: str,
    rating: str = "PG-13",
    k: int = 20,
    star: str | None = None,
) -> DataFrame:
    """Return the top cells of the revenue cube, sliced by a single film rating."""
    return reports.top_cells_by_revenue(
        _read_cube_sales(spark, data_dir, star).slice("rating", rating), CUBE_LEVELS, k
    )


def olap_dice(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Sequence] = DICE_FILTERS,
    k: int = 20,
    star: str | None = None,
) -> DataFrame:
    """Return the top cells of the revenue cube, diced by selected ratings, cities and days."""
    return reports.top_cells_by_revenue(
        _read_cube_sales(spark, data_dir, star).dice(filters), CUBE_LEVELS, k
    )


def revenue_month_country(
    spark: SparkSession, data_dir: str, star: str | None = None
) -> DataFrame:
    """Return revenue grouped and sorted by month and store country, without subtotals."""
    totals = reports.revenue_by(
        _read_sales(spark, data_dir, "movie", "store", star=star),
        "month",
        "store_country",
    )
    return totals.withColumnRenamed("store_country", "country").orderBy(
        "month", "country"
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, star: str | None = None
) -> DataFrame:
    """Aggregate revenue by month and store country, including all subtotals and the grand total."""
    cube = reports.revenue_subtotals(
        _read_sales(spark, data_dir, "movie", "store", star=star),
        ["month", "store_country"],
    )
    return cube.withColumnRenamed("store_country", "country")


def revenue_cube_stacked(
    spark: SparkSession, data_dir: str, star: str | None = None
) -> DataFrame:
    """Build the revenue cube as a union of four separate aggregations."""
    levels = ["month", "country"]
    return stacked_subtotals(
        revenue_month_country(spark, data_dir, star),
        levels,
        "revenue",
        get_cube_groupings(levels),
    )


def _read_cube_sales(spark: SparkSession, data_dir: str, star: str | None) -> Star:
    return _read_sales(spark, data_dir, "movie", "customer", star=star)


def _read_sales(
    spark: SparkSession, data_dir: str, *dimensions: str, star: str | None = None
) -> Star:
    if star:
        return model.read_stored_sales(Warehouse.open(spark, star)).require(*dimensions)
    return model.sales(RentalTables.read(spark, data_dir), *dimensions)
