"""Review reports and jobs over a directory of source tables. Without a ``warehouse``, results go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlathe.operators.normalize import unnest
from starlathe.plans.reviews import jobs, reports
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_table


def review_search(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = "RV0HOTREADER01",
    keyword: str = "Dune",
    start_date: date = date(1998, 1, 1),
    end_date: date = date(1998, 12, 31),
) -> DataFrame:
    """Return a customer's reviews within a date range for products whose title contains a keyword."""
    return reports.search_reviews(
        _read_reviews(spark, data_dir), customer_id, keyword, start_date, end_date
    )


def review_top_rated(
    spark: SparkSession, data_dir: str, year: int = 1995, k: int = 20
) -> DataFrame:
    """Return the top product titles by average rating in the given year."""
    return reports.top_rated_products(_read_reviews(spark, data_dir), year, k)


def similar_products_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reviews to first normal form by exploding the similar-product array into one row per element."""
    reviews = _read_reviews(spark, data_dir).select(
        "customer_id", "review_date", "product_id", "similar_product_ids"
    )
    return unnest(reviews, "similar_product_ids", "similar_product_id")


def similar_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the similar-product graph."""
    return reports.group_similar_products(_read_reviews(spark, data_dir))


def normalize_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the reviews to four normalised tables with surrogate keys, then rejoin them losslessly."""
    warehouse = warehouse or Warehouse.scratch(spark, "reviews")
    jobs.normalize(_read_reviews(spark, data_dir), warehouse)
    return jobs.denormalize_reviews(warehouse)


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")
