"""Run the benchmark queries against the source tables, or against a stored star schema if ``star`` gives its path."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlathe.operators.star import Star
from starlathe.plans.orders import jobs, reports
from starlathe.plans.orders.model import (
    read_source_dimension,
    read_source_star,
    read_stored_star,
)
from starlathe.sinks.warehouse import Warehouse


def ssb_one_dim(
    spark: SparkSession, data_dir: str, year: int = 1997, star: str | None = None
) -> DataFrame:
    """Filter on one dimension: sum price times discount for a year's low-quantity, low-discount order lines."""
    return reports.small_discount_revenue(_read_star(spark, data_dir, star), year)


def ssb_two_dim(
    spark: SparkSession,
    data_dir: str,
    category: str = "PROMO",
    region: str = "AMERICA",
    star: str | None = None,
) -> DataFrame:
    """Filter on two dimensions: sum revenue by year and brand for one product category and supplier region."""
    return reports.brand_revenue(
        _read_star(spark, data_dir, star, "part", "supplier"), category, region
    )


def ssb_drill(
    spark: SparkSession,
    data_dir: str,
    nations: Collection[str] = ("NATION_15", "NATION_20"),
    month: date = date(1997, 12, 1),
    star: str | None = None,
) -> DataFrame:
    """Drill down to one month's revenue between customers and suppliers in the given nations."""
    return reports.revenue_between_nations(
        _read_star(spark, data_dir, star, "supplier", "customer"), nations, month
    )


def ssb_same_dist(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    star: str | None = None,
) -> DataFrame:
    """Write order lines and parts bucketed by part key, then join them and sum price times discount by order date."""
    if star:
        return reports.daily_discount_revenue(_read_star(spark, data_dir, star))
    warehouse = warehouse or Warehouse.scratch(spark, "orders")
    parts = read_source_dimension(spark, data_dir, "part")
    return reports.daily_discount_revenue(
        jobs.colocate_with_parts(read_source_star(spark, data_dir), parts, warehouse)
    )


def _read_star(
    spark: SparkSession, data_dir: str, star: str | None, *dimension_names: str
) -> Star:
    return (
        read_stored_star(Warehouse.open(spark, star))
        if star
        else read_source_star(spark, data_dir, *dimension_names)
    )
