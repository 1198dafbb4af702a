"""The four benchmark queries. Each returns the same result from the source tables and from either stored layout."""

import calendar
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.star import Star


def small_discount_revenue(star: Star, year: int) -> DataFrame:
    """Sum price times discount percent for a year's order lines with quantity below 24 and a 1-3% discount."""
    filtered_star = (
        star.where(
            "d_date", F.col("d_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        .where("lo_discount", F.col("lo_discount").between(1, 3))
        .where("lo_quantity", F.col("lo_quantity") < 24)
    )
    return filtered_star.select("lo_extendedprice", "lo_discount").agg(
        _discount_revenue()
    )


def brand_revenue(star: Star, category: str, supplier_region: str) -> DataFrame:
    """Sum revenue by year and brand for one product category and supplier region."""
    order_lines = (
        star.slice("s_region", supplier_region)
        .slice("p_type", category)
        .select("d_year", "p_brand", "lo_revenue")
    )
    return (
        order_lines.groupBy("d_year", "p_brand")
        .agg(F.sum("lo_revenue"))
        .toDF("year", "brand", "revenue")
    )


def revenue_between_nations(
    star: Star, nations: Collection[str], month: date
) -> DataFrame:
    """Sum revenue between customers and suppliers in ``nations`` for the calendar month containing ``month``."""
    last_day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    in_month = F.col("d_date").between(month.replace(day=1), last_day)
    filtered_star = (
        star.dice({"s_nation": nations})
        .where("d_date", in_month)
        .dice({"c_nation": nations})
    )
    group_columns = ["c_nation", "s_nation", "d_year"]
    totals = (
        filtered_star.select(*group_columns, "lo_revenue")
        .groupBy(*group_columns)
        .agg(F.sum("lo_revenue"))
    )
    return totals.toDF("customer_nation", "supplier_nation", "year", "revenue")


def daily_discount_revenue(star: Star) -> DataFrame:
    """Sum price times discount percent by order date, for order lines with a matching part."""
    order_lines = star.require("part").select(
        "lo_orderdate", "lo_extendedprice", "lo_discount"
    )
    return order_lines.groupBy(F.col("lo_orderdate").alias("order_date_key")).agg(
        _discount_revenue()
    )


def _discount_revenue() -> Column:
    return F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("revenue")
