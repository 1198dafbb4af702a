"""Revenue reports. Sums are exact and include refunds. Locations or films that share a name are grouped together."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.functions.numbers import money_sum
from starlathe.operators.joins import Dimension, join_dimensions
from starlathe.operators.ranking import top_k
from starlathe.operators.star import Grouping, Star, get_cube_groupings, subtotals
from starlathe.plans.rentals.model import RentalTables, build_customer_dimension, sales

_ALIASES = {
    f"customer_{name}": name for name in ("district", "city", "country", "postal_code")
}


def revenue_by(star: Star, *levels: str) -> DataFrame:
    """Aggregate revenue by ``levels``. Pass coarser levels to roll up or finer levels to drill down."""
    return (
        star.select(*levels, "sales_amount")
        .groupBy(*levels)
        .agg(money_sum("sales_amount").alias("revenue"))
    )


def top_cells_by_revenue(star: Star, levels: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` cells by revenue, breaking ties by ``levels`` in ascending order with nulls last."""
    return top_k(
        revenue_by(star, *levels),
        [F.desc("revenue"), *map(F.asc_nulls_last, levels)],
        k,
    )


def revenue_subtotals(
    star: Star, levels: Sequence[str], grouping_sets: Sequence[Grouping] | None = None
) -> DataFrame:
    """Aggregate revenue for each grouping set. Defaults to the full cube over ``levels``."""
    return subtotals(
        revenue_by(star, *levels),
        levels,
        "revenue",
        grouping_sets or get_cube_groupings(levels),
    )


def sales_report(
    star: Star,
    levels: Sequence[str],
    filters: Mapping[str, Collection[object]] | None = None,
    with_subtotals: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate the ``sales`` count and ``revenue`` by ``levels`` for sales whose attributes match ``filters``.

    Customer address columns accept a prefix like the store's, e.g. ``customer_country``. ``with_subtotals`` adds the
    remaining grouping sets of the cube, identified by ``grouping_level``. ``limit`` keeps the top rows by revenue.
    """
    filtered_star = star.dice(
        {_ALIASES.get(name, name): values for name, values in (filters or {}).items()}
    )
    facts = filtered_star.select(
        *(_ALIASES.get(name, name) for name in levels), "sales_amount"
    ).toDF(*levels, "_amount")
    totals = facts.groupBy(*levels).agg(
        F.count("*").alias("sales"), money_sum("_amount").alias("revenue")
    )
    if with_subtotals:
        totals = subtotals(
            totals, levels, ["sales", "revenue"], get_cube_groupings(levels)
        )
    return (
        totals
        if limit is None
        else totals.orderBy(F.desc("revenue"), *map(F.asc_nulls_last, levels)).limit(
            limit
        )
    )


def payment_overview(payments: DataFrame) -> DataFrame:
    return payments.agg(
        F.count("*").alias("payments"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
        money_sum("amount").alias("revenue"),
    )


def rank_months_by_revenue(payments: DataFrame) -> DataFrame:
    """Rank calendar months by revenue from all payments, aggregated across years."""
    monthly_revenue = payments.groupBy(F.month("payment_date").alias("month")).agg(
        money_sum("amount").alias("revenue")
    )
    return top_k(monthly_revenue, [F.desc("revenue"), "month"], 12).select(
        "month", "revenue", "place"
    )


def customer_spend(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_id").agg(money_sum("amount").alias("spent"))


def top_cities(tables: RentalTables, k: int) -> DataFrame:
    """Return the top ``k`` customer cities by revenue, including fees without a rental.

    Payments are aggregated before the join.
    """
    spend_with_address = customer_spend(tables.payments).join(
        build_customer_dimension(tables), "customer_id"
    )
    city_revenue = spend_with_address.groupBy("city").agg(
        F.sum("spent").cast("decimal(18,2)").alias("revenue")
    )
    return top_k(city_revenue, [F.desc("revenue"), "city"], k)


def top_districts(addresses: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` districts by address count. ``city_id_sum`` is kept for a legacy report ranked by it."""
    district_stats = addresses.groupBy("district").agg(
        F.count("*").alias("addresses"),
        F.sum(F.col("city_id").cast("decimal(28,0)")).alias("city_id_sum"),
    )
    return top_k(district_stats, [F.desc("addresses"), "district"], k)


def earliest_payments(tables: RentalTables, k: int) -> DataFrame:
    """Return the ``k`` earliest payments, enriched with film title and customer city."""
    enriched_payments = sales(tables, "movie", "customer").select(
        "payment_id",
        "title",
        "sales_amount",
        "customer_key",
        "city",
        "payment_date",
        "month",
    )
    renamed = enriched_payments.withColumnsRenamed(
        {"sales_amount": "amount", "customer_key": "customer_id"}
    )
    return top_k(renamed, ["payment_date", "payment_id"], k)


def denormalize_transactions(tables: RentalTables) -> DataFrame:
    """Return each sale with its customer name, cashier name and a struct of film details."""
    enriched_sales = sales(tables, "movie", "cashier", "payer").select(
        "payment_id",
        "customer_name",
        "store_key",
        "cashier_name",
        "year",
        "film_id",
        "title",
        "rating",
        "sales_amount",
    )
    renamed = enriched_sales.withColumnsRenamed(
        {"store_key": "cashier_id", "sales_amount": "amount_spent"}
    )
    return renamed.withColumn("item", F.struct("film_id", "title", "rating")).drop(
        "film_id", "title", "rating"
    )


def big_spenders(tables: RentalTables, amount_threshold: Decimal) -> DataFrame:
    """Pair each payment above ``amount_threshold`` with every distinct title its customer has rented.

    Titles are joined by customer, not by payment, so a payment can fan out to one row per film in the catalogue.
    """
    high_value_sales = sales(tables, "store", "payer").where(
        "sales_amount", F.col("sales_amount") > amount_threshold
    )
    payers = Dimension(
        high_value_sales.facts.select("customer_key").distinct(), "customer_key"
    )
    titles = Dimension(tables.films.select("film_id", "title"), "film_id")
    rentals = tables.rentals.select(
        F.col("customer_id").alias("customer_key"), "film_id"
    )
    payer_rentals = join_dimensions(rentals, [payers, titles])
    titles_by_customer = payer_rentals.groupBy("customer_key").agg(
        F.collect_set("title").alias("items")
    )

    detail_columns = ["customer_name", "active", "store_key", "store_district"]
    sales_with_items = replace(
        high_value_sales,
        dimensions={
            **high_value_sales.dimensions,
            "rented": Dimension(titles_by_customer, "customer_key"),
        },
    )
    payments = sales_with_items.select("payment_id", "items", *detail_columns)
    payment_items = payments.select(
        "payment_id", F.explode("items").alias("item_name"), *detail_columns
    )
    return payment_items.withColumnRenamed("store_key", "store_id")
