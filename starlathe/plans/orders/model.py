"""The orders star schema: plain and tuned table layouts, and a common view over either or over the source tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.numbers import round_half_up
from starlathe.functions.times import date_key
from starlathe.operators.joins import Dimension, join_dimensions
from starlathe.operators.star import Star
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import SOURCE_TABLES, read_table

Layout = Mapping[str, Table]

_COLUMNS = {
    "lineorder": {
        "lo_orderkey": "bigint",
        "lo_linenumber": "int",
        "lo_custkey": "bigint",
        "lo_partkey": "bigint",
        "lo_suppkey": "bigint",
        "lo_orderdate": "int",
        "lo_quantity": "double",
        "lo_extendedprice": "double",
        "lo_discount": "int",
        "lo_revenue": "double",
    },
    "part": SOURCE_TABLES["part"],
    "supplier": {
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_nation": "string",
        "s_region": "string",
    },
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nation": "string",
        "c_region": "string",
        "c_mktsegment": "string",
    },
    "dates": {"d_datekey": "int", "d_date": "date", "d_year": "int", "d_month": "int"},
}

PLAIN_LAYOUT: Layout = {
    name: Table(name, columns) for name, columns in _COLUMNS.items()
}

# The fact table and its largest dimension are bucketed on the join key to avoid a shuffle. Sorting enables
# row group skipping: by order date for the fact table and by key for the dimensions.
TUNED_LAYOUT: Layout = {
    "lineorder": replace(
        PLAIN_LAYOUT["lineorder"], bucket_by=["lo_partkey"], sort_by=["lo_orderdate"]
    ),
    "part": replace(
        PLAIN_LAYOUT["part"], bucket_by=["p_partkey"], sort_by=["p_partkey"]
    ),
    "supplier": replace(PLAIN_LAYOUT["supplier"], sort_by=["s_suppkey"]),
    "customer": replace(PLAIN_LAYOUT["customer"], sort_by=["c_custkey"]),
    "dates": replace(PLAIN_LAYOUT["dates"], sort_by=["d_datekey"]),
}

_FOREIGN_KEYS = {
    "part": "lo_partkey",
    "supplier": "lo_suppkey",
    "customer": "lo_custkey",
    "dates": "lo_orderdate",
}


def read_source_star(spark: SparkSession, data_dir: str, *dimension_names: str) -> Star:
    """Build a star schema with the named dimensions directly from the normalised order tables.

    Lines without a matching order are dropped. The orders table replaces the date dimension, so a filter on
    ``d_date`` is pushed down to its scan.
    """
    discount_percent = round_half_up(F.col("l_discount") * 100).cast("int")
    passthrough_columns = (
        "orderkey",
        "linenumber",
        "partkey",
        "suppkey",
        "quantity",
        "extendedprice",
    )
    order_lines = read_table(spark, data_dir, "lineitem").select(
        *(F.col(f"l_{name}").alias(f"lo_{name}") for name in passthrough_columns),
        discount_percent.alias("lo_discount"),
        (F.col("l_extendedprice") * (100 - discount_percent) / 100).alias("lo_revenue"),
    )
    order_date = F.col("o_orderdate").cast("date")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("lo_orderkey"),
        F.col("o_custkey").alias("lo_custkey"),
        date_key(order_date).alias("lo_orderdate"),
        order_date.alias("d_date"),
        F.year(order_date).alias("d_year"),
        F.month(order_date).alias("d_month"),
    )
    dimensions = {
        name: replace(
            _build_dimension(name, read_source_dimension(spark, data_dir, name)),
            base=read_table(spark, data_dir, name),
        )
        for name in dimension_names
    }
    return Star(
        order_lines,
        {"orders": Dimension(orders, "lo_orderkey"), **dimensions},
        required=("orders",),
    )


def read_source_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the part, supplier or customer dimension, left-joining nation and region names to the last two."""
    df = read_table(spark, data_dir, name)
    if name == "part":
        return df
    regions = read_table(spark, data_dir, "region").toDF("n_regionkey", "region")
    nations = read_table(spark, data_dir, "nation")
    nation_regions = nations.join(regions, "n_regionkey", "left").select(
        "n_nationkey", "n_name", "region"
    )
    geography_dim = Dimension(
        nation_regions.toDF("nationkey", "nation", "region"), "nationkey", base=nations
    )
    return join_dimensions(
        df, [geography_dim.in_role(f"{name[0]}_", optional=True)]
    ).select(*_COLUMNS[name])


def read_stored_star(warehouse: Warehouse, layout: Layout | None = None) -> Star:
    """Read the star schema from a warehouse with the dimensions in ``layout``, or all stored dimensions by default."""
    layout = layout or {
        name: table for name, table in warehouse.tables().items() if name in _COLUMNS
    }
    table_dfs = {name: warehouse.read(table) for name, table in layout.items()}
    return Star(
        table_dfs.pop("lineorder"),
        {name: _build_dimension(name, df) for name, df in table_dfs.items()},
    )


def _build_dimension(name: str, df: DataFrame) -> Dimension:
    """Build a dimension on its foreign key. ``dates`` is optional, so lines without an order date are kept."""
    join_key = _FOREIGN_KEYS[name]
    return Dimension(
        df.withColumnRenamed(df.columns[0], join_key),
        join_key,
        optional=name == "dates",
    )
