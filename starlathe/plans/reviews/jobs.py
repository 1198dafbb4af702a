"""Jobs that write reviews to a single compressed columnar table or to four normalised tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from starlathe.operators.joins import join_skewed
from starlathe.operators.normalize import (
    POSITION_COLUMN,
    restore_list_column,
    extract_list_table,
    extract_lookup_table,
)
from starlathe.schemas import select_columns
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import SOURCE_TABLES
from starlathe.sources.delimited import Field, RecordLayout, parse_records
from starlathe.sources.lines import Files, Source, read_lines

_SOURCE_COLUMNS = SOURCE_TABLES["product_reviews"]
_REVIEW_COLUMNS = select_columns(
    _SOURCE_COLUMNS,
    "customer_id",
    "review_date",
    "review_rating",
    "review_votes",
    "review_helpful_votes",
)
_PRODUCT_COLUMNS = select_columns(
    _SOURCE_COLUMNS, "product_id", "product_title", "product_sales_rank"
)
_CATEGORY_COLUMNS = select_columns(
    _SOURCE_COLUMNS, "product_group", "product_category", "product_subcategory"
)
_SIMILAR_PRODUCTS_ARGS = {
    "list_column": "similar_product_ids",
    "element": "similar_product_id",
    "length": "similar_products",
}

# Record layout of the headerless yearly files. Dates are formatted as yyyy-MM-dd and arrays as {a,b}.
REVIEW_LAYOUT = RecordLayout(
    [Field(name, data_type) for name, data_type in _SOURCE_COLUMNS.items()]
)

PRODUCT_REVIEWS = Table("product_reviews", _SOURCE_COLUMNS, from_lines=True)

CATEGORIES = Table(
    "categories", {"category_key": "bigint", **_CATEGORY_COLUMNS}, key=["category_key"]
)
PRODUCTS = Table(
    "products",
    {
        "product_key": "bigint",
        **_PRODUCT_COLUMNS,
        "category_key": "bigint",
        "similar_products": "int",
    },
    key=["product_key"],
)
LINKS = Table(
    "links",
    {"product_key": "bigint", POSITION_COLUMN: "int", "similar_product_id": "string"},
    key=["product_key", POSITION_COLUMN],
)
REVIEWS = Table("reviews", {**_REVIEW_COLUMNS, "product_key": "bigint"})


def load_reviews(
    source: Source, warehouse: Warehouse, compression: str = "zstd"
) -> DataFrame:
    """Overwrite the columnar review table from a directory of CSV files. Every line is loaded or quarantined."""
    parse_result = parse_records(read_lines(warehouse.spark, source), REVIEW_LAYOUT)
    return warehouse.replace(
        replace(PRODUCT_REVIEWS, compression=compression),
        parse_result,
        Files.of(source),
    )


def normalize(denormalized_reviews: DataFrame, warehouse: Warehouse) -> None:
    """Split denormalised reviews into the categories, products, links and reviews tables, and write them.

    A product whose attributes differ between reviews gets one surrogate key per variant, so the split is lossless.
    Categories are extracted from products rather than reviews, so the large table is joined only once.
    """
    reviews, products = extract_lookup_table(
        denormalized_reviews,
        [*_PRODUCT_COLUMNS, *_CATEGORY_COLUMNS, "similar_product_ids"],
        "product_key",
    )
    products, links = extract_list_table(
        products, "product_key", **_SIMILAR_PRODUCTS_ARGS
    )
    products, categories = extract_lookup_table(
        products, list(_CATEGORY_COLUMNS), "category_key"
    )
    warehouse.replace_all(
        {CATEGORIES: categories, PRODUCTS: products, LINKS: links, REVIEWS: reviews}
    )


def denormalize_reviews(warehouse: Warehouse) -> DataFrame:
    """Rebuild the denormalised reviews, with product and category keys, using only the four stored tables."""
    products_with_category = join_skewed(
        warehouse.read(PRODUCTS), warehouse.read(CATEGORIES), ["category_key"]
    )
    products = restore_list_column(
        products_with_category,
        warehouse.read(LINKS),
        "product_key",
        **_SIMILAR_PRODUCTS_ARGS
    )
    denormalized_reviews = join_skewed(
        warehouse.read(REVIEWS), products, ["product_key"]
    )
    return denormalized_reviews.select("product_key", "category_key", *_SOURCE_COLUMNS)
