"""Reports on denormalised reviews. String comparisons are exact, and reviews are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.components import connected_components
from starlathe.operators.ranking import top_k


def search_reviews(
    reviews: DataFrame, customer_id: str, keyword: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter reviews by customer, product title keyword and date range. All three predicates are pushed down."""
    matching_reviews = reviews.where(
        (F.col("customer_id") == customer_id)
        & F.col("product_title").contains(keyword)
        & F.col("review_date").between(start_date, end_date)
    )
    return matching_reviews.select(
        "customer_id", "review_date", "product_id", "product_title"
    )


def top_rated_products(reviews: DataFrame, year: int, k: int) -> DataFrame:
    """Return the top ``k`` titles by average rating in ``year``, with no minimum review count."""
    reviews_in_year = reviews.where(
        F.col("review_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    ratings_by_title = (
        reviews_in_year.dropna(subset=["product_title", "review_rating"])
        .groupBy("product_title")
        .agg(
            F.avg("review_rating").alias("average_rating"),
            F.count("*").alias("reviews"),
        )
    )
    return top_k(ratings_by_title, [F.desc("average_rating"), "product_title"], k)


def group_similar_products(reviews: DataFrame) -> DataFrame:
    """Assign each reviewed or referenced product to its connected component in the similar-product graph."""
    adjacency_lists = reviews.dropna(subset="product_id").select(
        F.col("product_id").alias("node"), "similar_product_ids"
    )
    edges = adjacency_lists.select(
        "node", F.explode("similar_product_ids").alias("neighbor")
    )
    nodes = (
        adjacency_lists.select("node")
        .union(edges.select("neighbor"))
        .dropna()
        .distinct()
    )
    return connected_components(nodes, edges).toDF(
        "product_id", "group_id", "group_size"
    )
