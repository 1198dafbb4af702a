"""The review queries in DuckDB SQL, over views that are named like the source tables."""

REVIEW_SEARCH = """
SELECT customer_id, review_date, product_id, product_title
FROM product_reviews
WHERE customer_id = 'RV0HOTREADER01' AND contains(product_title, 'Dune') AND year(review_date) = 1998
"""

REVIEW_TOP_RATED = """
SELECT row_number() OVER (ORDER BY average_rating DESC, product_title)::INT AS place, *
FROM (SELECT product_title, avg(review_rating) AS average_rating, count(*) AS reviews
      FROM product_reviews
      WHERE year(review_date) = 1995 AND product_title IS NOT NULL AND review_rating IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
"""

SIMILAR_PRODUCTS_1NF = """
SELECT customer_id, review_date, product_id, generate_subscripts(similar_product_ids, 1)::INT AS list_position,
       unnest(similar_product_ids) AS similar_product_id
FROM product_reviews
"""

# These keys run in sorted order; the job may assign them in any order.
NORMALIZE_REVIEWS = """
SELECT dense_rank() OVER (ORDER BY product_id, product_title, product_sales_rank, product_group, product_category,
                                   product_subcategory, similar_product_ids) AS product_key,
       dense_rank() OVER (ORDER BY product_group, product_category, product_subcategory) AS category_key, *
FROM product_reviews
"""
