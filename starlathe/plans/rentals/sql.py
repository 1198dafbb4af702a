"""The rental queries in DuckDB SQL, over views that are named like the source tables."""

_SALES = "film_payments p JOIN film_rentals r ON r.rental_id = p.rental_id"
_FILM_JOIN = "JOIN films f ON f.film_id = r.film_id"
_CUSTOMER_JOIN = "JOIN film_customers c ON c.customer_id = p.customer_id"
_CUSTOMER_ADDRESS_JOIN = (
    f"{_CUSTOMER_JOIN} JOIN film_addresses a ON a.address_id = c.address_id"
)
_STORE_JOIN = "JOIN film_stores s ON s.store_id = r.store_id"
_STORE_ADDRESS_JOIN = (
    f"{_STORE_JOIN} JOIN film_addresses sa ON sa.address_id = s.address_id"
)
_REVENUE = "sum(p.amount)::DECIMAL(18,2)"
_MONTH = "month(p.payment_date)::INT"
_DAY = "day(p.payment_date)::INT"
_VALIDITY_COLUMNS = "DATE '2018-03-01' AS start_date, DATE '2018-03-01' AS end_date"


def _top_cells_sql(place: str, condition: str = "true") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY revenue DESC, day, rating NULLS LAST, {place})::INT AS place, *
FROM (SELECT {_DAY} AS day, f.rating, a.{place}, {_REVENUE} AS revenue
      FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_ADDRESS_JOIN} WHERE {condition} GROUP BY ALL)
QUALIFY place <= 20
"""


# The keys of this fact run in payment order; the job may assign them in any order.
RENTAL_STAR_BUILD = f"""
SELECT row_number() OVER (ORDER BY p.payment_id) AS sales_key, strftime(p.payment_date, '%Y%m%d')::INT AS date_key,
       p.customer_id AS customer_key, r.film_id AS movie_key, r.store_id AS store_key, p.amount AS sales_amount
FROM {_SALES}
"""

DIM_DATE = """
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
       month(date)::INT AS month, day(date)::INT AS day, week(date)::INT AS week, isodow(date) > 5 AS is_weekend
FROM (SELECT DISTINCT payment_date::DATE AS date FROM film_payments)
"""

DIM_CUSTOMER = f"""
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2, district, city,
       country, postal_code, phone, active, create_date, {_VALIDITY_COLUMNS}
FROM film_customers JOIN film_addresses USING (address_id)
"""

DIM_MOVIE = """
SELECT film_id AS movie_key, film_id, title, description, release_year, language_name AS language,
       original_language_name AS original_language, rental_duration, length, rating, special_features
FROM films
"""

DIM_STORE = f"""
SELECT store_id AS store_key, store_id, address, address2, district, city, country, postal_code,
       manager_first_name, manager_last_name, {_VALIDITY_COLUMNS}
FROM film_stores JOIN film_addresses USING (address_id)
"""

RENTAL_STAR_MISSING_KEYS = f"""
WITH fact AS ({RENTAL_STAR_BUILD})
SELECT 'dim_customer' AS dimension, customer_key AS missing_id, count(*) AS orphan_rows
FROM fact ANTI JOIN ({DIM_CUSTOMER}) USING (customer_key) GROUP BY ALL
UNION ALL SELECT 'dim_movie', movie_key, count(*) FROM fact ANTI JOIN ({DIM_MOVIE}) USING (movie_key) GROUP BY ALL
UNION ALL SELECT 'dim_store', store_key, count(*) FROM fact ANTI JOIN ({DIM_STORE}) USING (store_key) GROUP BY ALL
"""

PAYMENT_OVERVIEW = f"""
SELECT count(*) AS payments, min(payment_date) AS first_payment, max(payment_date) AS last_payment,
       {_REVENUE} AS revenue
FROM film_payments p
"""

PAYMENT_SEQUENCE_KEYS = """
SELECT payment_id, row_number() OVER (ORDER BY payment_date, amount DESC, payment_id) AS sequence_key,
       payment_date, amount
FROM film_payments
"""

PAYMENT_DETAILS = f"""
SELECT row_number() OVER (ORDER BY p.payment_date, p.payment_id)::INT AS place, p.payment_id, f.title, p.amount,
       p.customer_id, a.city, p.payment_date, {_MONTH} AS month
FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_ADDRESS_JOIN}
QUALIFY place <= 10
"""

CUSTOMER_SPEND = (
    f"SELECT customer_id, {_REVENUE} AS spent FROM film_payments p GROUP BY ALL"
)

BIG_SPENDERS = f"""
WITH items AS (SELECT DISTINCT customer_id, title FROM film_rentals JOIN films USING (film_id))
SELECT p.payment_id, i.title AS item_name, c.first_name || ' ' || c.last_name AS customer_name, c.active,
       r.store_id, sa.district AS store_district
FROM {_SALES} {_CUSTOMER_JOIN} {_STORE_ADDRESS_JOIN} JOIN items i ON i.customer_id = p.customer_id
WHERE p.amount > 30
"""

SALES_BY_CASHIER = f"""
SELECT s.manager_first_name || ' ' || s.manager_last_name AS cashier_name, {_REVENUE} AS amount_spent
FROM {_SALES} {_STORE_JOIN} GROUP BY ALL
"""

DENORMALIZE_TRANSACTIONS = f"""
SELECT p.payment_id, c.first_name || ' ' || c.last_name AS customer_name, r.store_id AS cashier_id,
       s.manager_first_name || ' ' || s.manager_last_name AS cashier_name, year(p.payment_date)::INT AS year,
       struct_pack(film_id := f.film_id, title := f.title, rating := f.rating) AS item, p.amount AS amount_spent
FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_JOIN} {_STORE_JOIN}
"""

DATABASE_ROUND_TRIP = (
    "SELECT payment_id, customer_id, rental_id, amount, payment_date FROM film_payments"
)

TOP_DISTRICTS = """
SELECT row_number() OVER (ORDER BY addresses DESC, district)::INT AS place, *
FROM (SELECT district, count(*) AS addresses, sum(city_id)::DECIMAL(38,0) AS city_id_sum
      FROM film_addresses GROUP BY ALL)
QUALIFY place <= 10
"""

TOP_MOVIES = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, title)::INT AS place, *
FROM (SELECT f.title, {_REVENUE} AS revenue FROM {_SALES} {_FILM_JOIN} GROUP BY ALL)
QUALIFY place <= 10
"""

TOP_CITIES = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, city)::INT AS place, *
FROM (SELECT a.city, {_REVENUE} AS revenue FROM film_payments p {_CUSTOMER_ADDRESS_JOIN} GROUP BY ALL)
QUALIFY place <= 10
"""

REVENUE_BY_MONTH = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, month)::INT AS place
FROM (SELECT {_MONTH} AS month, {_REVENUE} AS revenue FROM film_payments p GROUP BY ALL)
"""

REVENUE_BY_COUNTRY = f"SELECT a.country, {_REVENUE} AS revenue FROM {_SALES} {_CUSTOMER_ADDRESS_JOIN} GROUP BY ALL"

REVENUE_MOVIE_CITY_MONTH = f"""
SELECT f.title, a.city, {_MONTH} AS month, {_REVENUE} AS revenue FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_ADDRESS_JOIN} GROUP BY ALL
"""

REVENUE_MOVIE_CITY_MONTH_STAR = REVENUE_MOVIE_CITY_MONTH

REVENUE_MOVIE_CITY_FIRST_MONTHS = f"""
SELECT row_number() OVER (ORDER BY month, revenue DESC, title, city)::INT AS place, *
FROM ({REVENUE_MOVIE_CITY_MONTH})
QUALIFY place <= 10
"""

OLAP_BASE = _top_cells_sql("city")
OLAP_ROLL_UP = _top_cells_sql("country")
OLAP_DRILL_DOWN = _top_cells_sql("district")
OLAP_SLICE = _top_cells_sql("city", "f.rating = 'PG-13'")
OLAP_DICE = _top_cells_sql(
    "city",
    f"f.rating IN ('PG', 'PG-13') AND a.city IN ('Bellevue', 'Lancaster') AND {_DAY} IN (1, 15, 30)",
)

_STORE_SALES = f"(SELECT {_MONTH} AS month, sa.country, p.amount FROM {_SALES} {_FILM_JOIN} {_STORE_ADDRESS_JOIN}) p"

REVENUE_MONTH_COUNTRY = (
    f"SELECT month, country, {_REVENUE} AS revenue FROM {_STORE_SALES} GROUP BY ALL"
)

REVENUE_CUBE = f"""
SELECT grouping(month, country)::INT AS grouping_level, month, country, {_REVENUE} AS revenue
FROM {_STORE_SALES} GROUP BY CUBE (month, country) HAVING count(*) > 0
"""

REVENUE_CUBE_STACKED = REVENUE_CUBE

REVENUE_GROUPING_SETS = f"""
SELECT grouping(day, rating, city)::INT AS grouping_level, day, rating, city, {_REVENUE} AS revenue
FROM (SELECT {_DAY} AS day, f.rating, a.city, p.amount FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_ADDRESS_JOIN}) p
GROUP BY CUBE (day, rating, city) HAVING count(*) > 0
"""

STORED_STAR_REPORT = f"""
SELECT year(p.payment_date)::INT AS year, quarter(p.payment_date)::INT AS quarter, f.language_name AS language,
       a.country AS customer_country, sa.country AS store_country, count(*) AS sales, {_REVENUE} AS revenue
FROM {_SALES} {_FILM_JOIN} {_CUSTOMER_ADDRESS_JOIN} {_STORE_ADDRESS_JOIN} GROUP BY ALL
"""
