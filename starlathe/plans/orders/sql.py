"""The benchmark queries in DuckDB SQL, run against views named after the source tables."""

_ORDER_LINES = "lineitem JOIN orders ON o_orderkey = l_orderkey"
_DISCOUNT_PERCENT = "round(l_discount * 100)"
_REVENUE = f"sum(l_extendedprice * (100 - {_DISCOUNT_PERCENT}) / 100)"

SSB_ONE_DIM = f"""
SELECT sum(l_extendedprice * {_DISCOUNT_PERCENT}) AS revenue
FROM {_ORDER_LINES}
WHERE year(o_orderdate) = 1997 AND {_DISCOUNT_PERCENT} BETWEEN 1 AND 3 AND l_quantity < 24
"""

SSB_TWO_DIM = f"""
SELECT year(o_orderdate)::INT AS year, p_brand AS brand, {_REVENUE} AS revenue
FROM {_ORDER_LINES} JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
WHERE p_type = 'PROMO' AND r_name = 'AMERICA'
GROUP BY ALL
"""

SSB_DRILL = f"""
WITH chosen AS (SELECT * FROM nation WHERE n_name IN ('NATION_15', 'NATION_20'))
SELECT buyer.n_name AS customer_nation, seller.n_name AS supplier_nation, year(o_orderdate)::INT AS year,
       {_REVENUE} AS revenue
FROM {_ORDER_LINES} JOIN customer ON c_custkey = o_custkey JOIN supplier ON s_suppkey = l_suppkey
JOIN chosen buyer ON buyer.n_nationkey = c_nationkey JOIN chosen seller ON seller.n_nationkey = s_nationkey
WHERE strftime(o_orderdate, '%Y-%m') = '1997-12'
GROUP BY ALL
"""

SSB_SAME_DIST = f"""
SELECT strftime(o_orderdate, '%Y%m%d')::INT AS order_date_key, sum(l_extendedprice * {_DISCOUNT_PERCENT}) AS revenue
FROM {_ORDER_LINES} JOIN part ON p_partkey = l_partkey
GROUP BY ALL
"""
