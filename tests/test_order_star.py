from datetime import date

from starlathe.plans.orders import jobs, queries, reports
from starlathe.plans.orders.model import PLAIN_LAYOUT, read_stored_star
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import register_views
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.samples import ORDER_FILES


def test_plain_and_tuned_layouts_return_same_results(
    spark, land, warehouse, tmp_path, no_broadcast
):
    tuned_warehouse = Warehouse(
        spark, f"{warehouse.name}_tuned", str(tmp_path / "tuned"), buckets=4
    )
    tuned_star = jobs.load_star(land("orders", ORDER_FILES), warehouse, tuned_warehouse)
    plain_star = read_stored_star(warehouse, PLAIN_LAYOUT)

    for star in (plain_star, tuned_star):
        assert_rows_equal(reports.small_discount_revenue(star, 1997), [(300.0,)])
        assert_rows_equal(
            reports.brand_revenue(star, "PROMO", "AMERICA"),
            [(1997, "B1", 293.0), (None, None, 297.0)],
        )
        nation_revenue = reports.revenue_between_nations(
            star, ["North", "South"], date(1997, 12, 9)
        )
        assert_rows_equal(nation_revenue, [("South", "North", 1997, 97.0)])
        assert_rows_equal(
            reports.daily_discount_revenue(star),
            [(19971231, 300.0), (19971201, 400.0), (None, 300.0)],
        )

    assert_rows_equal(
        queries.ssb_one_dim(spark, "nowhere", star=tuned_warehouse.root), [(300.0,)]
    )
    assert "hashpartitioning(lo_partkey" in get_physical_plan(
        reports.daily_discount_revenue(plain_star)
    )
    assert "hashpartitioning(lo_partkey" not in get_physical_plan(
        reports.daily_discount_revenue(tuned_star)
    )


def test_report_matches_implicit_sql_joins_over_views(spark, data_dir):
    register_views(spark, data_dir)
    expected = spark.sql("""
        SELECT year(o_orderdate), p_brand, sum(l_extendedprice * (100 - round(l_discount * 100)) / 100)
        FROM lineitem, orders, part, supplier, nation, region
        WHERE l_orderkey = o_orderkey AND l_partkey = p_partkey AND l_suppkey = s_suppkey
          AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey AND p_type = 'PROMO' AND r_name = 'AMERICA'
        GROUP BY 1, 2
    """)
    assert_rows_equal(queries.ssb_two_dim(spark, data_dir), expected)
