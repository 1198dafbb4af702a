"""Compare every named query that has a SQL equivalent against its reference SQL in DuckDB."""

from importlib import import_module

import pytest

from starlathe.plans import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SURROGATE_KEYS = {"normalize_reviews": ["product_key", "category_key"]}
PROPERTY_TESTED_QUERIES = {
    "active_users_approx",
    "downgrade_risk_model",
    "downgrade_risk_quality",
    "frequent_endpoints_approx",
    "similar_product_groups",
    "trip_duration_quantiles_approx",
}
SKEWED_JOIN_QUERIES = [
    "big_spenders",
    "dim_time_refresh",
    "file_manifest",
    "normalize_reviews",
    "olap_slice",
    "revenue_cube",
    "songs_missing_from_catalog",
    "ssb_drill",
    "ssb_same_dist",
    "top_songs_by_month",
    "trips_with_stations",
]


def assert_query_matches_sql(spark, data_dir, name):
    query = QUERIES[name]
    sql = getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper()
    )
    assert_matches_sql(
        query(spark, data_dir), sql, data_dir, SURROGATE_KEYS.get(name, ())
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - PROPERTY_TESTED_QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SKEWED_JOIN_QUERIES)
def test_query_matches_reference_sql_with_shuffle_joins(
    spark, data_dir, no_broadcast, name
):
    assert_query_matches_sql(spark, data_dir, name)
