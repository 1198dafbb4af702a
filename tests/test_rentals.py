"""Test which payments each rental report includes given orphaned foreign keys. All people and places are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from starlathe.plans.rentals import model, queries, reports
from starlathe.schemas import to_ddl
from starlathe.sources.datasets import SOURCE_TABLES
from tests.comparison import assert_rows_equal

UNKNOWN_ID = 99


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build rental tables whose payment amounts are distinct powers of two, so each sum identifies its payments."""
    payments = [
        (1, 1, 1),
        (2, 1, None),
        (4, 1, UNKNOWN_ID),
        (8, UNKNOWN_ID, 1),
        (16, 2, 1),
        (32, 1, 2),
        (64, 1, 3),
        (128, 1, 4),
    ]
    rentals = [(1, 1, 1), (2, UNKNOWN_ID, 1), (3, 2, 2), (4, 2, UNKNOWN_ID)]
    rows_by_table = {
        "film_payments": [
            (
                amount,
                customer_id,
                rental_id,
                Decimal(amount),
                datetime(2017, 1, 1, 23, 59),
            )
            for amount, customer_id, rental_id in payments
        ],
        "film_rentals": [
            {
                "rental_id": rental_id,
                "film_id": film_id,
                "store_id": store_id,
                "customer_id": 1,
            }
            for rental_id, film_id, store_id in rentals
        ],
        "film_customers": [
            {
                "customer_id": 1,
                "first_name": "Zan",
                "last_name": "Mir",
                "address_id": 1,
            },
            {"customer_id": 2, "address_id": UNKNOWN_ID},
        ],
        "film_addresses": [
            {"address_id": 1, "district": "", "city": "Esk", "country": "North"}
        ],
        "films": [
            {"film_id": 1, "title": "TIDE", "rating": "G"},
            {"film_id": 2, "title": "TIDE"},
        ],
        "film_stores": [(1, "Bo", "Lo", 1), (2, "Bo", "Lo", UNKNOWN_ID)],
    }
    input_dir = tmp_path_factory.mktemp("rentals")
    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, to_ddl(SOURCE_TABLES[name])).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return model.RentalTables.read(spark, str(input_dir))


@pytest.mark.parametrize(
    ("dimension", "level", "expected"),
    [
        ("movie", "title", ("TIDE", 1 + 8 + 16 + 64 + 128)),
        ("customer", "country", ("North", 1 + 32 + 64 + 128)),
        ("store", "store_country", ("North", 1 + 8 + 16 + 32)),
        ("cashier", "cashier_name", ("Bo Lo", 1 + 8 + 16 + 32 + 64)),
    ],
)
def test_report_joins_only_required_dimensions(tables, dimension, level, expected):
    assert_rows_equal(
        reports.revenue_by(model.sales(tables, dimension), level), [expected]
    )


def test_top_cities_includes_payments_without_a_rental(tables):
    assert_rows_equal(
        reports.top_cities(tables, 10), [(1, "Esk", 1 + 2 + 4 + 32 + 64 + 128)]
    )


def test_null_rating_is_grouped_separately(tables):
    assert_rows_equal(
        reports.top_cells_by_revenue(model.sales(tables, "movie"), ["rating"], 5),
        [(1, None, 192), (2, "G", 25)],
    )


def test_title_is_listed_once_per_large_payment(tables):
    assert_rows_equal(
        reports.big_spenders(tables, Decimal(1)), [(32, "TIDE", "Zan Mir", None, 1, "")]
    )


def test_enrichment_and_denormalization_exclude_unmatched_payments(tables):
    paid_at = datetime(2017, 1, 1, 23, 59)
    enriched_rows = [
        (rank, amount, "TIDE", amount, 1, "Esk", paid_at, 1)
        for rank, amount in [(1, 1), (2, 64)]
    ]
    assert_rows_equal(reports.earliest_payments(tables, 2), enriched_rows)
    transactions = [
        (1, "Zan Mir", 1, (1, "TIDE", "G")),
        (16, None, 1, (1, "TIDE", "G")),
        (64, "Zan Mir", 2, (2, "TIDE", None)),
    ]
    expected = [
        (amount, name, store_id, "Bo Lo", 2017, amount, item)
        for amount, name, store_id, item in transactions
    ]
    assert_rows_equal(reports.denormalize_transactions(tables), expected)
