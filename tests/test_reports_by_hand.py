"""Test reports against hand-calculated results on small synthetic datasets with ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starlathe.plans import discover_queries
from tests.comparison import assert_rows_equal
from tests.samples import DAY, HOUR, NOON

QUERIES = discover_queries()


@pytest.fixture
def music(source_tables):
    defaults = {
        "page": "NextSong",
        "user_id": "7",
        "gender": "F",
        "level": "free",
        "ts": NOON,
    }
    defaults |= {"song": "Tide", "artist": "Anvils", "length": 200.4}
    overrides = [
        {},
        {"user_id": "", "gender": None, "length": 199.5},
        {"user_id": "8", "song": "Ebb", "length": None, "ts": NOON + HOUR},
        {
            "user_id": "9",
            "gender": "M",
            "song": "Ebb",
            "length": 90.0,
            "ts": NOON + HOUR,
        },
        {"song": "Ebb", "length": 91.0, "level": "paid", "ts": NOON + 2 * DAY},
        {"song": "Île In Ice", "ts": None},
        {"song": "Île In Ice", "user_id": "", "ts": NOON * 10**6},
        {"song": None, "user_id": None},
        {"page": "Home", "user_id": "10"},
    ]
    songs = [
        ("S2", "Tide", 200.4),
        ("S1", "Tide", 200.0),
        ("S3", "Ebb", 90.0),
        ("S4", None, 200.4),
    ]
    catalog = [
        dict(zip(["song_id", "title", "duration"], song), artist_name="Anvils")
        for song in songs
    ]
    return source_tables(
        listen_events=[defaults | override for override in overrides],
        song_catalog=catalog,
    )


def test_play_reports(spark, music):
    expected_coverage = [
        ("title_artist", 8, 5, 2, 7),
        ("rounded_duration", 8, 3, 2, 5),
        ("exact_duration", 8, 2, 0, 2),
    ]
    assert_rows_equal(QUERIES["play_match_coverage"](spark, music), expected_coverage)
    assert_rows_equal(
        QUERIES["songs_missing_from_catalog"](spark, music),
        [("Île In Ice", "Anvils", 2, 1)],
    )
    assert_rows_equal(QUERIES["plays_by_hour"](spark, music), [(12, 4), (13, 2)])
    assert_rows_equal(QUERIES["users_by_gender"](spark, music), [("F", 4), ("M", 1)])

    expected_top_songs = [
        (2018, 12, "free", 1, "S1", 2, 1),
        (2018, 12, "free", 2, "S3", 2, 2),
        (2019, 1, "paid", 1, "S3", 1, 1),
    ]
    assert_rows_equal(QUERIES["top_songs_by_month"](spark, music), expected_top_songs)
    assert_rows_equal(
        spark.sql("SELECT song_id, count(*) FROM matched_plays GROUP BY 1"),
        [("S1", 2), ("S3", 3)],
    )


def test_title_lowercasing_is_locale_independent(spark, music):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        titles_df = QUERIES["song_title_counts"](spark, music)
        assert_rows_equal(
            titles_df,
            [("Tide", "tide", 2), ("Ebb", "ebb", 3), ("Île In Ice", "île in ice", 2)],
        )
    finally:
        locale_class.setDefault(original_locale)


def test_payment_and_address_reports(spark, source_tables):
    payments = [
        (datetime(2017, 3, 1), "5.10"),
        (datetime(2018, 3, 9), "-1.10"),
        (datetime(2017, 1, 31, 23), "4.00"),
    ]
    addresses = [("b", 1), ("b", 1), ("", 9), ("a", 2), ("a", 3)]
    input_dir = source_tables(
        film_payments=[
            {"payment_date": paid_at, "amount": Decimal(amount)}
            for paid_at, amount in payments
        ],
        film_addresses=[
            {"district": district, "city_id": city_id}
            for district, city_id in addresses
        ],
    )
    assert_rows_equal(
        QUERIES["payment_overview"](spark, input_dir),
        [(3, payments[2][0], payments[1][0], 8)],
    )
    assert_rows_equal(
        QUERIES["revenue_by_month"](spark, input_dir), [(1, 4, 1), (3, 4, 2)]
    )
    assert_rows_equal(
        QUERIES["top_districts"](spark, input_dir, k=2),
        [(1, "a", 2, 5), (2, "b", 2, 2)],
    )


def test_review_reports(spark, source_tables):
    year_start = date(1998, 1, 1)
    year_end = date(1998, 12, 31)
    reviews = [("C", year_start, "Dune", 5), ("C", year_end, "Dunes", 4)]
    reviews += [("C", date(1999, 1, 1), "Dune", 1), ("C", None, "Dune", 1)]
    reviews += [
        ("C", year_start, "dune", None),
        ("D", year_start, "Dune", 3),
        ("C", year_start, None, 5),
    ]
    columns = ["customer_id", "review_date", "product_title", "review_rating"]
    input_dir = source_tables(
        product_reviews=[dict(zip(columns, review)) for review in reviews]
    )
    assert_rows_equal(
        QUERIES["review_search"](spark, input_dir, "C"),
        [("C", year_start, None, "Dune"), ("C", year_end, None, "Dunes")],
    )
    assert_rows_equal(
        QUERIES["review_top_rated"](spark, input_dir, 1998),
        [(1, "Dune", 4.0, 2), (2, "Dunes", 4.0, 1)],
    )


def test_web_log_reports(spark, source_tables):
    requests = [
        ("b", "/x", "9"),
        ("b", "/y", "100"),
        ("a", "/y", "100"),
        ("a", "/z", "-"),
        ("c", "/y", "n/a"),
    ]
    lines = [
        f'{host} - - [01/Jan/2019:00:00:00 +0000] "GET {path}" 200 {size}'
        for host, path, size in requests
    ]
    access_log_rows = [
        {"feed": "access", "line": line} for line in [*lines, *["c cut short"] * 3]
    ]
    input_dir = source_tables(
        landing_lines=[*access_log_rows, {"feed": "other", "line": lines[-1]}]
    )
    assert_rows_equal(
        QUERIES["top_hosts"](spark, input_dir), [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    )
    assert_rows_equal(
        QUERIES["top_endpoints"](spark, input_dir, k=2), [(1, "/y", 3), (2, "/x", 1)]
    )
    expected_responses = [(1, "/y", 100), (2, "/y", 100), (3, "/x", 9), (4, "/z", 0)]
    assert_rows_equal(
        QUERIES["largest_responses"](spark, input_dir), expected_responses
    )


def test_bike_reports(spark, source_tables):
    input_dir = source_tables(
        bike_trips=[
            {"trip_id": 1, "bikeid": 5},
            {"trip_id": 1, "bikeid": 5},
            {"trip_id": 2, "bikeid": 6},
        ],
        bike_stations=[{"city": city} for city in ("Esk", "Esk", "esk", "Esk ")],
    )
    assert_rows_equal(QUERIES["lifetime_rides"](spark, input_dir), [(5, 2), (6, 1)])
    assert_rows_equal(
        QUERIES["city_station_counts"](spark, input_dir),
        [("Esk", 2), ("esk", 1), ("Esk ", 1)],
    )
