from datetime import date
from decimal import Decimal

import pytest

from starlathe.operators.quality import EmptyTableError
from starlathe.plans.trips import jobs, monthly, reports
from starlathe.schemas import to_ddl
from starlathe.sources.delimited import CsvFormat
from tests.comparison import assert_rows_equal
from tests.samples import STATION_FILE, TRIP_HEADER, make_trip

JUNE = date(2018, 6, 15)


@pytest.fixture
def stations(land):
    return land("stations", {"all.csv": STATION_FILE})


@pytest.fixture
def deliver(land):
    """Return a function that overwrites a month's trip file and returns the monthly path template."""
    return (
        lambda month, *trips: land(
            "trips", {f"{month}/trips.csv": [TRIP_HEADER, *trips]}
        )
        + "/{year}/{month:02d}"
    )


def test_station_traffic_requires_both_directions_and_includes_renamed_stations(
    land, stations, warehouse
):
    trips = [
        make_trip(1, origin=1, to=1),
        make_trip(2, origin=1, to=2, name="Renamed"),
        make_trip(3, origin=3, to=1),
    ]
    trips_dir = land("trips", {"all.csv": [TRIP_HEADER, *trips]})
    expected = [(1, "Quay", 2, 2), (1, "Renamed", 2, 2)]
    assert_rows_equal(
        jobs.load_station_traffic(trips_dir, stations, warehouse), expected
    )

    with pytest.raises(EmptyTableError, match="stations"):
        jobs.load_station_traffic(
            trips_dir, land("no_stations", {"all.csv": STATION_FILE[:1]}), warehouse
        )
    assert_rows_equal(warehouse.read(jobs.STATION_TRAFFIC), expected)


def test_loads_trip_facts_with_custom_csv_format(land, warehouse):
    lines = [
        "exported today",
        TRIP_HEADER,
        make_trip(1, seconds=1),
        make_trip(2, seconds=1),
        make_trip(3, seconds=2),
    ]
    trips_dir = land("trips", {"all.csv": [line.replace(",", "|") for line in lines]})
    assert_rows_equal(
        jobs.load_trip_facts(trips_dir, warehouse, CsvFormat("|", 2)),
        [(5, Decimal(2), Decimal(1), 4 / 3)],
    )
    age_stats_df = jobs.write_group_stats(
        warehouse, jobs.TRIPS, "ages", "usertype", "birthyear"
    )
    assert age_stats_df.columns == [
        "usertype",
        "max_birthyear",
        "min_birthyear",
        "average_birthyear",
    ]


def test_rider_cohorts_handle_boundary_years_and_empty_cohort(spark, warehouse):
    birth_years = [None, 0, 1900, 1945, 1946, 2000, 2001, 2003]
    trips_df = spark.createDataFrame(
        [{"birthyear": year} for year in birth_years], to_ddl(jobs.TRIPS.columns)
    )
    older_rows = [("older", 1900, 1900), ("older", 1945, 1900)]
    younger_rows = [("younger", 2001, 2003), ("younger", 2003, 2003)]
    for condition, expected in (
        ("true", older_rows + younger_rows),
        ("birthyear < 2001", older_rows),
    ):
        jobs.write_rider_cohorts(trips_df.where(condition), warehouse)
        assert_rows_equal(
            jobs.read_rider_cohorts(warehouse).select(
                "cohort", "birthyear", "extreme_birthyear"
            ),
            expected,
        )


def test_backfill_loads_date_range_idempotently(deliver, stations, warehouse):
    deliver("2017/10", make_trip(1, "2017-10-31"))
    deliver("2017/12", make_trip(2, "2017-12-31"), make_trip(2, "2017-12-31"))
    path_template = deliver("2018/02", make_trip(3, "2018-02-01"))
    for last_month in (date(2017, 12, 1), date(2018, 2, 1), date(2018, 2, 1)):
        stored_df = monthly.backfill(
            path_template, stations, date(2017, 11, 1), last_month, warehouse
        )
    totals_df = reports.compute_monthly_totals(stored_df).select(
        "year", "month", "trips", "distinct_trips"
    )
    assert_rows_equal(totals_df, [(2017, 12, 2, 1), (2018, 2, 1, 1)])


def test_backfill_without_trips_fails(deliver, stations, warehouse):
    with pytest.raises(EmptyTableError, match="monthly_trips"):
        monthly.backfill(deliver("2018/06"), stations, JUNE, JUNE, warehouse)


def test_reload_overwrites_only_target_month_partition(deliver, warehouse):
    path_template = deliver("2018/05", make_trip(1, "2018-05-01"))
    may_files = monthly.load_month(
        path_template, date(2018, 5, 1), warehouse
    ).inputFiles()
    monthly.load_month(deliver("2018/06", make_trip(2)), JUNE, warehouse)
    stored_df = monthly.load_month(deliver("2018/06", make_trip(3)), JUNE, warehouse)
    assert_rows_equal(stored_df.select("trip_id"), [(1,), (3,)])
    assert set(may_files) < set(stored_df.inputFiles())
    assert_rows_equal(
        monthly.load_month(deliver("2018/06"), JUNE, warehouse).select("trip_id"),
        [(1,)],
    )


# Both records are intentionally invalid: one belongs to another month and the other is truncated.
@pytest.mark.parametrize(
    ("line", "message"),
    [(make_trip(9, "2018-05-31"), "Trip 9 was delivered"), ("9,cut", "MALFORMED")],
)
def test_invalid_input_leaves_table_unchanged(deliver, warehouse, line, message):
    monthly.load_month(deliver("2018/06", make_trip(1)), JUNE, warehouse)
    with pytest.raises(Exception, match=message):
        monthly.load_month(deliver("2018/06", make_trip(2), line), JUNE, warehouse)
    assert_rows_equal(warehouse.read(monthly.MONTHLY_TRIPS).select("trip_id"), [(1,)])
