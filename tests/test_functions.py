import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlathe.functions import numbers, text, times


@pytest.fixture
def evaluate(spark):
    def run(function, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(function(F.col("value"))).collect()]

    return run


def test_from_epoch_millis_ignores_dst_gap(evaluate):
    dst_gap_time = datetime(2019, 3, 10, 2, 30, 0, 123_000)
    assert evaluate(times.from_epoch_millis, "bigint", [1_552_185_000_123, None]) == [
        dst_gap_time,
        None,
    ]


def test_flooring_rounds_down_before_and_after_epoch(evaluate):
    expected = [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1, 0, 0, 1)]
    assert (
        evaluate(
            lambda ms: times.from_epoch_millis(ms, times.MILLIS_PER_SECOND),
            "bigint",
            [-1, 1999],
        )
        == expected
    )
    assert (
        evaluate(
            lambda ms: times.floor_to_second(times.from_epoch_millis(ms)),
            "bigint",
            [-1, 1999],
        )
        == expected
    )


@pytest.mark.parametrize(
    ("numbering", "sunday_and_monday"),
    [("mon0", [6, 0]), ("sun0", [0, 1]), ("sun1", [1, 2]), ("mon1", [7, 1])],
)
def test_weekday_numberings(evaluate, numbering, sunday_and_monday):
    days = [datetime(2018, 12, 30, 0, 30), datetime(2018, 12, 31, 23, 30)]
    actual = evaluate(
        lambda day: times.weekday_number(day, times.WeekdayNumbering(numbering)),
        "timestamp_ntz",
        days,
    )
    assert actual == sunday_and_monday


def test_calendar_fields_use_iso_week_and_calendar_year(evaluate):
    def extract_fields(day):
        return F.array(
            *times.calendar_fields(day, "year", "week", "quarter"), times.date_key(day)
        )

    actual = evaluate(extract_fields, "date", [date(2018, 12, 31), date(2017, 1, 1)])
    assert actual == [[2018, 1, 4, 20181231], [2017, 52, 1, 20170101]]


def test_round_half_up_matches_spark_round(evaluate):
    values = [
        0.5,
        1.5,
        2.5,
        -2.5,
        2.4999999999999996,
        0.49999999999999994,
        1e300,
        float("inf"),
        None,
    ]
    assert evaluate(numbers.round_half_up, "double", values) == evaluate(
        F.round, "double", values
    )


def test_parse_digits_accepts_only_ascii_digits(evaluate):
    invalid = ["", " 7", "7\n", "-7", "7.0", "٧", "9" * 19, None]
    assert evaluate(text.parse_digits, "string", ["007", "9" * 18, *invalid]) == [
        7,
        10**18 - 1,
        *[None] * len(invalid),
    ]


def test_hash_key_concatenates_parts_without_separator(evaluate):
    actual = evaluate(
        lambda ts: text.hash_key(F.lit(12), ts),
        "timestamp_ntz",
        [datetime(2018, 11, 1, 5), None],
    )
    assert actual == [hashlib.md5(b"122018-11-01 05:00:00").hexdigest(), None]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        ("int", {"-3": -3, " 3": None, "3.0": None, "2147483648": None, "five": None}),
        ("double", {"1.50": 1.5, "1e3": None, "NaN": None}),
        ("decimal(4,2)", {"1.005": Decimal("1.01"), "99.995": None}),
        (
            "date",
            {"1996-02-29": date(1996, 2, 29), "1998-02-30": None, "1998-02": None},
        ),
        (
            "array<string>",
            {
                "{}": [],
                "{a,a,b}": ["a", "a", "b"],
                "{a,}": ["a", ""],
                "a,b": None,
                "{": None,
            },
        ),
    ],
)
def test_parse_value_requires_strict_format(evaluate, data_type, cases):
    assert evaluate(
        lambda value: text.parse_value(value, data_type), "string", cases
    ) == list(cases.values())
