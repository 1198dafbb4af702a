"""Tests for keyed merges, ranking, subtotals, normalization, quality checks, batching and user-defined rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starlathe.operators import merge, normalize, quality, ranking
from starlathe.operators.batches import split_by_month, split_by_range
from starlathe.operators.joins import Dimension
from starlathe.operators.rules import RowRule, apply_rules, parse_with, register_rules
from starlathe.operators.star import (
    Star,
    get_cube_groupings,
    stacked_subtotals,
    subtotals,
)
from starlathe.operators.summaries import compute_group_stats, profile_columns
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture
def writes(spark):
    rows = [
        (1, 10, None, "free"),
        (1, 20, "Ann", "paid"),
        (1, 30, "Anna", None),
        (2, None, "Bo", "free"),
    ]
    return spark.createDataFrame(rows, "id int, ts int, name string, level string")


def test_first_and_last_per_key_return_entire_rows(writes):
    assert_rows_equal(
        merge.first_per_key(writes, ["id"], ["ts"]),
        [(1, 10, None, "free"), (2, None, "Bo", "free")],
    )
    assert_rows_equal(
        merge.last_per_key(writes, ["id"], ["ts"]),
        [(1, 30, "Anna", None), (2, None, "Bo", "free")],
    )


def test_insert_ignores_existing_keys(writes):
    assert_rows_equal(
        merge.get_rows_to_insert(writes.where("ts = 30"), writes, ["id"], ["ts"]),
        [(2, None, "Bo", "free")],
    )


def test_upsert_replaces_existing_row_regardless_of_timestamp(writes):
    merged = merge.upsert_rows(
        writes.where("ts = 30 OR id = 2"), writes.where("ts = 10"), ["id"]
    )
    assert_rows_equal(merged, [(1, 10, None, "free"), (2, None, "Bo", "free")])


@pytest.mark.parametrize(
    "batches", [["true"], ["ts = 30", "ts < 30"], ["ts < 30", "ts = 30", "ts = 20"]]
)
def test_column_upsert_does_not_depend_on_batching(writes, batches):
    updates = writes.where("id = 1").withColumn("last_ts", F.col("ts"))
    target = updates.limit(0)
    for condition in batches:
        target = merge.upsert_columns(
            target,
            updates.where(condition),
            ["id"],
            ["ts", "name"],
            ["last_ts", "level"],
        )
    assert_rows_equal(target, [(1, 10, None, None, 30)])


def test_ranking_and_ties(spark):
    df = spark.createDataFrame(
        [("x", "b", 3), ("x", "a", 3), ("y", "c", 1)],
        "chart string, name string, n int",
    )
    assert_rows_equal(
        ranking.top_k(df, [F.desc("n"), "name"], 2).select("place", "name"),
        [(1, "a"), (2, "b")],
    )
    assert_rows_equal(
        ranking.top_k_per_group(df, ["chart"], ["name"], 1).select("name"),
        [("a",), ("c",)],
    )
    assert_rows_equal(ranking.rows_at_maximum(df, "n").select("name"), [("a",), ("b",)])
    assert ranking.rows_at_maximum(df.limit(0), "n").isEmpty()


@pytest.mark.parametrize("summarise", [subtotals, stacked_subtotals])
def test_subtotals_distinguish_null_values_from_totals(spark, summarise):
    group_columns = ["day", "rating"]
    df = spark.createDataFrame(
        [(1, None, 5), (1, "G", 7)], "day int, rating string, n bigint"
    )
    expected = [(0, 1, None, 5), (0, 1, "G", 7), (1, 1, None, 12)]
    expected += [(2, None, None, 5), (2, None, "G", 7), (3, None, None, 12)]
    assert_rows_equal(
        summarise(df, group_columns, "n", get_cube_groupings(group_columns)), expected
    )
    assert_rows_equal(
        summarise(df, group_columns, "n", [["rating"], [], ["rating"]]), expected[3:]
    )
    assert summarise(
        df.where("n < 0"), group_columns, "n", get_cube_groupings(group_columns)
    ).isEmpty()
    with pytest.raises(ValueError, match="city"):
        summarise(df, group_columns, "n", [["city"]])


def test_star_joins_only_required_dimensions(spark):
    star = Star(
        spark.createDataFrame([(1, 10), (2, 20), (9, 90)], "shop int, amount int"),
        {
            "shop": Dimension(
                spark.createDataFrame(
                    [(1, "Esk"), (2, "Zor")], "shop int, city string"
                ),
                "shop",
            ),
            "city": Dimension(
                spark.createDataFrame(
                    [("Esk", "North")], "city string, country string"
                ),
                "city",
            ),
        },
    )
    assert "Join" not in get_physical_plan(star.select("amount"))
    assert_rows_equal(star.require("shop").select("amount"), [(10,), (20,)])
    assert_rows_equal(star.select("country", "amount"), [("North", 10)])
    assert_rows_equal(
        star.dice({"city": ["Esk", "Zor"], "amount": [20, 90]}).select("shop"), [(2,)]
    )
    with pytest.raises(KeyError, match="colour"):
        star.slice("colour", "red")


def test_normalization_is_lossless(spark):
    rows = [
        (1, "Sam", ["b", None, "a", "b"]),
        (2, None, []),
        (3, "Sam", None),
        (4, None, [None]),
    ]
    denormalized = spark.createDataFrame(
        rows, "id int, cashier string, albums array<string>"
    )
    sales, albums = normalize.extract_list_table(
        denormalized, "id", "albums", "album", "album_count"
    )
    sales, cashiers = normalize.extract_lookup_table(sales, ["cashier"], "cashier_id")

    assert_rows_equal(cashiers.select("cashier_id"), [(1,), (2,)])
    assert_rows_equal(
        albums, [(1, 1, "b"), (1, 2, None), (1, 3, "a"), (1, 4, "b"), (4, 1, None)]
    )
    rejoined = normalize.restore_list_column(
        sales.join(cashiers, "cashier_id"),
        albums,
        "id",
        "albums",
        "album",
        "album_count",
    )
    assert_rows_equal(rejoined.select(*denormalized.columns), rows)


def test_row_count_check_reports_every_empty_table(writes):
    tables = {"a": writes.limit(0), "b": writes, "c": writes.where("id > 5")}
    assert_rows_equal(
        quality.check_row_counts(tables),
        [("a", 0, False), ("b", 4, True), ("c", 0, False)],
    )
    with pytest.raises(quality.EmptyTableError) as exc_info:
        quality.require_rows(tables)
    assert exc_info.value.tables == ["a", "c"]


def test_constraint_reports(spark):
    df = spark.createDataFrame(
        [(1, "🎵🎵"), (1, "🎵🎵"), (None, "ab "), (None, "ab "), (2, "")],
        "id int, t string",
    )
    assert_rows_equal(quality.find_duplicate_keys(df, ["id", "t"]), [("1/🎵🎵", 2)])
    assert_rows_equal(
        quality.find_orphans(df, "id", df.where("id = 2"), "id"), [(1, 2)]
    )
    expected = [
        ("id", "required", 5, 2, False),
        ("t", "required", 5, 0, True),
        ("t", "width", 5, 2, False),
    ]
    assert_rows_equal(
        quality.count_column_violations(df, ["id", "t"], {"t": 2}), expected
    )
    assert_rows_equal(
        quality.count_column_violations(df.limit(0), ["id"]),
        [("id", "required", 0, 0, True)],
    )


def test_summaries_of_sparse_columns(spark):
    df = spark.createDataFrame(
        [(4, None, ""), (None, None, "é")], "one int, none double, text string"
    )
    null_stats = [None] * 4
    expected = [
        ("one", 1, 4.0, None, 4.0, 4.0, None, None),
        ("none", 0, *null_stats, None, None),
        ("text", 2, *null_stats, "", "é"),
    ]
    assert_rows_equal(profile_columns(df), expected)
    assert_rows_equal(
        compute_group_stats(df, "text", "one"),
        [("", 4, 4, 4.0), ("é", None, None, None)],
    )


def test_batches_cover_every_row_once_and_in_order(spark):
    days = [
        date(2018, 12, 1),
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2019, 2, 28),
        date(2019, 3, 1),
    ]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    assert [batch.count() for batch in split_by_month(df, "day")] == [2, 1, 1, 1]
    assert [
        row.day
        for batch in split_by_range(df, "day", 3)
        for row in sorted(batch.collect())
    ] == days


def test_rules_receive_python_values_and_work_in_sql(spark):
    rules = [
        RowRule("kind", lambda number: type(number).__name__, ["n"]),
        RowRule("as_text", lambda number: number, ["n"]),
        RowRule(
            "pair",
            lambda number, word: {word: number},
            ["n", "word"],
            "map<string,bigint>",
        ),
    ]
    df = spark.createDataFrame(
        [(2**60 + 1, "a"), (None, "b")], "n bigint, word string"
    ).coalesce(1)
    expected = [
        ("int", str(2**60 + 1), {"a": 2**60 + 1}),
        ("NoneType", None, {"b": None}),
    ]
    assert [
        tuple(row) for row in apply_rules(df, rules).drop("n", "word").collect()
    ] == expected

    register_rules(spark, rules)
    assert spark.sql("SELECT as_text(7)").first()[0] == "7"


def test_custom_parser_runs_once_per_line(spark):
    lines = spark.createDataFrame([("a=1 b=2",), ("",), (None,)], "line string")
    parsed = parse_with(
        lines, lambda line: dict(pair.split("=") for pair in line.split()), ["b", "c"]
    )
    assert_rows_equal(
        parsed, [("a=1 b=2", "2", None), ("", None, None), (None, None, None)]
    )
    assert get_physical_plan(parsed.where("b = '2'")).count("parse_line(") == 1
